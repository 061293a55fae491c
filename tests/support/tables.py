"""Builders for test input tables. All ids, titles and request bodies are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.defaults import DIMENSION
from reelrank.sources.schemas import INPUT_TABLES

Tables = dict[str, list[tuple]]

HOT_VIDEO_ID = 5_000_000_007
BOT_USER_ID = 70_000_000_001

EDGE_CASE_TEXTS = [
    "",
    "  padded  ",
    "NA",
    "null",
    'say "hi", then \\ leave',
    "two\nlines\r\nand\ta tab",
    "ПРИВЕТ 🎬 café",
    "ヤッホー",
    "#hash first",
    "long " * 2500 + "tail",
]
CATEGORIES = [
    "Gaming",
    "Gaming",
    " gaming ",
    "Music",
    "Café Life",
    "News, Local",
    "",
    None,
]
WORDS = "cat dog bird fish lamp road song cake moon star rain tree".split()


def vector(*leading: float) -> list[float]:
    """Return a vector with the given leading values, zero-padded to ``DIMENSION``."""
    return [*map(float, leading), *[0.0] * (DIMENSION - len(leading))]


INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [*vector(1), 1.0],
    vector(1, math.nan),
    vector(math.inf),
    vector(-math.inf),
    [None, *vector(1)[1:]],
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each list of rows to Parquet as the named input table and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_text(rows: list[list], line_terminator: str = "\n") -> str:
    """Serialize rows to a standard CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def make_minimal_tables() -> Tables:
    """Build seven videos with hand-checkable distances, cosines and scores for query (1, 0)."""
    points = [(1, 0), (4, 3), (3, 4), (0, 1), (10, 0), (0, -1), (-1, 0)]
    watches = [
        (1, 1, 1),
        (1, 2, 15),
        (2, 3, 100),
        (1, 4, 30),
        (1, 4, 30),
        (3, 7, 0),
        (3, 99, 4),
    ]
    return {
        "videos": [
            (n, f"clip {n}", "Pets", vector(*xy))
            for n, xy in enumerate(points, start=1)
        ],
        "interactions": watches,
        "requests": [(100 + k, "clip", k, vector(1, 0)) for k in (1, 2, 3, 10)],
    }


def make_edge_case_tables() -> Tables:
    """Build small tables with ties, nulls, edge-case values and a hot key in a third of rows."""
    rng = np.random.default_rng(7)
    topics = rng.normal(size=(4, DIMENSION))

    def pick(options):
        return options[rng.integers(len(options))]

    def pick_skewed(hot_value, options):
        return hot_value if rng.random() < 1 / 3 else pick(options)

    def random_vector() -> list[float]:
        noisy_topic = pick(topics) + 0.8 * rng.normal(size=DIMENSION)
        return (noisy_topic * pick([0.05, 0.1, 0.1, 0.3])).astype(np.float32).tolist()

    def random_text() -> str:
        return (
            pick(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else " ".join(pick(WORDS) for _ in range(3))
        )

    duplicate = random_vector()
    edge_cases = [
        vector(),
        vector(),
        vector(3e37, 1),
        vector(1e-40),
        [2 * x for x in duplicate],
    ]
    vectors = [
        *[duplicate] * 50,
        *edge_cases,
        *INVALID_VECTORS,
        *(random_vector() for _ in range(90)),
    ]
    ids = [
        HOT_VIDEO_ID,
        -5,
        0,
        2**63 - 1,
        *range(6_000_000_000, 6_000_000_000 + len(vectors) - 4),
    ]
    videos = [
        (
            video_id,
            None if rng.random() < 0.05 else random_text(),
            pick(CATEGORIES),
            vectors[index],
        )
        for video_id, index in zip(ids, rng.permutation(len(vectors)))
    ]
    new_ids = list(range(900, 915))
    user_ids = [BOT_USER_ID, 0, -1, *range(70_000_000_100, 70_000_000_140)]
    viewers = [*user_ids, 404, 405]
    watchable = [*ids[:110], *new_ids[:8], 808]
    counts = [1, 1, 1, 2, 3, 0, -2, None]

    interactions = [
        *(
            (pick(viewers), pick_skewed(HOT_VIDEO_ID, watchable), pick(counts))
            for _ in range(700)
        ),
        *((BOT_USER_ID, video_id, 1) for video_id in ids[:140] for _ in range(2)),
        *((404, video_id, 1) for video_id in ids[60:130]),
        (0, ids[9], 4_294_967_297),
        (None, ids[141], 5),
        (0, ids[142], None),
        (0, None, 3),
        (None, None, None),
    ]

    seqs = iter((rng.permutation(420) * 10**13 - 10**14).tolist())
    midnight = datetime(2025, 3, 9, tzinfo=UTC)
    times = [
        None,
        *(midnight + timedelta(seconds=s) for s in (-90_000, -1e-6, 0, 3599, 40_000)),
    ]
    events = [
        (
            next(seqs),
            pick(viewers),
            pick_skewed(HOT_VIDEO_ID, watchable),
            pick(counts),
            pick(times),
        )
        for _ in range(300)
    ]
    events.append((next(seqs), 0, ids[9], -4_294_967_400, midnight))

    def random_submission_vector():
        doubles = (np.array(random_vector()) * (1 + 1e-12)).tolist()
        return pick(
            [
                doubles,
                doubles,
                duplicate,
                vector(),
                vector(1e300),
                pick(INVALID_VECTORS),
            ]
        )

    submissions = [
        (
            next(seqs),
            pick_skewed(900, [*new_ids, *ids[:3]]),
            random_text(),
            pick(["Music", "", "é"]),
            v,
        )
        for v in (random_submission_vector() for _ in range(55))
    ]
    queries = [
        vector(),
        duplicate,
        *INVALID_VECTORS[:5],
        *(random_vector() for _ in range(20)),
    ]
    top_ks = [None, None, 1, 3, 3, 10, 0, -1, 1200, 2**31 - 1]
    requests = [
        (next(seqs), random_text(), pick(top_ks), pick_skewed(queries[-1], queries))
        for _ in range(58)
    ]
    requests += [(next(seqs), "cat", 3, vector()), (next(seqs), "cat", 3, duplicate)]
    query_ids = [*(request[0] for request in requests), 17]
    feedback = [
        (
            pick_skewed(query_ids[-2], query_ids),
            pick_skewed(HOT_VIDEO_ID, [*ids, 808]),
            clicked,
        )
        for clicked in (pick([True, False, False, False, None]) for _ in range(600))
    ]

    return {
        "users": [(user_id, pick(CATEGORIES)) for user_id in [*user_ids, 31, 32]],
        "videos": videos,
        "interactions": interactions,
        "watch_events": events,
        "video_submissions": submissions,
        "requests": requests,
        "feedback": feedback,
        "api_calls": _make_edge_case_calls(times[1:]),
        "csv_files": _make_edge_case_files(),
    }


def _make_edge_case_calls(times: list[datetime]) -> list[tuple]:
    numbers = [
        3,
        "3",
        3.0,
        10.0,
        2.5,
        0,
        -1,
        None,
        "x",
        "",
        True,
        [3],
        2**31,
        2**63,
        -(2**63),
    ]
    bodies = [
        *(json.dumps({"query_text": "cat dog", "top_k": number}) for number in numbers),
        *(json.dumps({"query_text": text}) for text in [*EDGE_CASE_TEXTS, None, 404]),
        *(
            json.dumps({"user_id": 1, "video_id": HOT_VIDEO_ID, "watch_count": n})
            for n in numbers
        ),
        *(
            json.dumps({"video_id": n, "title": "cat cake", "category": ""})
            for n in numbers
        ),
        json.dumps(
            {"user_id": "-7", "video_id": 3, "client": {"watch_count": 9}}, indent=2
        ),
        json.dumps({"query_text": "cat cake", "top_k": 2}),
        *[
            None,
            "",
            "{}",
            "null",
            "[]",
            '{"query_text": "cat"}}',
            "{'query_text': 'cat'}",
            '{"q',
        ],
    ]
    endpoints = ["/recommend", "/log_interaction", "/add_video", "/Recommend", None]
    calls = [(endpoint, body) for body in bodies for endpoint in endpoints]
    rows = [(seq, *call, times[seq % 4]) for seq, call in enumerate(calls, start=-3)]
    return [*rows, *rows[::7], *[rows[0]] * (len(rows) // 2)]


def _make_edge_case_files() -> list[tuple]:
    videos = [[video_id, text, "Pets"] for video_id, text in enumerate(EDGE_CASE_TEXTS)]
    stale_rows = [
        ["again", "", "9.0", "[0.1 ...\n 0.2]", video_id] for video_id in (1, 77, 77)
    ]
    edge_id_rows = [
        [raw_id, "odd id"]
        for raw_id in ("", "7x", "2.0", " 3", "+4", "-5", "007", str(2**63))
    ]
    watches = [
        [1, 1, 2],
        [],
        ["", "", ""],
        [2, 77],
        [3, 2, "2.5"],
        ["x", 2, 1],
        [4, 3, ""],
    ]
    video_header = ["video_id", "title", "category"]
    stale_header = ["title", "category", "popularity_score", "embedding", "video_id"]
    log_header = ["user_id", "video_id", "watch_count"]
    return [
        (
            "b.csv",
            "videos",
            to_csv_text([video_header, *videos, [], [1, "second"], *edge_id_rows]),
        ),
        ("../a ü+%.csv.gz", "videos", to_csv_text([stale_header, *stale_rows], "\r\n")),
        (
            "_hidden",
            "videos",
            to_csv_text([video_header[::-1], *(r[::-1] for r in videos)], "\r\n"),
        ),
        ("empty.csv", "videos", to_csv_text([video_header])),
        ("log1.csv", "interactions", to_csv_text([log_header, *watches * 9], "\r\n")),
        (
            "log2.csv",
            "interactions",
            to_csv_text([log_header[::-1], *watches]).rstrip("\n"),
        ),
        ("other.csv", "Videos", to_csv_text([video_header, [5000, "not loaded", ""]])),
    ]
