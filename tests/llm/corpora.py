"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.sources.scratch import materialize
from reelrank.sources.small_tables import create_small_table

Row = tuple[int | None, str | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "_note_",
    "_note_row_key",
    "score",
    "kept",
    "spans",
    "words",
    "start",
    "size",
    "copies",
    "rows",
    "count",
    "code",
    "leader",
    "part",
    "n_tokens",
    "n_words",
    "term",
    "kind",
    "toxic",
    "weight",
    "target",
    "license",
    "folder",
    "runs",
    "private_spans",
    "repeat_spans",
    "rules",
    "risky",
    "cut_spans",
    "collapsed",
    "secrets",
    "redacted",
    "error",
    "row",
    "point",
    "distances",
    "sums",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of two to four syllables. Different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Return document rows with nulls, duplicates, unusual characters and extreme lengths."""
    return [
        (901, None, "web"),
        (902, "", "web"),
        (903, " \t\r\n\x0b\x0c ", None),
        (None, generate_text(904, 60), "web"),
        (None, generate_text(905, 70), None),
        (None, None, None),
        (906, generate_text(906, 80), "books"),
        (906, generate_text(906, 80), "books"),
        (907, generate_text(907, 55), "books"),
        (907, generate_text(908, 65), "Books"),
        (
            909,
            "ÄÖ İß ΣΑΣ 日本語　の 😀😀 é a  b \x00\x01 It's  so\n\n far,\nOK. ",
            "é",
        ),
        (-(2**63), "x", ""),
        (2**63 - 1, generate_text(910, 30_000), "web"),
        (911, "a" * 5_000 + " " + "7" * 20_000, "web"),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | None = None
) -> DataFrame:
    """Materialize ``rows`` in three files, with extra columns that must not affect results."""
    df = create_small_table(
        spark, rows, schema or "doc_id BIGINT, text STRING, source STRING"
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return materialize(df.withColumns(extra_columns).repartition(3))


def to_multiset(result: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value: object) -> object:
        value = list(value.values()) if isinstance(value, dict) else value
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow().to_pylist()
    return Counter(map(to_hashable, result))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer vocabulary; skip the test if TOKENIZER_DIR is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
