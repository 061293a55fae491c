"""Test convolution-based run detection against a brute-force search over all periods and offsets."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import convolution, jobs
from reelrank.llm.periodic_runs import analyse_runs, collapse_runs
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def brute_force(words: list[str], min_words: int = 12) -> tuple[list[tuple], str]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        is_match = word_ids[period:] == word_ids[:-period]
        boundaries = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + period
        is_long_enough = ends - starts >= max(min_words, 2 * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            segment = words[start:end]
            if not any(
                segment[shift:] == segment[:-shift] for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    return sorted(runs, key=lambda run: (run[0], run[2])), collapsed_text


def build_expected_report(doc_id: int | None, words: list[str]) -> tuple:
    runs, collapsed_text = brute_force(words)
    start, length, period = max(runs, key=lambda run: run[1], default=(None,) * 3)
    serialised_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialised_runs, collapsed_text)
    )
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *digests,
    )


def found(texts: list[str], min_words: int = 12) -> list[tuple]:
    results = analyse_runs(pa.array(texts, pa.string()), min_words).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in results
    ]


@pytest.mark.parametrize("field", convolution.PRIME_FIELDS)
def test_transform_computes_sum_of_squared_differences(field):
    rng = np.random.default_rng(1)
    blocks, windows = (
        rng.integers(2**31, size=(n, 3), dtype=np.uint64) for n in (8, 23)
    )
    differences = [
        blocks.astype(object) - windows[offset : offset + 8].astype(object)
        for offset in range(16)
    ]
    expected = [
        ((diff * diff).sum(axis=0) % field.prime).tolist() for diff in differences
    ]
    assert field.squared_differences(blocks, windows).tolist() == expected
    assert pow(field.generator, (field.prime - 1) // 2, field.prime) == field.prime - 1


def test_sum_divisible_by_only_one_prime_is_not_a_match():
    prime = convolution.PRIME_FIELDS[0].prime
    smaller_root = next(
        n for n in range(60_000) if ((prime - n * n) ** 0.5).is_integer()
    )
    blocks = np.array(
        [[smaller_root], [int((prime - smaller_root * smaller_root) ** 0.5)]]
    )
    windows = np.vstack([0 * blocks, blocks])
    assert convolution.match_blocks(blocks, windows).ravel().tolist() == [
        False,
        False,
        True,
    ]


def test_runs_match_hand_computed_example():
    text = "so " + "ha " * 12 + "and\tthen\n" + "one two three " * 4 + "one end"
    assert found([text]) == [
        ([(1, 12, 1), (15, 13, 3)], "so ha and then one two three end")
    ]


PHRASES = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 7)), max_size=6
)


@settings(deadline=None, max_examples=300)
@given(st.lists(PHRASES, min_size=1, max_size=4), st.integers(2, 30))
def test_random_texts_match_brute_force(texts, min_words):
    texts = [
        list("".join(phrase * repeat_count for phrase, repeat_count in text))
        for text in texts
    ]
    expected = [brute_force(words, min_words) for words in texts]
    assert found([" ".join(words) for words in texts], min_words) == expected


def test_detects_minimum_length_runs_for_every_period_and_alignment():
    texts, expected = [], []
    for period in range(1, 70):
        for start in range(0, 34, 3):
            for length in (max(12, 2 * period) - 1, max(12, 2 * period)):
                periodic_words = [f"w{i % period}" for i in range(length)]
                texts.append(" ".join([*map(str, range(start)), *periodic_words]))
                expected.append([(start, length, period)] * (length % 2 == 0))
    assert [runs for runs, _ in found(texts)] == expected


def test_texts_with_many_runs_match_brute_force():
    rng, fibonacci = random.Random(3), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(2100)]
    texts = [
        list(fibonacci[-1]),
        thue_morse,
        rng.choices("ab", k=900),
        list(("a" * 90 + "b") * 7),
    ]
    assert found([" ".join(words) for words in texts]) == list(map(brute_force, texts))


def test_very_long_runs_and_periods():
    passage = generate_text(1, 60_000)
    assert found(["no " * 200_000, f"{passage} {passage} end"]) == [
        ([(0, 200_000, 1)], "no"),
        ([(0, 120_000, 60_000)], f"{passage} end"),
    ]


def test_edge_case_rows_and_conflicting_column_names(spark):
    rows = (
        make_edge_case_rows()
        + [(1, "é 😀 " * 9, None), (None, "x\xa0y " * 12, "web")] * 2
    )
    docs = create_corpus_df(spark, rows)
    result_df = collapse_runs(docs)
    assert result_df.columns == docs.columns
    expected = [(*row, *brute_force(split_words(row[1])), "extra") for row in rows]
    assert to_multiset(
        result_df, "doc_id", "text", "source", "runs", "collapsed", "start"
    ) == to_multiset(expected)
    assert jobs.summarize_runs(create_corpus_df(spark, [])).collect() == []
    assert to_multiset(
        jobs.summarize_runs(create_corpus_df(spark, [(1, None, None)]))
    ) == to_multiset([build_expected_report(1, [])])


def test_job_matches_brute_force(sample, sample_rows):
    expected = [
        build_expected_report(doc_id, split_words(text))
        for doc_id, text, _ in sample_rows
    ]
    assert to_multiset(jobs.repeating_runs(*sample)) == to_multiset(expected)
