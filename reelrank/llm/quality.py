"""Document quality filtering using heuristic rules and similarity to trusted texts.

Similarity is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams,
based on Xie et al., "Data selection for language models via importance resampling" (2023). Here it
is normalised by length and thresholded instead of sampled, so the result is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelrank.llm import arrays
from reelrank.llm.expressions import valid_utf8_text
from reelrank.llm.tallies import sum_batch_counts

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# A token is a run of word bytes (1) or punctuation (2); whitespace (0) is only a delimiter.
_TOKEN_KIND = np.array(
    [
        0 if bytes([b]).isspace() else 1 if b > 127 or chr(b).isalnum() else 2
        for b in range(256)
    ],
    np.uint8,
)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    flat = arrays.flatten(texts, after=b" ")
    byte_classes = _TOKEN_KIND.take(flat.data)
    boundaries = np.flatnonzero(arrays.run_start_mask(byte_classes))
    tokens = np.flatnonzero(byte_classes[boundaries])
    text_idx = flat.owners(boundaries[tokens])
    unigrams = arrays.make_substring_hasher(flat.data)(
        boundaries[tokens], boundaries[tokens + 1]
    )
    bigram_starts = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    bigrams = arrays.mix_bits(
        unigrams[bigram_starts] * arrays.ODD_MULTIPLIER + unigrams[bigram_starts + 1]
    )
    bucket_ids = np.concatenate([unigrams, bigrams]) % np.uint64(buckets)
    return np.concatenate([text_idx, text_idx[bigram_starts]]), bucket_ids.astype(
        np.int64
    )


def _factorize_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the non-blank strings, their list indices, and an id per distinct (list, string)."""
    strings = lists.flatten()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(strings), "")
    strings = strings.filter(is_non_blank)
    list_idx = pc.list_parent_indices(lists).filter(is_non_blank)
    list_idx = list_idx.to_numpy().astype(np.int64)
    string_ids = strings.dictionary_encode().indices.to_numpy()
    return strings, list_idx, pd.factorize(list_idx * len(strings) + string_ids)[0]


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    def sum_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    _, line_text_idx, line_ids = _factorize_lists(pc.split_pattern(texts, "\n"))
    # Ids are assigned in order of first appearance, so only a new line raises the running maximum.
    is_duplicate_line = ~arrays.run_start_mask(np.maximum.accumulate(line_ids))

    words, word_text_idx, word_ids = _factorize_lists(pc.ascii_split_whitespace(texts))
    bigram_ids = pd.factorize(word_ids[:-2] * len(words) + word_ids[1:-1])[0]
    trigram_ids = pd.factorize(bigram_ids * len(words) + word_ids[2:])[0]
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeat = np.zeros(len(words), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True

    flat = arrays.flatten(texts)
    return {
        "n_words": sum_per_text(word_text_idx),
        "word_chars": sum_per_text(word_text_idx, pc.utf8_length(words).to_numpy()),
        "n_symbols": sum_per_text(
            flat.owners(np.flatnonzero(_IS_SYMBOL.take(flat.data)))
        ),
        "n_dup_lines": sum_per_text(line_text_idx[is_duplicate_line]),
        "n_repeat_words": sum_per_text(word_text_idx[in_repeat]),
    }


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """The log-ratio of each hash bucket's probability in trusted text to that in all text."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: Column, buckets: int = 2**13
    ) -> LikelihoodRatioModel:
        """Fit the model from n-gram counts over all documents and those where ``trusted`` is true.

        The trusted counts are smoothed towards the corpus distribution, so a bucket with no
        observations has a ratio of about 1. If there is no trusted text, every score is 0.
        """

        def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(2 * buckets, np.int64)
            for rows in arrays.split_batches([batch]):
                text_idx, bucket_ids = _hash_ngrams(rows["text"], buckets)
                is_trusted = rows["trusted"].to_numpy(zero_copy_only=False)[text_idx]
                counts += np.bincount(
                    bucket_ids + buckets * is_trusted, minlength=2 * buckets
                )
            return counts

        labelled_df = docs.select(
            valid_utf8_text(), coalesce(trusted, lit(False)).alias("trusted")
        )
        other_counts, trusted_counts = sum_batch_counts(
            labelled_df, 2 * buckets, count_ngrams
        ).reshape(2, buckets)
        corpus_probs = (other_counts + trusted_counts + 1) / (
            other_counts.sum() + trusted_counts.sum() + buckets
        )
        prior_weight = 4 * buckets
        return cls(
            np.log(
                (trusted_counts / corpus_probs + prior_weight)
                / (trusted_counts.sum() + prior_weight)
            )
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log-ratio of each text's n-grams, or 0 for a text with none."""
        text_idx, bucket_ids = _hash_ngrams(texts, len(self.log_ratios))
        totals = np.bincount(text_idx, self.log_ratios[bucket_ids], len(texts))
        return totals / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)


def assess_quality(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    min_score: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add heuristic metrics, the model's ``score``, and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    A text fails the base rules if it has too few words or too much repetition. Otherwise it is kept
    if its score is at least ``min_score``; the default requires its n-grams to be, on average, 78%
    as likely in trusted text as in all text.

    A null or empty text gets 0 for every metric and the score. Each text is evaluated in full and
    independently, so ids and duplicate rows do not affect the result. Empty input yields empty
    output. Existing columns with the output names are overwritten, and all others are preserved.
    """

    def assess(texts: pa.Array) -> pa.Array:
        columns = {**_compute_metrics(texts), "score": model.scores(texts)}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    fields = ", ".join(f"{name}: BIGINT" for name in METRIC_COLUMNS)
    metrics_struct = arrays.text_function(assess, f"STRUCT<{fields}, score: DOUBLE>")(
        "text"
    )
    scored_df = docs.withColumn("score", metrics_struct).withColumns(
        {name: col("score")[name] for name in (*METRIC_COLUMNS, "score")}
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("score") >= min_score)
    return scored_df.withColumns({"base_failed": base_failed, "kept": is_kept})
