"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalised by :mod:`reelrank.llm.deobfuscation`, then scored by logistic regression.
The features (``cues``) are the words and word stems associated with toxicity in the labelled
examples. They are counted rather than averaged, so a few insults are detected in a text of any
length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, log, when, xxhash64

from reelrank.llm import arrays
from reelrank.llm.arrays import Flat
from reelrank.llm.deobfuscation import (
    CharNgramModel,
    to_code_points,
    is_letter,
    to_strings,
)
from reelrank.llm.expressions import valid_utf8_text
from reelrank.operators.skew import salted_join
from reelrank.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)

_SHINGLE_WORDS = 5
_MIN_DOC_FREQUENCY = 2
_MIN_LIFT = 8
_DOMINANT_WORD_RATIO = 0.8
_LASSO, _RIDGE = 0.3, 0.02
_SWEEPS, _TOLERANCE = 200, 1e-3


class _FeatureCounts(NamedTuple):
    """A sparse document-feature count matrix in coordinate (COO) format.

    ``texts`` and ``cues`` are the row and column indices of ``counts``. ``words`` is the word count
    of each text.
    """

    texts: np.ndarray
    cues: np.ndarray
    counts: np.ndarray
    words: np.ndarray


class _Features(NamedTuple):
    """The word and stem occurrences in a batch of texts.

    Each occurrence has a text index (``owners``), a hash (``hashes``) and the hash of its source
    word (``sources``). ``words`` is the word count of each text.
    """

    owners: np.ndarray
    hashes: np.ndarray
    sources: np.ndarray
    words: np.ndarray


def _extract_features(texts: Flat) -> _Features:
    starts, ends = arrays.find_true_runs(is_letter(texts.data))
    hash_substrings = arrays.make_substring_hasher(texts.data)
    text_indices = texts.owners(starts)
    word_indices = [np.arange(len(starts))]
    hashes = [~hash_substrings(starts, ends)]
    for length in STEM_LENGTHS:
        word_indices.append(long_words := np.flatnonzero(ends - starts > length))
        hashes.append(hash_substrings(starts[long_words], starts[long_words] + length))
    word_indices = np.concatenate(word_indices)
    hashes = np.concatenate(hashes).view(np.int64)
    word_counts = np.bincount(text_indices, minlength=len(texts.offsets) - 1)
    return _Features(
        text_indices[word_indices], hashes, hashes[word_indices], word_counts
    )


def _count_features(texts: Flat, vocabulary: pd.Index) -> _FeatureCounts:
    text_indices, hashes, _, word_counts = _extract_features(texts)
    feature_ids = vocabulary.get_indexer(hashes)
    n_features = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (text_indices * n_features + feature_ids)[feature_ids >= 0], return_counts=True
    )
    return _FeatureCounts(*np.divmod(flat_indices, n_features), counts, word_counts)


def _minhash_signatures(texts: Flat) -> np.ndarray:
    """Compute a MinHash of each text's word shingles, which near-duplicates are likely to share."""
    starts, ends = arrays.find_true_runs(is_letter(texts.data))
    text_indices = texts.owners(starts)
    hash_substrings = arrays.make_substring_hasher(texts.data)
    last_offset = _SHINGLE_WORDS - 1
    first_words = np.flatnonzero(
        text_indices[last_offset:] == text_indices[:-last_offset]
    )
    signatures = hash_substrings(texts.offsets[:-1], texts.offsets[1:])
    np.minimum.at(
        signatures,
        text_indices[first_words],
        hash_substrings(starts[first_words], ends[first_words + last_offset]),
    )
    return signatures.view(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_weights(
    features: _FeatureCounts,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Fit a sample-weighted logistic regression by coordinate descent.

    Returns the feature weights, followed by the length weight and the intercept. Feature weights
    are sparse and non-negative, so adding harmless words cannot cancel out toxic ones.
    """
    order = np.argsort(features.cues, kind="stable")
    bounds = np.searchsorted(features.cues[order], np.arange(1, n_features))
    groups = np.split(order, bounds)[:n_features]
    log_counts = np.log2(1 + features.counts)
    columns = [(features.texts[group], log_counts[group]) for group in groups]
    all_rows = np.arange(len(labels))
    columns += [
        (all_rows, _length_feature(features.words)),
        (all_rows, np.ones(len(labels))),
    ]

    weights = np.zeros(len(columns))
    logits = np.zeros(len(labels))
    for sweep in range(_SWEEPS):
        previous_weights = weights.copy()
        # Active set: skip a zero-weight feature unless its gradient would make the weight positive.
        residuals = (sample_weights * (_sigmoid(logits) - labels))[features.texts]
        can_increase = (
            np.bincount(features.cues, log_counts * residuals, n_features) + _LASSO < 0
        )
        for column in np.flatnonzero(
            np.append(can_increase | (weights[:n_features] > 0), [True, True])
        )[::-1]:
            (rows, values), weight = columns[column], weights[column]
            probs = _sigmoid(logits[rows])
            is_term = column < n_features
            weighted_values = values * sample_weights[rows]
            gradient = (
                weighted_values @ (probs - labels[rows])
                + _RIDGE * weight
                + _LASSO * is_term
            )
            hessian = (weighted_values * values) @ (probs * (1 - probs)) + _RIDGE
            step = max(
                min(-gradient / hessian, 1.0), -min(weight, 1.0) if is_term else -1.0
            )
            weights[column] += step
            logits[rows] += step * values
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    """Map word counts to [0, 1), giving a bounded correction for chance matches in long texts."""
    return word_counts / (word_counts + 2000)


def _build_training_set(
    docs: DataFrame, labels: DataFrame, char_model: CharNgramModel, max_labels: int
) -> DataFrame:
    """Sample distinct pairs of deobfuscated ``text`` and ``toxic``, with sample weight ``share``.

    Likely near-duplicates are down-weighted, so that a heavily copied text does not dominate.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )

    def deobfuscate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            texts = char_model.decode(batch["text"])
            columns = [to_strings(texts), batch["toxic"], _minhash_signatures(texts)]
            yield pa.record_batch(columns, ["text", "toxic", "signature"])

    labelled = docs.select("doc_id", valid_utf8_text()).join(
        broadcast(materialize(sample)), "doc_id"
    )
    deobfuscated = labelled.mapInArrow(
        deobfuscate, "text STRING, toxic INT, signature BIGINT"
    )
    deduplicated = materialize(deobfuscated.distinct())
    sample_weight = 1 / (1 + log(count("*")))
    signature_weights = materialize(
        deduplicated.groupBy("signature").agg(sample_weight.alias("share"))
    )
    return salted_join(deduplicated, signature_weights, "signature").drop("signature")


def _find_single_word_stems(examples: DataFrame) -> DataFrame:
    """Find stems whose occurrences in toxic texts come mostly from a single word.

    That word is the real signal; using the stem would also flag harmless words that share it.
    """

    def extract_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            features = _extract_features(to_code_points(batch["text"]))
            yield pa.record_batch([features.hashes, features.sources], ["cue", "word"])

    pairs = examples.where("toxic = 1").mapInArrow(
        extract_pairs, "cue BIGINT, word BIGINT"
    )
    pair_counts = pairs.where("cue != word").groupBy("cue", "word").count()
    top_word_ratios = pair_counts.groupBy("cue").agg(
        (F.max("count") / F.sum("count")).alias("share")
    )
    return top_word_ratios.where(col("share") > _DOMINANT_WORD_RATIO)


def _select_features(
    examples: DataFrame, toxic_total: float, clean_total: float
) -> pd.Index:
    """Select features with enough support and lift in toxic texts, by ascending information gain."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            text_indices, hashes, *_ = _extract_features(to_code_points(batch["text"]))
            feature_ids, unique_hashes = pd.factorize(hashes)
            feature_ids, text_indices = np.divmod(
                pd.unique(feature_ids * len(batch) + text_indices), len(batch)
            )
            is_toxic, sample_weights = (
                batch[name].to_numpy()[text_indices] for name in ("toxic", "share")
            )
            bin_weights = (
                is_toxic,
                sample_weights * is_toxic,
                sample_weights * (1 - is_toxic),
            )
            columns = [
                unique_hashes,
                *(np.bincount(feature_ids, weights) * 1.0 for weights in bin_weights),
            ]
            yield pa.record_batch(columns, ["cue", "texts", "toxic", "clean"])

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(when(n > 1e-6, n * log(n / (a + b))).otherwise(0.0) for n in (a, b))

    toxic, clean = col("toxic"), col("clean")
    selected = (
        examples.mapInArrow(
            count_doc_frequencies,
            "cue BIGINT, texts DOUBLE, toxic DOUBLE, clean DOUBLE",
        )
        .groupBy("cue")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
        )
        .where(
            (col("texts") >= _MIN_DOC_FREQUENCY)
            & (toxic * clean_total > _MIN_LIFT * clean * toxic_total)
        )
        .join(_find_single_word_stems(examples), "cue", "left_anti")
        .orderBy(
            F.round(
                log_likelihood(toxic, clean)
                + log_likelihood(toxic_total - toxic, clean_total - clean),
                6,
            ),
            "cue",
        )
    )
    return pd.Index(selected.select("cue").toArrow()["cue"].to_numpy())


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, the feature hashes (``cues``) and their ``weights``.

    ``weights`` ends with two extra values: the text length weight and the intercept.
    """

    characters: CharNgramModel
    cues: pd.Index
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability, from 0 to 1, that the text is toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _count_features(self.characters.decode(texts), self.cues)
            contributions = self.weights[features.cues] * np.log2(1 + features.counts)
            baseline = (
                self.weights[-2] * _length_feature(features.words) + self.weights[-1]
            )
            return pa.array(
                _sigmoid(
                    np.bincount(features.texts, contributions, len(texts)) + baseline
                )
            )

        return arrays.text_function(score_batch, "DOUBLE")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on the labelled ones.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). The classifier is trained on at
    most ``max_labels`` documents, sampled by id hash, with no cap on the number of features. Null
    and unknown labels are skipped, and conflicting labels resolve to 1. Unless both classes are
    present, the model scores every text at about 0.
    """
    char_model = CharNgramModel.fit(docs)
    examples = _build_training_set(docs, labels, char_model, max_labels)
    class_totals = (
        F.sum(when(col("toxic") == label, col("share"))) for label in (1, 0)
    )
    toxic_total, clean_total = examples.agg(*class_totals).first()
    if not toxic_total or not clean_total:
        return ToxicityModel(char_model, pd.Index([], np.int64), np.array([0.0, -10.0]))
    vocabulary = _select_features(examples, toxic_total, clean_total)

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            features = _count_features(to_code_points(batch["text"]), vocabulary)
            offsets = np.searchsorted(features.texts, np.arange(len(batch) + 1))
            list_columns = [
                Flat(values, offsets).to_lists()
                for values in (features.cues, features.counts)
            ]
            columns = [
                batch["hash"],
                batch["toxic"],
                batch["share"],
                features.words,
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["hash", "toxic", "share", "words", "cues", "counts"]
            )

    schema = "hash LONG, toxic INT, share DOUBLE, words LONG, cues ARRAY<LONG>, counts ARRAY<LONG>"
    rows = examples.withColumn("hash", xxhash64("text")).mapInArrow(vectorize, schema)
    # Reapply the limit before collecting, since many different texts may share a sampled id.
    rows = rows.orderBy("hash", "toxic").limit(max_labels).toArrow()
    feature_ids = rows["cues"].combine_chunks()
    counts = rows["counts"].combine_chunks()
    fields = (
        feature_ids.value_parent_indices(),
        feature_ids.flatten(),
        counts.flatten(),
        rows["words"],
    )
    feature_counts = _FeatureCounts(*(field.to_numpy() for field in fields))
    sample_weights = rows["share"].to_numpy()
    weights = _fit_weights(
        feature_counts,
        rows["toxic"].to_numpy(),
        sample_weights / sample_weights.mean(),
        len(vocabulary),
    )
    is_active = weights[:-2] > 0
    return ToxicityModel(
        char_model, vocabulary[is_active], weights[np.append(is_active, [True, True])]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column, from 0 to 1.

    The score depends only on the text, which is never truncated, so rows with null ids are kept and
    duplicate rows get the same score. A null or empty text is scored as having no matching
    features. Empty input gives empty output. An existing ``score`` column is overwritten; use
    :meth:`ToxicityModel.score` to choose a different column name.
    """
    return docs.withColumn("score", model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, with their columns unchanged."""
    return docs.where(model.score("text") < threshold)
