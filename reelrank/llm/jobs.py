"""Jobs that run the corpus operators on a directory of tables with production settings.

Each job reads full tables and returns a report covering every document. Where an operator produces
text, spans or files, the report contains their counts and digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from reelrank.llm import expressions as E
from reelrank.llm.arrays import set_default_batch_size
from reelrank.llm.corpus import KEY, read_documents, read_table, join_annotations
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.mixing import round_robin_weights, plan_mix
from reelrank.llm.periodic_runs import collapse_runs, longest_run
from reelrank.llm.personal_data import DEFAULT_ENTITY_TYPES
from reelrank.llm.quality import METRIC_COLUMNS, LikelihoodRatioModel, assess_quality
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.sanitisation import TERM, sanitise
from reelrank.llm.secret_scan import DEFAULT_RULES, scan_secrets
from reelrank.llm.simhash import near_duplicate_groups
from reelrank.llm.token_counts import UnigramModel, count_tokens, read_pieces
from reelrank.llm.token_files import read_tokens, write_tokens
from reelrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from reelrank.llm.vector_codes import compress_vectors
from reelrank.operators.skew import salted_join
from reelrank.sources.scratch import materialize, new_scratch_path

EOS_TOKEN_ID = 2
MIX_OPTIONS = {
    "weights": round_robin_weights(3, 1, 2),
    "total_share": 1.5,
    "max_repeats": 2,
}


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _format_spans(spans: Column) -> Column:
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def is_held_out() -> Column:
    """Return true for the 20% of document IDs held out for classifier evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the training split of the ``labels`` table."""
    set_default_batch_size(spark)
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files and read back each document's location and checksum."""
    path = output_dir or new_scratch_path(docs.sparkSession)
    write_tokens(
        docs, path, _tokenizer_path("byte_bpe_50k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    return read_tokens(docs.sparkSession, path, with_ids=False)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return remove_repeats(read_documents(spark, data_dir), min_length=200).select(
        "doc_id",
        octet_length(E.coalesce_text("text")).cast("long").alias("n_bytes"),
        E.covered(col("repeat_spans")).alias("n_removed"),
        size("repeat_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token IDs and return an index with checksums."""
    return store_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in the ``files`` table from its ``path`` and ``text``."""
    return scan_licenses(read_table(spark, data_dir, "files")).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance at most 4)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with ``benchmark`` and the items it matches."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality with heuristic rules and a model trained on ``labels``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").groupBy(col("doc_id").alias(KEY))
    labeled_df = join_annotations(
        docs, labels.agg(F.min("quality").alias("quality")), col("doc_id")
    )
    model = LikelihoodRatioModel.fit(labeled_df, trusted=col("quality") == 1)
    return assess_quality(docs, model).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), **MIX_OPTIONS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model built from a public vocabulary."""
    model = UnigramModel.of(
        read_pieces(_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    )
    counts_df = count_tokens(read_documents(spark, data_dir), model)
    return counts_df.select("doc_id", "n_pretokens", "n_tokens")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal data (PII) and of terms that could reveal it."""

    def filter_spans(kind: str) -> Column:
        return F.filter("private_spans", lambda span: span["kind"] == kind)

    entities = F.filter("private_spans", lambda span: span["kind"] != TERM)
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(t.name)).cast("long").alias(f"n_{t.name}")
            for t in DEFAULT_ENTITY_TYPES
        ),
        sha2(_format_spans(entities), 256).alias("base_sha256"),
        _format_spans(col("private_spans")).alias("spans"),
        sha2(E.coalesce_text("sanitised"), 256).alias("sanitised_sha256"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    set_default_batch_size(docs.sparkSession)
    runs_df = collapse_runs(docs.select("doc_id", "text"), min_words=12)
    return runs_df.withColumn("longest", longest_run("runs")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeating_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse periodic runs of repeated words and summarize the result per document."""
    return summarize_runs(read_documents(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize ``embeddings`` to 8-byte codes and report the error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes, codebooks = compress_vectors(
        vectors, parts=8, entries=16, rounds=6, keep=["label"]
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    # Wrap the label in a struct for a null-safe join: structs with null fields compare equal.
    labeled_df = codes.withColumn("label", struct("label"))
    label_errors = materialize(
        labeled_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return salted_join(labeled_df, label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans. Per-kind counts cover plaintext secrets only."""
    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["wrappings"]) == 0
    )

    def count_plaintext(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    set_default_batch_size(spark)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_plaintext(rule.kind).alias(f"n_{rule.kind}") for rule in DEFAULT_RULES),
        sha2(_format_spans(plaintext_secrets), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("long").alias("n_wrapped"),
    )
