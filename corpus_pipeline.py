"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Every stage takes a session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last return input rows unchanged, including any
extra columns regardless of name. Null texts are treated as empty, long texts are never truncated,
null ids and sources are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import jobs
from reelrank.llm.corpus import read_documents, read_table
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.mixing import mix_corpus
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.llm.toxicity import drop_toxic
from reelrank.sources.files import ManagedFolder
from reelrank.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more; duplicate rows are treated alike."""
    return drop_toxic(docs, jobs.train_toxicity(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Repeated rows and empty texts are included."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item; duplicate rows are treated alike."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id, to match the target source weights."""
    return mix_corpus(docs, **jobs.MIX_OPTIONS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as token ids; return their locations and checksums."""
    return jobs.store_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output before the next stage reads it.

    A stage's output is deleted once the next stage's output has been written.
    """
    docs = read_documents(spark, sf_dir)
    scratch_root = new_scratch_path(spark)
    previous_folder = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        folder = ManagedFolder(spark, scratch_root)
        result.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs
