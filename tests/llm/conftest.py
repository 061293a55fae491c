"""Session and data fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reelrank.llm import corpus, decontamination, pigeonhole, repeats
from tests.llm.corpora import Row
from tests.support.runs import LOW_LIMITS, DataSet, session_with


@pytest.fixture(scope="session")
def tight(spark: SparkSession) -> SparkSession:
    """A session in which a few dozen documents trigger the code paths for a large, skewed corpus."""
    corpus_limits = {
        corpus.BROADCAST_BYTES.key: 0,
        decontamination.BLOCK_BYTES.key: 6_000,
        pigeonhole.CELL_CODES.key: 8,
        repeats.SHARD_BYTES.key: 600,
    }
    return session_with(spark, LOW_LIMITS | corpus_limits)


@pytest.fixture(scope="session")
def sample_rows(sample: DataSet) -> list[Row]:
    """The sample documents as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(f"{sample.folder}/documents.parquet")
    return [(row["doc_id"], row["text"], row["source"]) for row in table.to_pylist()]
