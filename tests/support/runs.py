"""Helpers for running jobs in tests: datasets, session limits and captured results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelrank import limits
from reelrank.sources.store import Store

Job = Callable[..., DataFrame]

# Thresholds low enough that a few hundred rows exercise the code paths for large, skewed tables.
LOW_LIMITS = {
    limits.SMALL_INPUT_BYTES.key: 0,
    limits.ROWS_PER_KEY.key: 15,
    limits.BROADCAST_BYTES.key: 1000,
    limits.BROADCAST_BLOCKS.key: 2,
    limits.TILE_VALUES.key: 64 * 60,
    limits.LISTS_PER_MERGE.key: 2,
    limits.COMPACTION_BATCHES.key: 2,
    limits.BUCKET_VECTORS.key: 16,
    limits.CELL_VECTORS.key: 8,
    limits.CO_VIEWS_PER_TASK.key: 900,
    limits.EDGES_PER_TASK.key: 30,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def session_with(spark: SparkSession, conf: dict[str, object]) -> SparkSession:
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


class DataSet(NamedTuple):
    """A directory of input tables and the session used to run jobs on it."""

    spark: SparkSession
    folder: str


class Outcome(NamedTuple):
    """The input ``folder``, returned ``result`` and output ``store`` of a job run."""

    folder: str
    result: pa.Table
    store: Store


def run_job(job: Job, data: DataSet, output_dir: str) -> Outcome:
    """Run a job with its default options."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(*data, output_dir) if accepts_output_dir else job(*data)
    return Outcome(data.folder, result_df.toArrow(), Store(data.spark, output_dir))


def parametrize_jobs(*jobs: Job) -> pytest.MarkDecorator:
    """Parametrize a test to run with the ``outcome`` of each job on each dataset."""
    return pytest.mark.parametrize("job", jobs, ids=[job.__name__ for job in jobs])
