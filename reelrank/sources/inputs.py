"""Readers for a job's input tables, which are stored in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import files
from reelrank.sources.schemas import INPUT_TABLES, empty_frame


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    required: bool = True,
    further_columns: bool = False,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    Applies the declared schema unless ``further_columns`` is set, in which case all columns are
    read. A missing table raises an error if ``required``, and is returned as empty otherwise.
    """
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        reader = (
            spark.read if further_columns else spark.read.schema(INPUT_TABLES[name])
        )
        return reader.parquet(path)
    if required:
        raise FileNotFoundError(f"the {name} table is missing: {path}")
    return empty_frame(spark, INPUT_TABLES[name])


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watch log, or return an empty DataFrame if the service has no log yet."""
    return read_input(spark, data_dir, "interactions", required=False)
