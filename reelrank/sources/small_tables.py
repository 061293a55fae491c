"""Convert small, fixed-size data such as weights, centroids and axes to and from DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.functions.matrices import to_matrix, to_vectors


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1)


def matrix_to_table(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a matrix to a DataFrame of ``number`` (zero-based row index) and ``vector``."""
    row_indices = np.arange(len(matrix), dtype=np.int32)
    arrow_table = pa.table({"number": row_indices, "vector": to_vectors(matrix)})
    return spark.createDataFrame(arrow_table).coalesce(1)


def collect_matrix(df: DataFrame) -> np.ndarray:
    """Collect a DataFrame created by :func:`matrix_to_table` back into a matrix."""
    return to_matrix(df.toArrow().sort_by("number")["vector"])
