"""Persist a catalog with its popularity and full embeddings to avoid re-embedding on restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import StructType

from reelrank.operators.skew import spread
from reelrank.sources import schemas
from reelrank.sources.exports import csv_folder, export_csv, read_exported_csv
from reelrank.sources.store import Store, Table

SAVED_CATALOG = Table(
    "catalog",
    f"{schemas.VIDEO_DETAILS}, popularity_score BIGINT, embedding ARRAY<FLOAT>",
)


def export_catalog(catalog: DataFrame, path: str) -> None:
    """Export a catalog to ``path`` as CSV, serializing each embedding as a full JSON array."""
    export_csv(spread(catalog).withColumn("embedding", to_json("embedding")), path)


def read_exported_catalog(
    spark: SparkSession, path: str, schema_ddl: str = SAVED_CATALOG.columns
) -> DataFrame:
    """Read an exported catalog with the given schema, restoring float32 embeddings losslessly."""
    csv_schema = StructType()
    for field in StructType.fromDDL(schema_ddl):
        csv_schema.add(
            field.name, "string" if field.name == "embedding" else field.dataType
        )
    df = read_exported_csv(spark, path, csv_schema)
    return df.withColumn("embedding", from_json("embedding", "ARRAY<FLOAT>"))


def save_catalog(store: Store, catalog: DataFrame) -> DataFrame:
    """Store a catalog as a typed table, export it to ``catalog_csv`` and read the export back."""
    export_path = csv_folder(store.root, SAVED_CATALOG.name)
    with store.commit() as commit:
        saved_df = commit.replace(SAVED_CATALOG, catalog)
    export_catalog(saved_df, export_path)
    return read_exported_catalog(store.spark, export_path)
