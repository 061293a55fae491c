"""A landing directory for API calls that serves as a streaming file source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.operators.skew import salted_join
from reelrank.sources import files
from reelrank.sources.scratch import materialize


class Inbox:
    """Parquet files with the given ``schema``, in one directory per delivery under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark, self._columns = spark, schema
        self._drafts = f"{root}/drafts"
        self._delivered = f"{root}/delivered"
        files.make_folder(spark, self._delivered)

    def read_stream(self) -> DataFrame:
        """Return the delivered calls as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._columns).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._delivered)

    def deliveries(self) -> list[str]:
        """List the names of all deliveries so far."""
        return files.list_child_names(self._spark, self._delivered)

    def is_empty(self) -> bool:
        """Return whether the inbox has no deliveries yet."""
        return not self.deliveries()

    def undelivered(self, calls: DataFrame, seq_col: str) -> DataFrame:
        """Return the calls whose ``seq_col`` value is in no delivery, including late arrivals."""
        if self.is_empty():
            return calls
        min_seq, max_seq = calls.agg(F.min(seq_col), F.max(seq_col)).first()
        reader = self._spark.read.schema(self._columns).option(
            "recursiveFileLookup", True
        )
        in_range = col(seq_col).between(lit(min_seq), lit(max_seq))
        delivered_keys = (
            reader.parquet(self._delivered).filter(in_range).select(seq_col).distinct()
        )
        return materialize(salted_join(calls, delivered_keys, seq_col, "left_anti"))

    def deliver(self, calls: DataFrame, name: str | None = None) -> None:
        """Publish ``calls`` under an unused ``name``. Running streams see them atomically."""
        staging_id = uuid.uuid4().hex
        calls.write.parquet(f"{self._drafts}/{staging_id}")
        final_path = f"{self._delivered}/{name or staging_id}"
        files.rename_to_final_path(
            self._spark, f"{self._drafts}/{staging_id}", final_path
        )
