"""DDL schemas for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

USERS = "user_id BIGINT, preferred_category STRING"
VIDEO_DETAILS = "video_id BIGINT, title STRING, category STRING"
VIDEOS = f"{VIDEO_DETAILS}, embedding ARRAY<FLOAT>"
INTERACTIONS = "user_id BIGINT, video_id BIGINT, watch_count BIGINT"

# Service calls. seq and query_id share one counter that increases in arrival order.
WATCH_EVENTS = f"seq BIGINT, {INTERACTIONS}, sent_at TIMESTAMP"
VIDEO_SUBMISSIONS = f"seq BIGINT, {VIDEO_DETAILS}, embedding ARRAY<DOUBLE>"
REQUESTS = "query_id BIGINT, query_text STRING, top_k INT, embedding ARRAY<FLOAT>"

FEEDBACK = "query_id BIGINT, video_id BIGINT, clicked BOOLEAN"
API_CALLS = "call_id BIGINT, endpoint STRING, body STRING, received_at TIMESTAMP"
CSV_FILES = "file_name STRING, dataset STRING, content STRING"

INPUT_TABLES = {
    "users": USERS,
    "videos": VIDEOS,
    "interactions": INTERACTIONS,
    "watch_events": WATCH_EVENTS,
    "video_submissions": VIDEO_SUBMISSIONS,
    "requests": REQUESTS,
    "feedback": FEEDBACK,
    "api_calls": API_CALLS,
    "burst_calls": API_CALLS,
    "csv_files": CSV_FILES,
}


def empty_frame(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the query planner knows is empty."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema_ddl)
    ]
    return spark.range(0).select(*null_columns)
