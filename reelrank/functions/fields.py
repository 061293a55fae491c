"""Column expressions that normalize or derive the fields of videos, requests and events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    trim,
    when,
    xxhash64,
)

from reelrank import defaults

TOKEN_PATTERN = "[a-z0-9_]+"


def video_text() -> Column:
    """Build the text to embed for a video: title and category, space-separated, skipping nulls."""
    return concat_ws(" ", "title", "category")


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and extract tokens made of ASCII letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def normalize_category(category: Column | str) -> Column:
    """Trim spaces from a category and lowercase it; null becomes the empty string."""
    return coalesce(lower(trim(category)), lit(""))


def parse_long(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer; null for any other text."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def event_watch_count() -> Column:
    """Return a new event's watch count, or the default if it is null."""
    return coalesce("watch_count", lit(defaults.DEFAULT_WATCH_COUNT))


def total_watch_count() -> Column:
    """Aggregate function: sum the logged watch counts, treating nulls as zero."""
    return coalesce(F.sum("watch_count"), lit(0))


def to_utc_datetime(timestamp_col: str) -> Column:
    """Convert a timestamp column to a UTC datetime, regardless of the session time zone."""
    return expr(
        f"timestampadd(SECOND, unix_seconds({timestamp_col}), TIMESTAMP_NTZ '1970-01-01')"
    )


def fingerprint(*columns: str) -> Column:
    """Compute a 128-bit hash of the columns for use as a compact join key."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )
