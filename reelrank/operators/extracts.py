"""Split recorded events into extracts by client timestamp, as a periodic batch loader would."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

_DAY_SECONDS = 86_400


@dataclass(frozen=True)
class Periods:
    """Epoch-aligned periods of ``days`` UTC days. Each extract looks back ``overlap_days``."""

    days: int
    overlap_days: int = 0

    def __post_init__(self) -> None:
        if self.days < 1 or self.overlap_days < 0:
            raise ValueError(
                f"a period needs a day, and its overlap cannot be negative: {self}"
            )

    def first_day(self) -> Column:
        """Return the start date of an event's period, or null if ``sent_at`` is null."""
        period_index = floor(unix_seconds("sent_at") / (self.days * _DAY_SECONDS))
        return date_from_unix_date((period_index * self.days).cast("int"))

    def extracts(self, events: DataFrame) -> Iterator[DataFrame]:
        """Yield one extract per non-empty period, oldest first, then events with no ``sent_at``.

        Each extract is a range filter on ``sent_at``, so a source clustered by time can skip the
        rest. The list of periods collected is bounded by the date range, not by the event count.
        """
        start_days = (
            events.select(unix_date(self.first_day()).alias("day")).distinct().toArrow()
        )
        sent_at = col("sent_at")
        for start_day in start_days.sort_by("day")["day"].to_pylist():
            if start_day is None:
                yield events.filter(sent_at.isNull())
            else:
                day_bounds = start_day - self.overlap_days, start_day + self.days
                start_ts, end_ts = (
                    timestamp_seconds(lit(day * _DAY_SECONDS)) for day in day_bounds
                )
                yield events.filter((sent_at >= start_ts) & (sent_at < end_ts))
