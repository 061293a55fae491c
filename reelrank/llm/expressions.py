"""Column expressions for text and for arrays of half-open ``(start, end)`` spans."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    translate,
    zip_with,
)

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def coalesce_text(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by the Unicode replacement character."""
    return make_valid_utf8("text").alias("text")


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def coalesce_spans(spans: Column | str) -> Column:
    """Replace a null span array with an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds)


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps that sorted, disjoint spans leave in ``[0, length)``. A gap may be empty."""
    starts = concat(array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], array(length)), span)
