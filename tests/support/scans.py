"""Helpers for reading Parquet scan metrics from a query's executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _count_scanned_rows(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _count_scanned_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return _count_scanned_rows(node.plan())
    if name.startswith("Scan parquet"):
        return node.metrics().apply("numOutputRows").value()
    children = node.children()
    return sum(_count_scanned_rows(children.apply(i)) for i in range(children.size()))


def collect_with_scan_count(df: DataFrame) -> tuple[list[tuple], int]:
    """Return the sorted result rows and the number of rows read by Parquet scans."""
    result = sorted(map(tuple, df.collect()))
    return result, _count_scanned_rows(df._jdf.queryExecution().executedPlan())
