"""Helpers for reading shuffle metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _steps(node) -> Iterator:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _steps(node.plan())
    else:
        yield node
        children = node.children()
        for i in range(children.size()):
            yield from _steps(children.apply(i))


def collect_shuffle_metrics(df: DataFrame, metric: str = "dataSize") -> list[int]:
    """Execute the query and return ``metric`` for each shuffle, from last to first."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    exchanges = (node for node in _steps(plan) if node.nodeName() == "Exchange")
    return [node.metrics().apply(metric).value() for node in exchanges]


def record_shuffle_metrics(
    monkeypatch, module, session, metric: str = "dataSize"
) -> list[int]:
    """Patch ``module.materialize`` to record shuffle metrics for DataFrames in ``session``.

    Each materialized DataFrame extends the returned list with its :func:`collect_shuffle_metrics`.
    """
    recorded_metrics = []
    original_materialize = module.materialize

    def materialize_spy(df: DataFrame) -> DataFrame:
        if df.sparkSession is session:
            recorded_metrics.extend(collect_shuffle_metrics(df, metric))
        return original_materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return recorded_metrics
