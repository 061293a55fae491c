"""User-level A/B tests: deterministic arm assignment and CUPED-adjusted treatment effects.

Pre-experiment activity explains much of the variance in what users watch during a test. Adjusting
for it leaves the expected effect unchanged and reduces its standard error (CUPED; Deng et al.,
2013).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    md5,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from reelrank.operators.skew import choose_partitions_by_size
from reelrank.sources.scratch import materialize

ARMS = ("control", "treatment")
METRICS = ("events", "videos", "active")


def assign_arms(users: DataFrame, experiment: str) -> DataFrame:
    """Assign each user an ``arm`` based only on a hash of their id and the experiment name."""
    user_hash = md5(concat(lit(f"{experiment}:"), col("user_id").cast("string")))
    arm = when(user_hash < "8", ARMS[0]).otherwise(ARMS[1]).alias("arm")
    return users.select(lit(experiment).alias("experiment"), "user_id", arm)


def _aggregate_user_activity(
    assignments: DataFrame, before: DataFrame, during: DataFrame
) -> DataFrame:
    """Return each user's arm and their metrics ``_before`` and ``_during`` the test."""
    events = before.select("user_id", "video_id", lit(False).alias("in_test"))
    events = events.union(during.select("user_id", "video_id", lit(True)))
    # Few rows share a (user, video) pair, so map-side aggregation would only waste task memory.
    num_partitions = choose_partitions_by_size(events)
    events = events.repartition(num_partitions, "user_id", "video_id")
    pair_counts = events.groupBy("user_id", "video_id").agg(
        count_if(~col("in_test")).alias("before"), count_if("in_test").alias("during")
    )
    agg_exprs = []
    for period in ("before", "during"):
        watched = col(period) > 0
        agg_exprs += [
            F.sum(period).alias(f"events_{period}"),
            count(when(watched, col("video_id"))).alias(f"videos_{period}"),
            F.max(watched.cast("long")).alias(f"active_{period}"),
        ]
    activity = (
        pair_counts.repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(*agg_exprs)
    )
    return (
        assignments.repartition(num_partitions, "user_id")
        .join(activity, "user_id", "left")
        .fillna(0)
    )


def _metric_comparison(metric: str, slope: float) -> Column:
    """Build the aggregate struct that compares the arms on one metric, given its CUPED slope."""
    outcome = col(f"{metric}_during")
    adjusted = outcome - slope * col(f"{metric}_before")
    arm_filters = {arm: col("arm") == arm for arm in ARMS}
    control, treatment = (when(in_arm, adjusted) for in_arm in arm_filters.values())
    variance = sum(
        try_divide(var_samp(arm), count(arm)) for arm in (control, treatment)
    )
    return struct(
        lit(metric).alias("metric"),
        *(
            count_if(in_arm).alias(f"{arm}_users")
            for arm, in_arm in arm_filters.items()
        ),
        *(
            avg(when(in_arm, outcome)).alias(f"{arm}_mean")
            for arm, in_arm in arm_filters.items()
        ),
        (avg(treatment) - avg(control)).alias("effect"),
        sqrt(variance).alias("std_error"),
    )


def compare_arms(
    assignments: DataFrame, before: DataFrame, during: DataFrame
) -> DataFrame:
    """Return each arm's size and mean, the adjusted ``effect`` and its ``std_error`` per metric.

    ``before`` and ``during`` are watch logs. For each user, ``events`` is the row count, ``videos``
    is the distinct video count and ``active`` is 1 if they have any rows. Users without an arm are
    ignored, and a statistic is null if an arm has too few users to compute it.
    """
    users = materialize(_aggregate_user_activity(assignments, before, during))
    slopes = users.agg(
        *(regr_slope(f"{m}_during", f"{m}_before") for m in METRICS)
    ).first()
    comparisons = (
        _metric_comparison(metric, slope or 0.0)
        for metric, slope in zip(METRICS, slopes)
    )
    return users.agg(array(*comparisons).alias("rows")).select(inline("rows"))
