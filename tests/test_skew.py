"""Tests that skew-aware operators match their plain equivalents and spread hot keys across tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    row_number,
    spark_partition_id,
)

from reelrank.operators.graphs import find_connected_components
from reelrank.operators.ordering import add_row_numbers, add_running_totals
from reelrank.operators.skew import salted_join
from reelrank.plans import curation
from reelrank.sources.small_tables import create_small_table
from tests.support.compare import rows
from tests.support.runs import LOW_LIMITS, session_with
from tests.support.tables import vector, write_tables


@pytest.fixture
def lopsided(cramped):
    """Skewed data with many repeated values: key 0 and null each hold a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    return cramped.range(900, numPartitions=6).selectExpr(
        "id", key_expr, "nullif(id % 7 - 2, 1) amount"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cramped, lopsided, how):
    left = lopsided.drop("id")
    right = cramped.range(60).selectExpr("id % 30 AS key", "id AS label")
    assert rows(salted_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    conf = {**LOW_LIMITS, "spark.sql.adaptive.coalescePartitions.enabled": False}
    session = session_with(spark, conf)
    identical_df = session.range(300, numPartitions=6).selectExpr("id div 1000 AS key")
    joined_df = salted_join(identical_df, session.range(1).toDF("key"), "key")
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_pairs_of_one_duplicate_group_span_multiple_partitions(spark, tmp_path):
    folder = write_tables(
        tmp_path, videos=[(video_id, "", "", vector(1)) for video_id in range(2000)]
    )
    pairs_df = curation.near_duplicate_videos(spark, folder)
    partition_sizes = [
        size for _, size in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) == 2000 * 1999 // 2


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, lopsided.select("key"), "key", "full")


def test_running_totals_and_row_numbers_match_plain_window(lopsided):
    non_null_df = lopsided.dropna(subset="key")
    order_by = [desc_nulls_first("amount"), col("id")]
    window = Window.partitionBy("key").orderBy(*order_by)
    totals_df = add_running_totals(
        non_null_df, ["key"], order_by, {"total": col("amount")}
    )
    assert rows(totals_df, "id", "total") == rows(
        non_null_df.select("id", F.sum("amount").over(window))
    )
    numbered_df = add_row_numbers(non_null_df, ["key"], order_by, "place")
    assert rows(numbered_df, "id", "place") == rows(
        non_null_df.select("id", row_number().over(window))
    )


def test_connected_components_handles_long_chains_and_stars(any_session):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, 1000 + leaf) for leaf in range(1, 300)]
    edges_df = create_small_table(
        any_session, [*chain, *star, (-2, -1), (-1, -2)], "node LONG, other LONG"
    )
    components_df = (
        find_connected_components(edges_df)
        .groupBy("group")
        .agg(F.min("node"), count("*"))
    )
    assert rows(components_df.drop("group")) == [(-2, 2), (0, 401), (1000, 300)]
