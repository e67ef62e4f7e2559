"""Tests comparing the generic operators with plain Spark or brute force on skewed data."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.comparing import get_physical_plan, collect_sorted_rows
from waybill.operators import checks, kmeans, ordered, records
from waybill.operators.balances import compute_daily_balances, cross_join_days
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.components import connected_components
from waybill.operators.joins import skew_safe_join, sift, rows_rejected_by_key_filter
from waybill.operators.ranks import value_at_rank
from waybill.operators.search import constant_array, count_at_most
from waybill.workspace import materialize

NUM_ROWS = 12_000


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of rows share one key and day, and a sixth have null keys."""
    rng = random.Random(0)
    keys = [("hot", "hot", None, *[f"k{n % 501}"] * 3)[n % 6] for n in range(NUM_ROWS)]
    return materialize(
        table(
            spark,
            key=keys,
            day=[7 if key == "hot" else rng.choice([None, 1, 2, 3]) for key in keys],
            id=[rng.choice("aZ\uffee\U0001f69a") + str(n) for n in range(NUM_ROWS)],
            value=[rng.choice([None, *range(-9, 60)]) for _ in range(NUM_ROWS)],
        )
    )


@pytest.mark.parametrize("items", [[], [3], [1, 1, 4], [0, 2, 2, 2, 5, 7, 8, 8]])
def test_count_at_most_matches_brute_force(spark, items):
    count_col = count_at_most(
        constant_array(map(str, items), LongType()), F.col("id"), len(items)
    )
    expected = [
        (value, sum(item <= value for item in items)) for value in range(-1, 10)
    ]
    assert collect_sorted_rows(spark.range(-1, 10).select("id", count_col)) == expected


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("method", [BlockPartitioner.label, BlockPartitioner.scatter])
def test_blocks_are_smaller_than_half_an_average_partition(skewed, keys, method):
    partitioner = BlockPartitioner.plan(skewed, keys, ["day", "id"])
    block_sizes = method(partitioner, skewed).groupBy(*keys, partitioner.column).count()
    assert block_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 16


def test_only_hot_keys_are_split(skewed):
    hot_df = skewed.filter(BlockPartitioner.plan(skewed, ["key"], ["id"]).is_hot())
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(None,), ("hot",)]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sampled", ["true", "value > 50", "false"])
def test_scan_matches_window_functions_regardless_of_sample(skewed, keys, sampled):
    sparse_col = F.when(F.col("id").endswith("000"), F.struct("value", "id"))
    actual = ordered.scan(
        skewed,
        BlockPartitioner.plan(skewed.filter(sampled), keys, ["day", "id"]),
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        peak=ordered.preceding_max(sparse_col),
    )
    window = Window.partitionBy(*keys).orderBy("day", "id")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.max(sparse_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = table(
        spark, key=["hot", "hot", "k1", None, "unused"], name=list("abcde")
    )
    joined_df = skew_safe_join(skewed, lookup_df, "key", how, spread_by="id")
    assert re.search(
        r"hashpartitioning\(key#\d+, _block_key", get_physical_plan(joined_df)
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_safe_join_matches_int_and_long_keys(spark, without_broadcasts):
    df = spark.range(3000).withColumn("key", F.least("id", F.lit(1)))
    lookup_df = table(spark, key=pa.array([0, 1], pa.int32()), name=["rare", "hot"])
    counts = (
        skew_safe_join(df, lookup_df, "key", spread_by="id").groupBy("name").count()
    )
    assert collect_sorted_rows(counts) == [("hot", 2999), ("rare", 1)]


def test_skew_safe_join_broadcasts_small_table_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        skew_safe_join(
            skewed, table(spark, key=["hot"], name=["a"]), "key", spread_by="id"
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_key_filter_keeps_matching_rows_across_key_types(spark):
    df = spark.range(100)
    keys_df = table(spark, id=pa.array([3, 3, None, 700], pa.int32()))
    assert collect_sorted_rows(sift(df, keys_df, "id")) == [(3,)]
    assert rows_rejected_by_key_filter(df, keys_df, "id").count() == 99


def test_key_filter_has_few_false_positives_with_millions_of_keys(
    spark, without_broadcasts
):
    filtered_df = sift(spark.range(1_900_000, 2_500_000), spark.range(2_000_000), "id")
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 2e6), F.count_if(F.col("id") >= 2e6)
    ).first()
    assert true_positives == 100_000 and false_positives < 1000


def test_latest_records_without_version_column_ignore_row_order(spark):
    df = table(spark, key=[1, 1, 1, 2], a=[None, 5, 5, None], b=["z", "a", "b", None])
    for ordering in (F.asc("b"), F.desc("b")):
        latest_df = records.get_latest_records(df.orderBy(ordering), "key", by=None)
        assert collect_sorted_rows(latest_df) == [(1, 5, "b"), (2, None, None)]


def test_null_keys_do_not_supersede_each_other(spark):
    df = table(spark, key=["a", "a", "a", None, None], version=[1, 1, 2, 3, 4])
    assert collect_sorted_rows(records.mark_superseded(df, "key", by="version")) == [
        (None, 3, 1, False),
        (None, 4, 1, False),
        ("a", 1, 2, True),
        ("a", 2, 1, False),
    ]


def test_key_profile_counts_duplicate_keys_and_duplicate_rows_separately(spark):
    df = table(spark, key=["a", "a", "a", "", "A", None, None])
    assert collect_sorted_rows(checks.profile_key(df, "key")) == [(7, 2, 1, 2)]


@pytest.mark.parametrize("bucket_width", [1, 10, 1000])
def test_value_at_rank_is_exact_for_any_bucketing(skewed, bucket_width):
    df = skewed.dropna().withColumn("bucket", F.floor(F.col("value") / bucket_width))
    actual = value_at_rank(
        df, ["key"], "value", "bucket", lambda n: F.ceil(n / 3), spread_by="id"
    )
    groups = collect_sorted_rows(
        df.groupBy("key").agg(F.sort_array(F.collect_list("value")))
    )
    assert collect_sorted_rows(actual) == [
        (key, len(v), v[(len(v) - 1) // 3]) for key, v in groups
    ]


def test_daily_balances_sum_active_intervals(spark):
    dates = [date(2026, 1, 1) + timedelta(n) for n in range(6)]
    intervals_df = table(
        spark,
        key=["a", "a", "a", "other"],
        valid_from=[None, dates[1], dates[3], dates[0]],
        valid_to=[dates[2], None, dates[4], None],
        load=[1, 10, 100, 7],
    )
    days_df = table(spark, day=[dates[n] for n in (0, 2, 2, 3)])
    grid_df = cross_join_days(table(spark, key=["a", "b"]), days_df)
    result = collect_sorted_rows(
        compute_daily_balances(intervals_df, grid_df, "key", "day", ["load"])
    )
    assert [load for _, _, load in result] == [1, 10, 110, 0, 0, 0]


def test_connected_components_handle_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1200))]
    edges += [(3001, 3002), (3002, 3000), (3000, 3001), (3001, 3000), (4000, 4000)]
    actual = connected_components(
        table(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    nodes = {node for edge in edges for node in edge}
    root_by_node = {
        node: max(root for root in (0, 1000, 3000, 4000) if root <= node)
        for node in nodes
    }
    assert collect_sorted_rows(actual) == sorted(
        pair for pair in root_by_node.items() if pair[0] != pair[1]
    )


def test_kmeans_centroids_are_independent_of_partitioning(spark):
    centroids = np.array([[-2.0, 0.0], [0.0, 2.0], [2.0, -1.0]])
    points = np.repeat(centroids, 200, axis=0) + np.random.default_rng(0).normal(
        0, 0.2, (600, 2)
    )
    points_df = table(spark, x=points[:, 0], y=points[:, 1])
    fits = [
        kmeans.fit_centroids(points_df.repartition(n), ["x", "y"], 3) for n in (2, 7)
    ]
    np.testing.assert_array_equal(*fits)
    np.testing.assert_allclose(fits[0], centroids, atol=0.05)
