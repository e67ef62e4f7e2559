"""Find the row at a given rank in each group without sorting the group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.joins import skew_safe_join
from waybill.workspace import materialize

RankFunction = Callable[[Column], Column]


def _find_row_at_rank(
    counts_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row in each group where the cumulative count reaches ``rank``."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_count = F.sum("count").over(window) - F.col("count")
    ranked_df = counts_df.withColumn("rank_within", F.col("rank") - preceding_count)
    return ranked_df.filter(F.col("rank_within").between(1, F.col("count")))


def find_rank_bucket(
    df: DataFrame, keys: Sequence[str], bucket_col: str, rank_fn: RankFunction
) -> DataFrame:
    """Find the bucket in each group that contains the 1-based rank ``rank_fn(group size)``.

    ``bucket_col`` must be non-decreasing in the sort order and have bounded cardinality; only
    its histogram is shuffled. The materialized result contains the keys, ``group_rows``,
    ``rank``, ``rank_bucket`` and ``rank_within`` (the rank within that bucket).
    """
    histogram_df = (
        df.groupBy(*keys, F.col(bucket_col).alias("rank_bucket"))
        .count()
        .withColumn("group_rows", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("rank", rank_fn(F.col("group_rows")))
    )
    return materialize(
        _find_row_at_rank(histogram_df, keys, "rank_bucket").drop("count")
    )


def value_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_col: str,
    rank_fn: RankFunction,
    *,
    spread_by: str,
) -> DataFrame:
    """Return ``group_rows`` and the exact value at rank ``rank_fn(group size)`` for each group.

    The first pass finds the bucket (see :func:`find_rank_bucket`); the second counts its values.
    """
    rank_buckets_df = find_rank_bucket(df, keys, bucket_col, rank_fn).select(
        *keys,
        "group_rows",
        F.col("rank_bucket").alias(bucket_col),
        F.col("rank_within").alias("rank"),
    )
    candidates_df = skew_safe_join(
        df, rank_buckets_df, [*keys, bucket_col], "inner", spread_by=spread_by
    )
    counts_df = candidates_df.groupBy(*keys, "group_rows", "rank", value_col).count()
    return _find_row_at_rank(counts_df, keys, value_col).select(
        *keys, "group_rows", value_col
    )
