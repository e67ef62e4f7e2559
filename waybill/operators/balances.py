"""Daily balances over validity intervals, without joining every row to every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cross_join_days(keys_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Repeat each row of ``keys_df`` once per distinct date in the single-column ``days_df``.

    The dates are collected into one array, whose size is bounded by the number of calendar days.
    """
    (day_col,) = days_df.columns
    return keys_df.withColumn(
        day_col, F.explode(days_df.distinct().select(F.collect_list(day_col)).scalar())
    )


def compute_daily_balances(
    intervals: DataFrame,
    date_spine: DataFrame,
    key: str,
    day_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over the active intervals for each ``key`` and day in ``date_spine``.

    An interval is active from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound
    is unbounded. Each interval becomes a positive and a negative delta. These are netted per key
    and day before the running sum, so a window partition has at most one row per calendar day.
    """

    def make_event(date_col: str, sign: int) -> Column:
        return F.struct(F.col(date_col).alias(day_col), F.lit(sign).alias("_sign"))

    end_event = F.when(F.col("valid_to").isNotNull(), make_event("valid_to", -1))
    deltas = (
        intervals.groupBy(key, "valid_from", "valid_to")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            key, *measures, F.inline(F.array(make_event("valid_from", 1), end_event))
        )
        .select(
            key,
            day_col,
            *((F.col(name) * F.col("_sign")).alias(name) for name in measures),
        )
    )
    requested_days = date_spine.select(key, day_col, F.lit(True).alias("_wanted"))
    net_deltas = (
        deltas.unionByName(requested_days, allowMissingColumns=True)
        .groupBy(key, day_col)
        .agg(
            F.max("_wanted").alias("_wanted"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    running_window = Window.partitionBy(key).orderBy(F.asc_nulls_first(day_col))
    totals = {
        name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
        for name in measures
    }
    return net_deltas.withColumns(totals).filter("_wanted").drop("_wanted")
