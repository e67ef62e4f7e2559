"""Carrier on-time performance reports: trends, rankings and subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery, performance
from waybill.functions.numbers import ratio, total_cost
from waybill.sources.tables import read_table


def build_monthly_scorecard(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute monthly volume, cost and on-time rate per carrier, with rank and prior-month rate."""
    monthly_stats = shipments.groupBy(
        "carrier_id", delivery.month_start().alias("month_start")
    ).agg(
        F.count("*").alias("shipment_count"),
        total_cost().alias("total_shipping_cost"),
        F.avg(delivery.on_time_flag()).alias("on_time_rate"),
        F.avg(delivery.delay_days()).alias("avg_delay_days"),
    )
    rate = F.col("on_time_rate")
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(rate.desc_nulls_last())
    )
    month_index = 12 * F.year("month_start") + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("carrier_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_stats.join(carriers, "carrier_id", "left").select(
        "carrier_id",
        "month_start",
        "carrier_name",
        "service_level",
        "shipment_count",
        "total_shipping_cost",
        "on_time_rate",
        "avg_delay_days",
        F.when(rate.isNotNull(), rank).alias("on_time_rank"),
        F.max(rate).over(previous_month_window).alias("previous_on_time_rate"),
    )


def compute_rolling_on_time_rate(
    shipments: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute on-time rates per carrier and arrival date over rolling calendar-day windows."""
    daily_counts = (
        shipments.filter(delivery.has_arrived())
        .groupBy("carrier_id", F.col("actual_delivery_date").alias("arrival_date"))
        .agg(
            F.count("*").alias("arrivals"),
            F.sum(delivery.on_time_flag()).alias("on_time_arrivals"),
        )
    )
    carrier_window = Window.partitionBy("carrier_id").orderBy("day")
    windows = {days: carrier_window.rangeBetween(1 - days, 0) for days in window_days}
    rates = {
        f"on_time_rate_{days}d": ratio(
            F.sum("on_time_arrivals").over(w), F.sum("arrivals").over(w)
        )
        for days, w in windows.items()
    }
    return (
        daily_counts.withColumn("day", F.unix_date("arrival_date"))
        .withColumns(rates)
        .drop("day")
    )


def build_performance_cube(shipments: DataFrame) -> DataFrame:
    """Build a cube of the mart's counts, cost and delay rate by region, carrier and month.

    Shipments are pre-aggregated at the finest grain so the cube expands only the aggregated rows.
    """
    dimensions = ("destination_region", "carrier_id", "month_start")
    with_month = shipments.withColumns({"month_start": delivery.month_start()})
    return (
        with_month.withColumns(performance.model_flags())
        .groupBy(*dimensions)
        .agg(*performance.tallies())
        .cube(*dimensions)
        .agg(*performance.merged_tallies())
        .filter(F.col("total_shipments") > 0)
        .select(*dimensions, *performance.headline_measures())
    )


def monthly_carrier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly volume, cost and on-time performance per carrier, ranked by on-time rate."""
    carriers = read_table(spark, source, "carriers")
    return build_monthly_scorecard(read_table(spark, source, "shipments"), carriers)


def rolling_on_time_rate(spark: SparkSession, source: str) -> DataFrame:
    """Track each carrier's rolling 7-day and 28-day on-time rates by arrival date."""
    return compute_rolling_on_time_rate(read_table(spark, source, "shipments"))


def performance_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mart's dashboard metrics for every combination of region, carrier and month."""
    return build_performance_cube(read_table(spark, source, "shipments"))
