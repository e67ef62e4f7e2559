"""Warehouse reports: daily utilization, overdue backlog aging and volume balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.conditions import first_matching_label
from waybill.functions.numbers import ratio, total_cost
from waybill.operators.balances import compute_daily_balances, cross_join_days
from waybill.operators.joins import skew_safe_join
from waybill.sources.tables import read_table
from waybill.workspace import materialize


def _is_not_cancelled() -> Column:
    return ~delivery.has_status(delivery.CANCELLED)


def count_open_shipments(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count sent and end-of-day open shipments per warehouse, for each date with any shipment."""
    counts_df = materialize(
        shipments.groupBy("warehouse_id", "shipment_date", "actual_delivery_date").agg(
            F.count_if(_is_not_cancelled()).alias("count")
        )
    )

    def to_intervals(df: DataFrame, measure: str, end_date: Column) -> DataFrame:
        interval_cols = (
            F.col("shipment_date").alias("valid_from"),
            end_date.alias("valid_to"),
        )
        return df.select("warehouse_id", *interval_cols, F.col("count").alias(measure))

    open_counts_df = counts_df.filter(
        ~delivery.has_arrived() | (delivery.delivery_days() > 0)
    )
    sent_intervals_df = to_intervals(
        counts_df, "sent_shipments", F.date_add("shipment_date", 1)
    )
    open_intervals_df = to_intervals(
        open_counts_df, "open_shipments", F.col("actual_delivery_date")
    )
    date_spine_df = cross_join_days(
        warehouses, counts_df.select(F.col("shipment_date").alias("load_date"))
    )
    daily_load_df = compute_daily_balances(
        sent_intervals_df.unionByName(open_intervals_df, allowMissingColumns=True),
        date_spine_df,
        "warehouse_id",
        "load_date",
        ("sent_shipments", "open_shipments"),
    )
    utilization = F.when(F.col("capacity") > 0, ratio("open_shipments", "capacity"))
    return daily_load_df.join(warehouses, "warehouse_id").select(
        *daily_load_df.columns, utilization.alias("utilization")
    )


def compute_backlog_aging(shipments: DataFrame) -> DataFrame:
    """Aggregate overdue, undelivered shipments by carrier, warehouse and age band.

    The latest shipment date is used as the as-of date.
    """
    as_of_date = shipments.select(F.max("shipment_date")).scalar()
    age = F.col("age")
    age_band = first_matching_label({"1-7": age <= 7, "8-30": age <= 30}).otherwise(
        "31+"
    )
    return (
        shipments.filter(~delivery.has_arrived() & _is_not_cancelled())
        .withColumn("age", F.datediff(as_of_date, "expected_delivery_date"))
        .filter(age > 0)
        .groupBy("carrier_id", "warehouse_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("overdue_shipments"),
            F.count_distinct("customer_id").alias("customers_waiting"),
            total_cost().alias("total_shipping_cost"),
            F.max(age).alias("max_days_overdue"),
        )
    )


def _lanes_with_targets(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return monthly lane volumes with each warehouse's capacity-proportional ``target``."""
    capacities_df = warehouses.filter(F.col("capacity") > 0).select(
        "warehouse_id", "capacity"
    )
    lanes_df = (
        shipments.filter(_is_not_cancelled())
        .groupBy(
            delivery.month_start().alias("month_start"),
            "warehouse_id",
            "destination_region",
        )
        .agg(F.count("*").alias("actual_shipments"))
        .join(capacities_df, "warehouse_id")
    )
    month_window = Window.partitionBy("month_start")
    capacity_share = ratio("capacity", F.sum("capacity").over(month_window))
    targets_df = (
        lanes_df.groupBy("month_start", "warehouse_id", "capacity")
        .agg(F.sum("actual_shipments").alias("sent"))
        .select(
            "month_start",
            "warehouse_id",
            (F.sum("sent").over(month_window) * capacity_share).alias("target"),
        )
    )
    return lanes_df.join(targets_df, ["month_start", "warehouse_id"])


def balance_volumes(
    shipments: DataFrame, warehouses: DataFrame, iterations: int = 20
) -> DataFrame:
    """Rebalance monthly lane volumes using iterative proportional fitting.

    Each iteration scales every warehouse's planned volume to its capacity share, then rescales
    every destination to its actual demand. A destination's demand is therefore allocated across
    its lanes in proportion to actual volume times a per-warehouse factor. Only those factors change
    between iterations, so lanes are materialized once, by destination, and never reshuffled.
    """
    lane_struct = F.struct("warehouse_id", "actual_shipments", "target")
    destinations_df = materialize(
        _lanes_with_targets(shipments, warehouses)
        .groupBy("month_start", "destination_region")
        .agg(
            F.sum("actual_shipments").alias("demand"),
            F.collect_list(lane_struct).alias("lanes"),
        )
    )

    def lane_weight(lane: Column) -> Column:
        return lane["actual_shipments"] * F.coalesce(
            F.col("factors")[lane["warehouse_id"]], F.lit(1)
        )

    def allocate_demand(df: DataFrame) -> DataFrame:
        total_weight = F.aggregate(
            "lanes", F.lit(0.0), lambda acc, lane: acc + lane_weight(lane)
        )
        scaled_df = df.withColumn("scale", F.col("demand") / total_weight)
        exploded_df = scaled_df.withColumn("lane", F.explode("lanes"))
        return exploded_df.select(
            "*",
            "lane.*",
            (F.col("scale") * lane_weight(F.col("lane"))).alias("planned"),
        )

    plan_df = allocate_demand(
        destinations_df.withColumn("factors", F.lit(None).cast("map<string, double>"))
    )
    factor = F.max("target") / F.sum(F.col("actual_shipments") * F.col("scale"))
    factor_map = F.map_from_entries(F.collect_list(F.struct("warehouse_id", "factor")))
    for _ in range(iterations):
        warehouse_factors_df = plan_df.groupBy("month_start", "warehouse_id").agg(
            factor.alias("factor")
        )
        factors_df = materialize(
            warehouse_factors_df.groupBy("month_start").agg(factor_map.alias("factors"))
        )
        plan_df = allocate_demand(
            skew_safe_join(
                destinations_df,
                factors_df,
                "month_start",
                spread_by="destination_region",
            )
        )
    key_cols = ("month_start", "warehouse_id", "destination_region")
    return plan_df.select(
        *key_cols, "actual_shipments", F.col("planned").alias("planned_shipments")
    )


def warehouse_daily_load(spark: SparkSession, source: str) -> DataFrame:
    """Report daily open shipments and capacity utilization per warehouse."""
    warehouses = read_table(spark, source, "warehouses")
    return count_open_shipments(read_table(spark, source, "shipments"), warehouses)


def overdue_backlog_ageing(spark: SparkSession, source: str) -> DataFrame:
    """Report the aging of overdue, undelivered shipments, which the mart's delay metrics omit."""
    return compute_backlog_aging(read_table(spark, source, "shipments"))


def warehouse_volume_balancing(spark: SparkSession, source: str) -> DataFrame:
    """Rebalance lane volumes so that each warehouse's load is proportional to its capacity."""
    warehouses = read_table(spark, source, "warehouses")
    return balance_volumes(read_table(spark, source, "shipments"), warehouses)
