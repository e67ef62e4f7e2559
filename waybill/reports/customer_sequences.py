"""Reports on each customer's shipment sequence, ordered by shipment date and then id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.conditions import is_false_or_null, first_matching_label
from waybill.functions.numbers import (
    COST_TOTAL_TYPE,
    WEIGHT_TOTAL_TYPE,
    ratio,
    total_cost,
    total_weight,
)
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import skew_safe_join
from waybill.plans.enrichment import plan_customer_blocks
from waybill.sources.tables import read_table
from waybill.workspace import materialize


def compute_running_spend(shipments: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the customer's running cost and ``window_days`` rolling count and cost per shipment.

    Most customers fit in one block, so their rolling totals use the same window partition as the
    running cost. A hot-key customer spans several blocks, so its rolling totals are computed from
    daily aggregates instead.
    """
    with_day = shipments.withColumn("day", F.unix_date("shipment_date"))
    partitioner = BlockPartitioner.plan(
        with_day, ["customer_id"], ["day", "shipment_id"]
    )
    daily_keys = ["customer_id", "day"]

    def rolling_totals(count: Column, cost: Column, *partition_keys: str) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy("day")
            .rangeBetween(1 - window_days, 0)
        )
        rolling_cost = F.sum(cost).over(window).cast(COST_TOTAL_TYPE)
        return F.struct(
            F.sum(count).over(window).alias("count"), rolling_cost.alias("cost")
        )

    hot_key_totals = materialize(
        with_day.filter(partitioner.is_hot())
        .groupBy(*daily_keys)
        .agg(F.count("*").alias("count"), total_cost().alias("cost"))
        .select(
            *daily_keys,
            rolling_totals(F.col("count"), F.col("cost"), "customer_id").alias(
                "recent"
            ),
        )
    )
    with_block = partitioner.label(
        skew_safe_join(with_day, hot_key_totals, daily_keys, spread_by="shipment_id")
    )
    block_totals = rolling_totals(
        F.lit(1), F.col("shipping_cost"), "customer_id", partitioner.column
    )
    return (
        ordered.scan(
            with_block, partitioner, running_cost=ordered.running_sum("shipping_cost")
        )
        .withColumn("recent", F.coalesce("recent", block_totals))
        .select(
            "shipment_id",
            "customer_id",
            "shipment_date",
            F.col("running_cost").cast(COST_TOTAL_TYPE),
            F.col("recent.count").alias(f"shipments_{window_days}d"),
            F.col("recent.cost").alias(f"cost_{window_days}d"),
        )
    )


def find_late_streaks(shipments: DataFrame, min_length: int = 3) -> DataFrame:
    """Return each customer's streaks of at least ``min_length`` consecutive late arrivals.

    Uses gaps and islands: the running count of on-time arrivals identifies each streak. Shipments
    that have not arrived neither extend nor break a streak.
    """
    arrived = shipments.filter(delivery.has_arrived()).select(
        "customer_id",
        "shipment_date",
        "shipment_id",
        delivery.delay_days().alias("delay"),
    )
    is_late = F.col("delay") > 0
    streak_id = ordered.running_sum(delivery.to_flag(~is_late))
    first_shipment = F.min(F.struct("shipment_date", "shipment_id"))
    return (
        ordered.scan(arrived, plan_customer_blocks(shipments), streak=streak_id)
        .filter(is_late)
        .groupBy("customer_id", "streak")
        .agg(
            first_shipment["shipment_id"].alias("first_shipment_id"),
            first_shipment["shipment_date"].alias("first_shipment_date"),
            F.max("shipment_date").alias("last_shipment_date"),
            F.count("*").alias("streak_length"),
            F.sum("delay").alias("total_delay_days"),
        )
        .filter(F.col("streak_length") >= min_length)
        .drop("streak")
    )


def compute_carrier_switch_rates(shipments: DataFrame) -> DataFrame:
    """Compute how often customers switch carriers, by the previous shipment's carrier and outcome.

    The previous shipment's outcome is evaluated as of the date the next one was sent.
    """
    delivery_info = F.struct(
        "carrier_id", "actual_delivery_date", delivery.is_late().alias("late")
    )
    with_previous = ordered.scan(
        shipments, plan_customer_blocks(shipments), last=ordered.lag(delivery_info)
    )
    outcome = first_matching_label(
        {
            "not_arrived": is_false_or_null(
                F.col("last.actual_delivery_date") <= F.col("shipment_date")
            ),
            "late": F.col("last.late"),
        }
    ).otherwise("on_time")
    switched = F.col("carrier_id") != F.col("last.carrier_id")
    return (
        with_previous.filter(F.col("last").isNotNull())
        .select("last.carrier_id", outcome.alias("outcome"), switched.alias("switched"))
        .groupBy("carrier_id", "outcome")
        .agg(F.count("*").alias("pair_count"), F.count_if("switched").alias("switches"))
        .withColumn("switch_rate", ratio("switches", "pair_count"))
    )


def find_consolidations(shipments: DataFrame, wait_days: int = 2) -> DataFrame:
    """Find batches of shipments per customer and lane sent within ``wait_days`` of the first.

    Each batch starts on the first shipment date outside the previous batch's window, so dates must
    be processed sequentially. The fold runs over daily totals, which bounds the array size by the
    number of calendar days.
    """
    group_keys = ("customer_id", "warehouse_id", "destination_region")
    daily_totals = shipments.groupBy(
        *group_keys, F.col("shipment_date").alias("day")
    ).agg(
        F.count("*").alias("count"),
        total_weight().alias("weight"),
        total_cost().alias("cost"),
    )
    daily_arrays = (
        daily_totals.groupBy(*group_keys)
        .agg(
            F.sum("count").alias("shipments"),
            F.sort_array(
                F.collect_list(F.struct("day", "count", "weight", "cost"))
            ).alias("days"),
        )
        .filter(F.col("shipments") >= 2)
    )

    def append_batch_start(acc: Column, day: Column) -> Column:
        current_start = F.try_element_at(acc, F.lit(-1))
        in_current_batch = day <= F.date_add(current_start, wait_days)
        return F.array_append(
            acc, F.when(in_current_batch, current_start).otherwise(day)
        )

    batch_starts = F.aggregate(
        "days.day", F.array().cast("array<date>"), append_batch_start
    )
    return (
        daily_arrays.withColumn("batch_start", batch_starts)
        .select(*group_keys, F.inline(F.arrays_zip("batch_start", "days")))
        .groupBy(*group_keys, "batch_start")
        .agg(
            F.max("days.day").alias("batch_end"),
            F.sum("days.count").alias("shipment_count"),
            F.sum("days.weight").cast(WEIGHT_TOTAL_TYPE).alias("total_weight_kg"),
            total_cost("days.cost").alias("total_shipping_cost"),
        )
        .filter(F.col("shipment_count") >= 2)
    )


def customer_running_spend(spark: SparkSession, source: str) -> DataFrame:
    """Report the customer's running spend and 30-day volume per shipment, for volume discounts."""
    return compute_running_spend(read_table(spark, source, "shipments"))


def customer_late_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find customers with three or more consecutive late deliveries."""
    return find_late_streaks(read_table(spark, source, "shipments"))


def carrier_switch_after_delay(spark: SparkSession, source: str) -> DataFrame:
    """Measure whether customers switch carriers more often after a late delivery."""
    return compute_carrier_switch_rates(read_table(spark, source, "shipments"))


def consolidation_batches(spark: SparkSession, source: str) -> DataFrame:
    """Find shipments that could have been consolidated by holding the first for up to two days."""
    is_eligible = delivery.has_valid_amounts() & ~delivery.has_status(
        delivery.CANCELLED
    )
    return find_consolidations(
        read_table(spark, source, "shipments").filter(is_eligible)
    )
