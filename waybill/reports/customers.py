"""Customer shipping reports: totals, cohorts and rankings.

Each report first aggregates shipments to a few rows per customer. Spark partially aggregates
before the shuffle, so high-volume customers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import COST_TOTAL_TYPE, null_to_zero, ratio, total_cost
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.sources.tables import read_table
from waybill.workspace import materialize


def summarize_customers(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute shipping metrics and the main carrier per customer, including inactive customers."""
    per_carrier = shipments.groupBy("customer_id", "carrier_id").agg(
        F.count("*").alias("count"),
        total_cost().alias("cost"),
        F.min("shipment_date").alias("first"),
        F.max("shipment_date").alias("last"),
        F.sum(delivery.on_time_flag()).alias("on_time"),
        F.count(delivery.on_time_flag()).alias("arrived"),
    )
    active_span_days = F.datediff(F.max("last"), F.min("first"))
    totals = per_carrier.groupBy("customer_id").agg(
        F.sum("count").alias("shipment_count"),
        total_cost("cost").alias("total_shipping_cost"),
        F.min("first").alias("first_shipment_date"),
        F.max("last").alias("last_shipment_date"),
        ratio(active_span_days, F.sum("count") - 1).alias("avg_gap_days"),
        ratio(F.sum("on_time"), F.sum("arrived")).alias("on_time_rate"),
        F.min_by("carrier_id", F.struct(-F.col("count"), "carrier_id")).alias(
            "main_carrier_id"
        ),
    )
    all_customers = customers.select("customer_id").join(totals, "customer_id", "left")
    return all_customers.withColumns(
        {c: null_to_zero(c) for c in ("shipment_count", "total_shipping_cost")}
    )


def compute_cohort_retention(shipments: DataFrame) -> DataFrame:
    """Compute retention and spend by cohort (month of first shipment) and months elapsed."""
    monthly_spend = shipments.groupBy(
        "customer_id", delivery.month_start().alias("month")
    ).agg(total_cost().alias("cost"))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), total_cost("cost").alias("cost"))
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_customers",
        ratio("active_customers", "cohort_customers").alias("retention"),
        F.col("cost").alias("total_shipping_cost"),
    )


def rank_within_regions(
    shipments: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by cost per destination region, breaking ties by lowest id.

    Spark applies the top-N limit within each task before shuffling by region. Names are then
    looked up with a semi join, so the customer table is scanned but not shuffled.
    """
    totals = shipments.groupBy("destination_region", "customer_id").agg(
        F.count("*").alias("shipment_count"),
        total_cost().alias("total_shipping_cost"),
        F.count_if(delivery.is_late()).alias("delayed_shipments"),
    )
    rank_window = Window.partitionBy("destination_region").orderBy(
        F.desc("total_shipping_cost"), "customer_id"
    )
    ranked = totals.withColumn("cost_rank", F.row_number().over(rank_window))
    top_customers = materialize(ranked.filter(F.col("cost_rank") <= top_n))
    customer_names = customers.join(top_customers, "customer_id", "left_semi")
    return top_customers.join(customer_names, "customer_id", "left").select(
        "destination_region",
        "cost_rank",
        "customer_id",
        "customer_name",
        "shipment_count",
        "total_shipping_cost",
        "delayed_shipments",
    )


def rank_by_spend(shipments: DataFrame) -> DataFrame:
    """Rank all customers by descending cost, with cumulative cost and cumulative share.

    A global ranking has a single window partition, so it is split into blocks like any hot key.
    """
    spend = F.col("total_shipping_cost")
    totals = materialize(
        shipments.groupBy("customer_id").agg(total_cost().alias("total_shipping_cost"))
    ).withColumn("falling_cost", -spend)
    ranked = ordered.scan(
        totals,
        BlockPartitioner.plan(totals, [], ["falling_cost", "customer_id"]),
        cost_rank=ordered.row_number(),
        cumulative_cost=ordered.running_sum(spend),
    )
    return ranked.select(
        "customer_id",
        spend,
        "cost_rank",
        F.col("cumulative_cost").cast(COST_TOTAL_TYPE),
        ratio("cumulative_cost", totals.select(F.sum(spend)).scalar()).alias(
            "cumulative_share"
        ),
    )


def customer_shipping_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each customer's volume, spend, frequency, on-time rate and main carrier."""
    shipments = read_table(spark, source, "shipments")
    return summarize_customers(read_table(spark, source, "customers"), shipments)


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Show how many customers remain active in each month after their first shipment."""
    return compute_cohort_retention(read_table(spark, source, "shipments"))


def top_customers_per_region(spark: SparkSession, source: str) -> DataFrame:
    """List the ten customers with the highest shipping cost to each destination region."""
    customers = read_table(spark, source, "customers")
    return rank_within_regions(read_table(spark, source, "shipments"), customers)


def customer_spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers by shipping cost and show their cumulative share of total spend."""
    return rank_by_spend(
        read_table(spark, source, "shipments").filter(delivery.has_valid_amounts())
    )
