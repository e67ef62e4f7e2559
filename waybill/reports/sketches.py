"""Single-scan estimates using fixed-size sketches, where exact results need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.sources.tables import read_table
from waybill.workspace import materialize

# 2**14 registers or entries give a standard error of 0.8%.
_LOG2_SKETCH_SIZE = 14
# The sketch and its quantile grid each add a relative rank error of at most 1/500.
_QUANTILE_ACCURACY = 500
# With this many counters, the count error is at most 0.03% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_SKETCHES_PER_MERGE = 1_000


def _merge_group() -> Column:
    """Group input partitions for a two-stage merge, so no single task merges every sketch."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)


def _numeric_customer_id() -> Column:
    """Hash the customer ID to a number, because sketches ignore empty strings."""
    return F.xxhash64("customer_id")


def estimate_active_customers(shipments: DataFrame) -> DataFrame:
    """Count shipments and estimate distinct customers over a cube of month and destination.

    Subtotals and the grand total union the HyperLogLog sketches of their groups, so customers are
    not double counted.
    """
    dimensions = ("month_start", "destination_region")
    return (
        shipments.withColumns(
            {"month_start": delivery.month_start(), "part": _merge_group()}
        )
        .groupBy(*dimensions, "part")
        .agg(
            F.count("*").alias("count"),
            F.hll_sketch_agg(_numeric_customer_id(), _LOG2_SKETCH_SIZE).alias(
                "customers"
            ),
        )
        .cube(*dimensions)
        .agg(
            F.sum("count").alias("shipment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
        .filter(F.col("shipment_count") > 0)
    )


def estimate_cost_quantiles(
    shipments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate shipping cost percentiles per carrier and month.

    Each estimate is an observed cost. Every merge group computes a quantile grid from its sketch,
    and the grids are then merged, weighted by row count.
    """
    group_keys = ("carrier_id", "month_start")
    grid_size = _QUANTILE_ACCURACY
    quantile_grid = F.lit(np.arange(1, grid_size + 1) / grid_size)
    quantile_cents = F.percentile_approx(
        (F.col("shipping_cost") * 100).cast("long"), quantile_grid, grid_size
    )
    group_window = Window.partitionBy(*group_keys)
    quantiles_df = (
        shipments.withColumns(
            {"month_start": delivery.month_start(), "part": _merge_group()}
        )
        .groupBy(*group_keys, "part")
        .agg(F.count("*").alias("rows"), quantile_cents.alias("cents"))
        .withColumn("cents", F.explode("cents"))
        .withColumn("reached", F.sum("rows").over(group_window.orderBy("cents")))
        .withColumn("total", F.sum("rows").over(group_window))
        .withColumn("percent_level", F.explode(F.lit(list(percentiles))))
    )
    cost_estimate = (F.min("cents").cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    return (
        quantiles_df.filter(
            100 * F.col("reached") >= F.col("percent_level") * F.col("total")
        )
        .groupBy(*group_keys, "percent_level")
        .agg(
            F.call_function("div", F.max("total"), F.lit(grid_size)).alias(
                "shipment_count"
            ),
            cost_estimate.alias("cost_estimate"),
        )
    )


def estimate_heavy_hitters(
    shipments: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return customers whose estimated share of all shipments is at least ``min_share``.

    The default includes every customer with a true share of 0.2% or more, and none below 0.1%.
    """
    max_items = F.lit(_MAX_TRACKED_ITEMS)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("customer_id"), max_items
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    top_customers = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        shipments.withColumn("part", _merge_group())
        .groupBy("part")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant so that empty input yields no group and skips the sketch merge.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("total_shipments"), merged_sketch.alias("sketch"))
        .select(F.inline(top_customers), "total_shipments")
        .toDF("customer_id", "estimated_shipments", "total_shipments")
        .filter(F.col("estimated_shipments") >= min_share * F.col("total_shipments"))
    )


def estimate_customer_overlaps(shipments: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of carriers.

    One theta sketch per carrier covers all pairs, avoiding a customer-level self-join or shuffle.
    """
    sketches_df = materialize(
        shipments.withColumn("part", _merge_group())
        .groupBy("carrier_id", "part")
        .agg(
            F.theta_sketch_agg(_numeric_customer_id(), _LOG2_SKETCH_SIZE).alias(
                "sketch"
            )
        )
        .groupBy("carrier_id")
        .agg(F.theta_union_agg("sketch", _LOG2_SKETCH_SIZE).alias("sketch"))
    )
    carrier_ids = sketches_df.select(F.collect_list("carrier_id")).scalar()
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _LOG2_SKETCH_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        sketches_df.toDF("carrier_a", "a")
        .withColumn("carrier_b", F.explode(carrier_ids))
        .filter(F.col("carrier_a") < F.col("carrier_b"))
        .join(sketches_df.toDF("carrier_b", "b"), "carrier_b")
        .select(
            "carrier_a",
            "carrier_b",
            union_size.alias("either_customers"),
            F.least(intersection_size, union_size).alias("shared_customers"),
        )
    )


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct shipping customers per month and destination, and overall."""
    return estimate_active_customers(read_table(spark, source, "shipments"))


def approx_cost_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail percentiles of shipping cost per carrier and month."""
    shipments = read_table(spark, source, "shipments").filter(
        delivery.has_valid_amounts()
    )
    return estimate_cost_quantiles(shipments)


def approx_heavy_customers(spark: SparkSession, source: str) -> DataFrame:
    """Identify the customers that dominate shipment volume, with estimated counts."""
    return estimate_heavy_hitters(read_table(spark, source, "shipments"))


def approx_carrier_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of carriers."""
    return estimate_customer_overlaps(read_table(spark, source, "shipments"))
