"""Reports on lanes. A lane runs from a warehouse to a destination region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import ratio, total_cost, total_weight
from waybill.sources.tables import read_table

LANE_KEYS = ("warehouse_id", "destination_region")


def _cost_per_kg() -> Column:
    return ratio(total_cost(), total_weight()).alias("cost_per_kg")


def summarize_lanes(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute each lane's volume, destination share, unit cost, transit times and on-time rate."""
    lanes = shipments.groupBy(*LANE_KEYS).agg(
        F.count("*").alias("shipment_count"),
        _cost_per_kg(),
        F.avg(delivery.promised_days()).alias("avg_promised_days"),
        F.avg(delivery.delivery_days()).alias("avg_delivery_days"),
        F.avg(delivery.on_time_flag()).alias("on_time_rate"),
    )
    destination_total = F.sum("shipment_count").over(
        Window.partitionBy("destination_region")
    )
    return lanes.join(warehouses, "warehouse_id", "left").select(
        *LANE_KEYS,
        F.col("region").alias("warehouse_region"),
        "shipment_count",
        ratio("shipment_count", destination_total).alias("destination_share"),
        "cost_per_kg",
        "avg_promised_days",
        "avg_delivery_days",
        "on_time_rate",
    )


def exact_transit_percentiles(
    shipments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank transit time percentiles per carrier and lane.

    Transit times are whole days, so each group's histogram stays small regardless of row count.
    """
    group_keys = ("carrier_id", *LANE_KEYS)
    histogram = (
        shipments.filter(delivery.delivery_days() >= 0)
        .groupBy(*group_keys, delivery.delivery_days().alias("days"))
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "within": F.sum("count").over(group_window.orderBy("days")),
            "all": F.sum("count").over(group_window),
        }
    )
    percentile_exprs = (
        F.min(F.when(100 * F.col("within") >= p * F.col("all"), F.col("days"))).alias(
            f"p{p}_days"
        )
        for p in percentiles
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("arrivals"),
        *percentile_exprs,
        F.max("days").alias("max_days"),
    )


def recommend_carriers(
    shipments: DataFrame, carriers: DataFrame, min_arrivals: int = 10
) -> DataFrame:
    """Return the carrier with the highest on-time rate per lane and service level.

    Carriers need at least ``min_arrivals`` on the lane to qualify. Ties are broken by most
    arrivals, then by lowest id.
    """
    group_keys = (*LANE_KEYS, "service_level")
    candidates = (
        shipments.filter(delivery.has_arrived())
        .groupBy(*LANE_KEYS, "carrier_id")
        .agg(
            F.count("*").alias("arrivals"),
            F.avg(delivery.on_time_flag()).alias("on_time_rate"),
            _cost_per_kg(),
        )
        .filter(F.col("arrivals") >= min_arrivals)
        .join(carriers, "carrier_id")
    )
    group_window = Window.partitionBy(*group_keys)
    rank_window = group_window.orderBy(
        F.desc("on_time_rate"), F.desc("arrivals"), "carrier_id"
    )
    ranked = candidates.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "carriers_compared": F.count("*").over(group_window),
        }
    )
    return ranked.filter(F.col("place") == 1).select(
        *group_keys,
        "carrier_id",
        "arrivals",
        "on_time_rate",
        "cost_per_kg",
        "carriers_compared",
    )


def lane_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare volume, transit time, on-time rate and cost per kilogram across lanes."""
    shipments = read_table(spark, source, "shipments").filter(
        delivery.has_valid_amounts()
    )
    return summarize_lanes(shipments, read_table(spark, source, "warehouses"))


def transit_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Report exact p50, p90 and p99 transit times per carrier and lane, for delivery estimates."""
    return exact_transit_percentiles(read_table(spark, source, "shipments"))


def best_carrier_per_lane(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the carrier with the highest on-time rate for each lane and service level."""
    shipments = read_table(spark, source, "shipments").filter(
        delivery.has_valid_amounts()
    )
    return recommend_carriers(shipments, read_table(spark, source, "carriers"))
