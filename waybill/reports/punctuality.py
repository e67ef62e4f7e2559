"""On-time metrics that account for open shipments, carrier mix and revised delivery dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.changes import is_delete
from waybill.functions.numbers import null_to_zero, ratio
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import sift
from waybill.sources.tables import read_table


def estimate_arrival_curves(shipments: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share arrived, per carrier and day in transit.

    Using only arrived shipments would omit slow ones that are still in transit. These are instead
    right-censored: they count as ``at_risk`` up to the latest shipment date in the data. Shipments
    are excluded if they were cancelled, arrived before they were sent, or have a status that
    implies arrival but no delivery date.
    """
    as_of_date = shipments.select(F.max("shipment_date")).scalar()
    transit_days = F.datediff(
        F.coalesce("actual_delivery_date", as_of_date), "shipment_date"
    )
    missing_delivery_date = (
        delivery.has_status(delivery.DELIVERED, delivery.DELAYED)
        & ~delivery.has_arrived()
    )
    histogram = (
        shipments.withColumn("transit_days", transit_days)
        .filter(~missing_delivery_date)
        .filter(~delivery.has_status(delivery.CANCELLED) & (F.col("transit_days") >= 0))
        .groupBy("carrier_id", "transit_days")
        .agg(
            F.count_if(delivery.has_arrived()).alias("arrivals"),
            F.count_if(~delivery.has_arrived()).alias("still_open"),
        )
    )
    carrier_window = Window.partitionBy("carrier_id").orderBy("transit_days")
    forward_window = carrier_window.rowsBetween(0, Window.unboundedFollowing)
    at_risk = F.sum(F.col("arrivals") + F.col("still_open")).over(forward_window)
    survival_probability = F.product(1 - ratio("arrivals", "at_risk")).over(
        carrier_window
    )
    return histogram.withColumn("at_risk", at_risk).withColumn(
        "arrived_share", 1 - survival_probability
    )


def decompose_on_time_rate_change(shipments: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the overall on-time rate into per-carrier effects.

    ``rate_effect`` comes from the change in the carrier's own on-time rate, and ``mix_effect`` from
    the change in its share of volume. Summed over a month's carriers, they equal the overall change
    exactly. A carrier that is absent from one of the two months has a mix effect only.
    """
    monthly_stats = (
        shipments.filter(delivery.has_arrived())
        .groupBy("carrier_id", delivery.month_start().alias("month"))
        .agg(
            F.count("*").alias("arrivals"), F.avg(delivery.on_time_flag()).alias("rate")
        )
    )
    share = ratio("arrivals", F.sum("arrivals").over(Window.partitionBy("month")))
    # Emit each row twice: for its own month (age 0) and as the next month's baseline (age 1).
    exploded_months = F.posexplode(F.array("month", F.add_months("month", 1))).alias(
        "age", "month_start"
    )

    def metric_at_lag(name: str, lag_months: int) -> Column:
        return F.max(F.when(F.col("age") == lag_months, F.col(name)))

    comparison = (
        monthly_stats.withColumn("share", share)
        .select("*", exploded_months)
        .groupBy("month_start", "carrier_id")
        .agg(
            null_to_zero(metric_at_lag("share", 1)).alias("previous_share"),
            null_to_zero(metric_at_lag("share", 0)).alias("share"),
            metric_at_lag("rate", 1).alias("previous_on_time_rate"),
            metric_at_lag("rate", 0).alias("on_time_rate"),
        )
    )
    old_share = F.col("previous_share")
    new_share = F.col("share")
    old_rate = F.coalesce("previous_on_time_rate", "on_time_rate")
    new_rate = F.coalesce("on_time_rate", "previous_on_time_rate")
    month_window = Window.partitionBy("month_start")
    # Center the mix effect on the overall rate, so gaining share is positive only above that rate.
    overall_rate = (
        F.sum(old_share * old_rate + new_share * new_rate).over(month_window) / 2
    )
    effects = {
        "rate_effect": (new_rate - old_rate) * (old_share + new_share) / 2,
        "mix_effect": (new_share - old_share)
        * ((old_rate + new_rate) / 2 - overall_rate),
        "comparable": F.least(
            F.max(old_share).over(month_window), F.max(new_share).over(month_window)
        )
        > 0,
    }
    return comparison.withColumns(effects).filter("comparable").drop("comparable")


def compare_promised_dates(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute postponements and on-time rates against first and last promised dates per carrier.

    Covers shipments in the change feed whose latest change is not a delete. Each shipment's history
    is its stored promised date, if any, followed by those of its deduplicated non-delete changes in
    order. Any date later than the previous one counts as a postponement, even if a subsequent
    change reverts it. The carrier and actual delivery date come from the latest change.
    """
    state_columns = ("carrier_id", "expected_delivery_date", "actual_delivery_date")
    # Stored rows have a null change id, so they sort before all changes.
    stored = sift(shipments, changes, "shipment_id").select(
        "shipment_id", *state_columns
    )
    upserts = (
        changes.filter(~is_delete())
        .select("shipment_id", "change_id", *state_columns)
        .distinct()
    )
    with_previous = ordered.scan(
        upserts.unionByName(stored, allowMissingColumns=True),
        BlockPartitioner.plan(changes, ["shipment_id"], ["change_id"]),
        before=ordered.lag("expected_delivery_date"),
    )
    days_postponed = F.datediff("expected_delivery_date", "before")
    per_shipment = with_previous.groupBy("shipment_id").agg(
        F.count_if(days_postponed > 0).alias("rises"),
        F.sum(F.when(days_postponed > 0, days_postponed)).alias("days"),
        F.min_by("expected_delivery_date", F.struct("change_id")).alias(
            "first_promise"
        ),
        F.max(F.struct("change_id", *state_columns)).alias("last"),
    )
    latest_change_ids = changes.groupBy("shipment_id").agg(
        F.max("change_id").alias("final_id")
    )
    met_first_promise = (F.col("actual_delivery_date") <= F.col("first_promise")).cast(
        "int"
    )
    return (
        per_shipment.join(latest_change_ids, "shipment_id")
        .select("*", "last.*")
        .filter(F.col("change_id") >= F.col("final_id"))
        .groupBy("carrier_id")
        .agg(
            F.count("*").alias("changed_shipments"),
            F.count_if(F.col("rises") > 0).alias("postponed_shipments"),
            F.sum("rises").alias("postponements"),
            ratio(F.sum("days"), F.sum("rises")).alias("avg_days_postponed"),
            F.count_if(delivery.has_arrived()).alias("arrivals"),
            F.avg(met_first_promise).alias("first_promise_on_time_rate"),
            F.avg(delivery.on_time_flag()).alias("last_promise_on_time_rate"),
        )
    )


def carrier_arrival_curves(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cumulative share arrived by days in transit, accounting for open shipments."""
    return estimate_arrival_curves(read_table(spark, source, "shipments"))


def on_time_change_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Attribute monthly on-time rate changes to carrier performance and carrier mix."""
    return decompose_on_time_rate_change(read_table(spark, source, "shipments"))


def carrier_promise_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Show how much of each carrier's on-time rate comes from revising the promised date."""
    changes = read_table(spark, source, "shipment_changes")
    return compare_promised_dates(read_table(spark, source, "shipments"), changes)
