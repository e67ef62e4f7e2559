"""Sequence analysis of the change feed: customer history resequencing and status transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock, delivery
from waybill.functions.changes import is_delete
from waybill.functions.numbers import ratio
from waybill.history.merge import get_changed_ids, get_upsert_rows
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.plans.enrichment import plan_customer_blocks
from waybill.sources.tables import read_table


def _union_before_and_after(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the valid rows from before and after the changes, flagged ``before`` and ``after``.

    Unchanged rows appear once, with both flags set.
    """
    columns = ("customer_id", "shipment_date", "shipment_id")
    stored = (
        shipments.filter(delivery.has_valid_amounts())
        .join(
            get_changed_ids(changes).withColumn("changed", F.lit(True)),
            "shipment_id",
            "left",
        )
        .select(
            *columns,
            F.lit(True).alias("before"),
            F.col("changed").isNull().alias("after"),
        )
    )
    upserts = get_upsert_rows(changes).filter(delivery.has_valid_amounts())
    return stored.union(upserts.select(*columns, F.lit(False), F.lit(True)))


def find_resequenced(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Find shipments whose customer, sequence number or previous date differs after ``changes``.

    The before and after states are numbered in a single scan. An unchanged shipment is one row
    that receives both sequence numbers, so only rows that differ reach the final aggregation.
    """
    combined = _union_before_and_after(shipments, changes)
    scan_exprs = {}
    for state in ("before", "after"):
        in_state = F.col(state)
        scan_exprs[f"{state}_number"] = ordered.running_sum(in_state.cast("int"))
        scan_exprs[f"{state}_date"] = ordered.preceding_max(
            F.when(in_state, F.col("shipment_date"))
        )
    # A changed shipment may tie with its own old row. The two never belong to the same state, so
    # the tie order does not matter.
    numbered = ordered.scan(combined, plan_customer_blocks(shipments), **scan_exprs)

    def sequence_position(state: str) -> Column:
        sequence_number = F.col(f"{state}_number").cast("int").alias("number")
        previous_date = F.col(f"{state}_date").alias("previous_date")
        return F.when(
            F.col(state), F.struct("customer_id", sequence_number, previous_date)
        )

    position_changed = ~F.col("old").eqNullSafe(F.col("new"))
    return (
        numbered.select(
            "shipment_id",
            sequence_position("before").alias("old"),
            sequence_position("after").alias("new"),
        )
        .filter(position_changed)
        .groupBy("shipment_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(position_changed & F.col("new").isNotNull())
        .select(
            "shipment_id",
            "new.customer_id",
            F.col("new.number").alias("customer_shipment_number"),
            F.col("new.previous_date").alias("previous_shipment_date"),
            F.col("old.number").alias("old_shipment_number"),
        )
    )


def measure_transitions(changes: DataFrame) -> DataFrame:
    """Compute transition counts and durations in hours per carrier and status pair.

    Consecutive changes with the same status form a run, and a transition lasts from the start of
    one run to the start of the next. Deletes are excluded. Both scans share one shuffle.
    """
    upserts = changes.filter(~is_delete())
    partitioner = BlockPartitioner.plan(changes, ["shipment_id"], ["change_id"])
    deduplicated = upserts.select(
        "shipment_id", "change_id", "changed_at", "carrier_id", "status"
    ).distinct()
    with_previous_status = ordered.scan(
        partitioner.label(deduplicated), partitioner, from_status=ordered.lag("status")
    )
    run_starts = with_previous_status.filter(
        ~F.col("status").eqNullSafe(F.col("from_status"))
    )
    transitions = ordered.scan(run_starts, partitioner, since=ordered.lag("changed_at"))

    duration_seconds = clock.seconds_between("since", "changed_at")
    return (
        transitions.filter(F.col("since").isNotNull())
        .groupBy("carrier_id", "from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            ratio(F.sum(duration_seconds), F.count("*") * clock.SECONDS_PER_HOUR).alias(
                "avg_hours"
            ),
            ratio(F.max(duration_seconds), F.lit(clock.SECONDS_PER_HOUR)).alias(
                "max_hours"
            ),
        )
    )


def resequence_customer_history(spark: SparkSession, source: str) -> DataFrame:
    """Find shipments whose position in their customer's history is altered by the change feed."""
    changes = read_table(spark, source, "shipment_changes")
    return find_resequenced(read_table(spark, source, "shipments"), changes)


def status_transition_times(spark: SparkSession, source: str) -> DataFrame:
    """Measure the frequency and duration of shipment status transitions for each carrier."""
    return measure_transitions(read_table(spark, source, "shipment_changes"))
