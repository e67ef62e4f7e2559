"""Hold shipments that arrive before their customer record, and release them once it arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.files import join_path
from waybill.functions import clock
from waybill.functions.conditions import first_matching_label
from waybill.functions.numbers import ratio
from waybill.operators.checks import union_by_name
from waybill.operators.joins import skew_safe_join, sift
from waybill.plans.cleaning import defects, is_clean
from waybill.schemas import SCHEMAS
from waybill.sources.tables import create_empty_table
from waybill.sources.versions import VersionedTable
from waybill.streaming.keyed_table import KeyedTable
from waybill.streaming.repeats import start_deduplicated_batches
from waybill.streaming.replay import replay_tables
from waybill.workspace import computed_once, run_concurrently, resolve_output_folder

_SHIPMENT_INTAKE_SCHEMA = SCHEMAS["shipment_intake"]


def _get_earliest_per_customer(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("customer_id").agg(F.min("known_at").alias("known_at"))


def _get_new_record_kinds(batch_df: DataFrame) -> set[str]:
    return {
        row.kind
        for row in batch_df.filter("is_new").select("record.kind").distinct().collect()
    }


def _known_customers_table(spark: SparkSession, target: str) -> KeyedTable:
    schema = "customer_id string, known_at timestamp_ntz"
    return KeyedTable(
        spark,
        join_path(target, "known_customers"),
        schema,
        "customer_id",
        _get_earliest_per_customer,
    )


def held_shipments_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of rows awaiting their customer. ``read`` also works between batches."""
    return KeyedTable(
        spark,
        join_path(target, "held_shipments"),
        _SHIPMENT_INTAKE_SCHEMA.toDDL(),
        "intake_id",
    )


def released_shipments_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table of rows whose customer has arrived.

    Each row is stored once, with all its columns. Read it with ``read_all``.
    """
    return VersionedTable(
        spark, join_path(target, "released_shipments"), _SHIPMENT_INTAKE_SCHEMA
    )


def rejected_shipments_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table of rows that are invalid regardless of which customers arrive.

    Each row has a rejection ``reason``. Read it with ``read_all``.
    """
    schema = f"{_SHIPMENT_INTAKE_SCHEMA.toDDL()}, reason string"
    return VersionedTable(spark, join_path(target, "rejected_shipments"), schema)


def start_holding(
    shipments: DataFrame, customers: DataFrame, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Release each valid shipment intake row once its customer appears in the customer intake.

    Both streams feed a single query, so there is no race between a customer and a shipment. State
    never expires. Each batch reads back only the known customers and held rows that match its keys.
    """
    spark = shipments.sparkSession
    known_table = _known_customers_table(spark, target)
    held_table = held_shipments_table(spark, target)

    def add_record_key(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumn("record", F.struct(F.lit(kind).alias("kind"), "intake_id"))

    def release_or_hold(
        candidates_df: DataFrame, known_customers_df: DataFrame, batch_id: int
    ) -> None:
        """Update both tables from one join to ``known_customers_df`` (one row per customer)."""
        lookup_df = known_customers_df.select(
            "customer_id", F.lit(False).alias("waits")
        )
        joined_df = skew_safe_join(
            candidates_df, lookup_df, "customer_id", spread_by="intake_id"
        )
        is_waiting = F.col("waits")
        with computed_once(joined_df.fillna({"waits": True})) as flagged_df:
            released_shipments_table(spark, target).write(
                flagged_df.filter(~is_waiting), batch_id
            )
            held_table.upsert(
                flagged_df.filter(is_waiting != F.col("was_held")),
                batch_id,
                present=is_waiting,
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        shipments_df, customers_df = (
            batch_df.filter(F.col("is_new") & (F.col("record.kind") == kind)).select(
                *_SHIPMENT_INTAKE_SCHEMA.names
            )
            for kind in ("shipment", "customer")
        )
        valid_df = shipments_df.filter(is_clean())
        invalid_df = shipments_df.withColumn(
            "reason", first_matching_label(defects())
        ).dropna(subset="reason")
        first_seen_df = _get_earliest_per_customer(
            customers_df.withColumnRenamed("loaded_at", "known_at")
        )
        new_customers_df, _, record_kinds = run_concurrently(
            spark,
            lambda: known_table.upsert(first_seen_df, batch_id),
            lambda: rejected_shipments_table(spark, target).write(invalid_df, batch_id),
            lambda: _get_new_record_kinds(batch_df),
        )
        # Skip unnecessary reads: only a new customer can release a held row, and only a new
        # shipment needs the customers from earlier batches.
        releasable_df = create_empty_table(spark, _SHIPMENT_INTAKE_SCHEMA)
        known_customers_df = new_customers_df
        if "customer" in record_kinds:
            releasable_df = held_table.read(
                batch_id, partial(sift, wanted=new_customers_df, key="customer_id")
            )
        with computed_once(
            releasable_df.withColumn("was_held", F.lit(True))
        ) as previously_held_df:
            candidates_df = valid_df.withColumn("was_held", F.lit(False)).unionByName(
                previously_held_df
            )
            if "shipment" in record_kinds:
                known_customers_df = known_table.read(
                    batch_id + 1, partial(sift, wanted=candidates_df, key="customer_id")
                )
            release_or_hold(candidates_df, known_customers_df, batch_id)

    valid_customers_df = customers.dropna(subset=["customer_id", "customer_name"])
    combined_df = add_record_key(shipments, "shipment").unionByName(
        add_record_key(
            valid_customers_df.select("intake_id", "customer_id", "loaded_at"),
            "customer",
        ),
        allowMissingColumns=True,
    )
    return start_deduplicated_batches(
        combined_df, "record", write_batch, target, "holding", every
    )


def read_holding_states(spark: SparkSession, target: str) -> DataFrame:
    """Return each shipment intake row's ``state`` and, if released, its release time and hours held.

    Both values are based on the customer's earliest load time seen so far, so they are correct
    even if the customer's rows arrived out of order.
    """
    released_df = released_shipments_table(spark, target).read_all()
    known_customers_df = _known_customers_table(spark, target).read()
    joined_df = skew_safe_join(
        released_df, known_customers_df, "customer_id", spread_by="intake_id"
    )
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    states = {
        "released": (joined_df, F.greatest("loaded_at", "known_at")),
        "held": (held_shipments_table(spark, target).read(), null_timestamp),
        "rejected": (
            rejected_shipments_table(spark, target).read_all(),
            null_timestamp,
        ),
    }
    seconds_per_hour = F.lit(clock.SECONDS_PER_HOUR)
    return union_by_name(
        df.select(
            "intake_id",
            "shipment_id",
            "customer_id",
            F.lit(state).alias("state"),
            released_at.alias("released_at"),
            ratio(
                clock.seconds_between("loaded_at", released_at), seconds_per_hour
            ).alias("held_hours"),
        )
        for state, (df, released_at) in states.items()
    )


def stream_hold_and_release(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay both intakes, holding shipments until their customer arrives; return their states."""
    target = resolve_output_folder(spark, target, "holding")
    arrival_columns = dict.fromkeys(
        ("shipment_intake", "customer_intake"), F.col("loaded_at")
    )
    replay_tables(
        spark, source, arrival_columns, target, partial(start_holding, target=target)
    )
    return read_holding_states(spark, target)
