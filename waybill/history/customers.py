"""Customer dimension upserts, SCD Type 2 location history and point-in-time lookups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.files import join_path
from waybill.functions import clock
from waybill.functions.conditions import first_matching_label
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.records import get_latest_records
from waybill.plans.enrichment import plan_customer_blocks
from waybill.schemas import SCHEMAS
from waybill.sources.tables import read_table
from waybill.sources.versions import VersionedTable
from waybill.workspace import resolve_output_folder

_UPDATABLE_COLUMNS = ("customer_name", "email", "city", "region")


def apply_intake(customers: DataFrame, intake: DataFrame) -> DataFrame:
    """Upsert each customer's latest valid intake record and add the ``action`` taken.

    A record is valid if its customer ID and name are not null. It overwrites the stored attributes,
    even with nulls, but preserves ``created_at``. Customers are never deleted.
    """

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        attributes = F.struct(*_UPDATABLE_COLUMNS).alias(alias)
        return df.select(
            "customer_id", attributes, F.col("created_at").alias(f"{alias}_since")
        )

    valid_df = intake.dropna(subset=["customer_id", "customer_name"])
    updates_df = prepare_join_side(
        get_latest_records(valid_df, "customer_id", by="intake_id"), "new"
    )
    joined_df = prepare_join_side(customers, "old").join(
        updates_df, "customer_id", "full"
    )
    is_new = F.col("old").isNull()
    action = first_matching_label(
        {"inserted": is_new, "updated": F.col("old") != F.col("new")}
    )
    return joined_df.withColumn("details", F.coalesce("new", "old")).select(
        "customer_id",
        "details.*",
        F.when(is_new, F.col("new_since"))
        .otherwise(F.col("old_since"))
        .alias("created_at"),
        action.otherwise("unchanged").alias("action"),
    )


def build_location_history(intake: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city and region.

    The current period has a null ``valid_to``. Versions with the same ``loaded_at`` are
    deduplicated to the highest ``intake_id``, so no period has zero length.
    """
    versions = intake.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "loaded_at",
        "intake_id",
        F.struct("city", "region").alias("place"),
    )
    partitioner = BlockPartitioner.plan(versions, ["customer_id"], ["loaded_at"])
    deduped_df = partitioner.label(
        get_latest_records(versions, "customer_id", "loaded_at", by="intake_id")
    )
    lagged_df = ordered.scan(deduped_df, partitioner, last_place=ordered.lag("place"))
    location_changes = lagged_df.filter(~F.col("place").eqNullSafe(F.col("last_place")))
    periods = ordered.scan(
        location_changes,
        partitioner,
        period_no=ordered.row_number(),
        valid_to=ordered.lead("loaded_at"),
    )
    return periods.select(
        "customer_id",
        F.col("period_no").cast("int"),
        "place.*",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
    )


def join_location_as_of_shipment(shipments: DataFrame, intake: DataFrame) -> DataFrame:
    """As-of join each shipment to the latest customer version loaded on or before its ship date.

    Versions and shipments are unioned into one sorted timeline per customer and the latest version
    is forward-filled, which avoids joining each shipment to all of its customer's versions. Version
    rows have a null ``shipment_id`` and therefore sort before shipments on the same date.
    """
    shipment_keys = shipments.select("shipment_id", "customer_id", "shipment_date")
    versions = (
        intake.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", clock.date_of("loaded_at").alias("shipment_date"))
        .agg(
            F.max(F.struct("loaded_at", "intake_id", "city", "region")).alias("version")
        )
    )
    timeline = shipment_keys.unionByName(versions, allowMissingColumns=True)
    latest_version = ordered.preceding_max("version")
    filled_df = ordered.scan(
        timeline, plan_customer_blocks(shipment_keys), known=latest_version
    )
    return filled_df.filter(F.col("version").isNull()).select(
        *shipment_keys.columns,
        "known.intake_id",
        F.col("known.city").alias("customer_city"),
        F.col("known.region").alias("customer_region"),
    )


def customer_dimension(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table maintained by :func:`upsert_customers`; read it with ``read_last``."""
    return VersionedTable(
        spark, join_path(target, "customer_dimension"), SCHEMAS["customers"]
    )


def upsert_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer intake into the stored dimension; return it with each row's action.

    The first upsert into a target is seeded from the source ``customers`` table.
    """
    table = customer_dimension(spark, resolve_output_folder(spark, target, "customers"))
    existing_df = (
        read_table(spark, source, "customers")
        if table.last() is None
        else table.read_last()
    )
    upserted_df = apply_intake(
        existing_df, read_table(spark, source, "customer_intake")
    )
    # Persist the action column as an audit trail of this run; the dimension's schema omits it.
    return replace(table, schema=upserted_df.schema).write_next(upserted_df)


def customer_location_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of customer city and region with validity periods."""
    return build_location_history(read_table(spark, source, "customer_intake"))


def customer_as_of_shipment(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each shipment with its customer's city and region as of the shipment date."""
    intake = read_table(spark, source, "customer_intake")
    return join_location_as_of_shipment(read_table(spark, source, "shipments"), intake)
