"""Rebuild the four source tables from intake, loading only rows that satisfy their constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import files
from waybill.functions.conditions import first_matching_label
from waybill.operators import checks
from waybill.operators.records import mark_superseded
from waybill.plans.rules import build_column_rules, is_orphaned, join_parent_keys
from waybill.schemas import CONSTRAINTS, LOAD_ORDER
from waybill.sources import tables
from waybill.sources.datasets import overwrite_table
from waybill.sources.tables import Star
from waybill.workspace import run_concurrently, materialize, resolve_output_folder

QUARANTINE_FOLDER = "quarantine"


def validate_intake(
    intake: DataFrame, name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate the intake rows for table ``name``, adding ``copies`` and a rejection ``reason``.

    The reason is null for a valid row: the latest version of its key, passing every column rule,
    with no orphaned foreign keys. ``parents`` maps foreign key columns to loaded parent tables.
    """
    key = CONSTRAINTS[name].key
    versions_df = mark_superseded(intake, key, by="intake_id")
    joined_df = join_parent_keys(
        versions_df, parents, spread_by="intake_id", like=intake
    )
    # Skip length checks on foreign keys, which may be as long as the ids they reference.
    column_violations = {
        f"{rule.name}:{rule.column}": rule.broken
        for rule in build_column_rules(name)
        if not (rule.column in parents and rule.name == "max_length")
    }
    reason = first_matching_label(
        {
            f"not_null:{key}": checks.not_null(key).broken,
            "superseded": F.col("superseded"),
            **column_violations,
            **{f"foreign_key:{column}": is_orphaned(column) for column in parents},
        }
    )
    return joined_df.select(*intake.columns, "copies", reason.alias("reason"))


def _load_intake(
    intake: DataFrame, target: str, name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the valid rows and quarantine the rest, including duplicates of valid rows."""
    validated_df = materialize(validate_intake(intake, name, parents))
    is_valid = F.col("reason").isNull()
    rejected_df = validated_df.select(
        *intake.columns,
        F.coalesce("reason", F.lit("repeated")).alias("reason"),
        (F.col("copies") - is_valid.cast("int")).alias("rejected_rows"),
    ).filter(F.col("rejected_rows") > 0)
    loaded_df, _ = run_concurrently(
        intake.sparkSession,
        lambda: tables.write_table(validated_df.filter(is_valid), target, name),
        lambda: overwrite_table(
            rejected_df, files.join_path(target, QUARANTINE_FOLDER, name)
        ),
    )
    return loaded_df


def reload_tables(intake_star: Star, target: str) -> Star:
    """Overwrite the source tables in ``target`` with the valid rows of ``intake_star``.

    The fact table is truncated first and loaded last, so an interrupted run never leaves orphaned
    shipments. The reload is idempotent: a rerun starts over and produces the same tables.
    """
    spark = intake_star.shipments.sparkSession
    for name in reversed(LOAD_ORDER):
        if files.exists(spark, tables.table_location(target, name)):
            tables.write_table(
                getattr(intake_star, name).filter(F.lit(False)), target, name
            )

    customers, warehouses, carriers = run_concurrently(
        spark,
        partial(_load_intake, intake_star.customers, target, "customers", {}),
        partial(tables.write_table, intake_star.warehouses, target, "warehouses"),
        partial(tables.write_table, intake_star.carriers, target, "carriers"),
    )
    parents = {
        "customer_id": customers,
        "warehouse_id": warehouses,
        "carrier_id": carriers,
    }
    shipments = _load_intake(intake_star.shipments, target, "shipments", parents)
    return Star(shipments, customers, warehouses, carriers)


def reload_source_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the source tables from intake and return input, loaded and rejected row counts."""
    target = resolve_output_folder(spark, target, "reload")
    tables.require_separate_locations(spark, source, target)
    intake_star = tables.read_intake_star(spark, source)
    loaded_star = reload_tables(intake_star, target)
    intake_counts_df = tables.row_counts(**intake_star._asdict()).toDF(
        "table_name", "offered_rows"
    )
    loaded_counts_df = tables.row_counts(**loaded_star._asdict()).toDF(
        "table_name", "loaded_rows"
    )
    rejected_count = F.col("offered_rows") - F.col("loaded_rows")
    return intake_counts_df.join(loaded_counts_df, "table_name").withColumn(
        "rejected_rows", rejected_count
    )
