"""Audit unique key, foreign key and column constraints on data where no database enforces them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.conditions import matching_labels
from waybill.operators import checks
from waybill.operators.records import deduplicate_with_counts
from waybill.plans.rules import (
    build_column_rules,
    is_orphaned,
    read_parent_tables,
    join_parent_keys,
)
from waybill.schemas import CONSTRAINTS
from waybill.sources.tables import read_table

# Maps each source table to the intake table it is loaded from.
INTAKE_TABLES = {
    "shipments": "shipment_intake",
    "customers": "customer_intake",
    "warehouses": "warehouses",
    "carriers": "carriers",
}


def check_columns(rows: DataFrame, name: str) -> DataFrame:
    """Count the ``rows`` that violate each column rule of the source table ``name``."""
    return checks.count_violations(rows, build_column_rules(name))


def check_keys(rows: DataFrame, name: str) -> DataFrame:
    """Count nulls and duplicates in ``rows`` for each unique column of the source table ``name``."""
    constraints = CONSTRAINTS[name]
    profiles_df = checks.union_by_name(
        checks.profile_key(rows, column).select(F.lit(column).alias("column_name"), "*")
        for column in (constraints.key, *constraints.unique)
    )
    return profiles_df.withColumn(
        "passed", F.col("null_rows") + F.col("repeated_values") == 0
    )


def check_foreign_keys(
    intake_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per distinct intake row and orphaned foreign key, with its ``copies`` count."""
    distinct_df = deduplicate_with_counts(
        intake_df.select("intake_id", "shipment_id", *parents)
    )
    joined_df = join_parent_keys(
        distinct_df, parents, spread_by="intake_id", like=intake_df
    )
    orphaned_column = F.explode(
        matching_labels({column: is_orphaned(column) for column in parents})
    )
    exploded_df = joined_df.select(
        "intake_id", orphaned_column.alias("column_name"), "shipment_id", "copies"
    )
    return exploded_df.filter(F.col("column_name").isNotNull())


def _check_intake_tables(
    spark: SparkSession, source: str, check_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    return checks.union_by_name(
        check_fn(read_table(spark, source, intake_table), name).select(
            F.lit(intake_table).alias("table_name"), "*"
        )
        for name, intake_table in INTAKE_TABLES.items()
    )


def audit_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Audit the four primary keys and the unique carrier name in the intake tables."""
    return _check_intake_tables(spark, source, check_keys)


def audit_column_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Count the intake rows that violate each not-null, max-length and precision constraint."""
    return _check_intake_tables(spark, source, check_columns)


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the intake shipments whose customer, warehouse or carrier does not exist."""
    intake_df = read_table(spark, source, "shipment_intake")
    return check_foreign_keys(intake_df, read_parent_tables(spark, source))
