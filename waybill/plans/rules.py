"""Source table constraints expressed as row-level conditions for loads, audits and streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waybill.operators import checks
from waybill.operators.joins import skew_safe_join
from waybill.schemas import CONSTRAINTS, SCHEMAS
from waybill.sources.tables import read_table


def build_column_rules(table_name: str) -> list[checks.ColumnRule]:
    """Build the not-null, max-length and decimal precision rules for a source table."""
    constraints = CONSTRAINTS[table_name]
    decimal_fields = [
        field
        for field in SCHEMAS[table_name]
        if isinstance(field.dataType, DecimalType)
    ]
    return [
        *map(checks.not_null, constraints.required),
        *(
            checks.max_length(column, limit)
            for column, limit in constraints.max_lengths.items()
        ),
        *(checks.precision(field.name, field.dataType) for field in decimal_fields),
    ]


def read_parent_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the three dimension tables, keyed by the shipment foreign key that references each."""
    foreign_keys = CONSTRAINTS["shipments"].foreign_keys
    return {
        column: read_table(spark, source, name) for column, name in foreign_keys.items()
    }


def join_parent_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], *, spread_by: str, like: DataFrame
) -> DataFrame:
    """Look up each foreign key column in its parent table, where it must be unique.

    Use :func:`is_unmatched` and :func:`is_orphaned` on the result.
    """
    for column, parent_df in parents.items():
        parent_keys_df = parent_df.select(column, F.lit(True).alias(f"_known_{column}"))
        df = skew_safe_join(df, parent_keys_df, column, spread_by=spread_by, like=like)
    return df


def is_unmatched(column: str) -> Column:
    """Check whether the foreign key is null or missing from its parent table."""
    return F.col(f"_known_{column}").isNull()


def is_orphaned(column: str) -> Column:
    """Check whether the foreign key is non-null and missing from its parent table."""
    return F.col(column).isNotNull() & is_unmatched(column)
