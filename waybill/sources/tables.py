"""Source table I/O. A *source* is a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import files
from waybill.schemas import SCHEMAS, to_struct_type
from waybill.sources.releases import replacing


class Star(NamedTuple):
    """The shipment fact table and its three dimension tables."""

    shipments: DataFrame
    customers: DataFrame
    warehouses: DataFrame
    carriers: DataFrame


# Raw counterparts of the star schema tables, before constraints are enforced.
INTAKE_TABLES = ("shipment_intake", "customer_intake", "warehouses", "carriers")


def table_location(source: str, name: str) -> str:
    """Return the path of the table ``name`` in ``source``."""
    return files.join_path(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from ``source`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(source, name))


def read_star(
    spark: SparkSession,
    source: str,
    shipments: str = "shipments",
    customers: str = "customers",
) -> Star:
    """Read the star schema tables. ``shipments`` and ``customers`` may name intake tables."""
    table_names = (shipments, customers, "warehouses", "carriers")
    return Star(*(read_table(spark, source, name) for name in table_names))


def read_intake_star(spark: SparkSession, source: str) -> Star:
    """Read the star schema from the intake tables, before constraints are enforced."""
    return Star(*(read_table(spark, source, name) for name in INTAKE_TABLES))


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select, order and cast columns to match the schema of the table ``name``."""
    return rows.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name])
    )


def write_table(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``target``, using the source layout, and read it back."""
    with replacing(rows.sparkSession, table_location(target, name)) as staging_path:
        conform_to_schema(rows, name).write.parquet(staging_path)
    return read_table(rows.sparkSession, target, name)


def require_separate_locations(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``source`` and ``target`` are the same path, so a job cannot overwrite its input."""
    if files.qualify_path(spark, source) == files.qualify_path(spark, target):
        raise ValueError(f"the target must differ from the source: {target}")


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    count_dfs = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that reading it needs no Python worker."""
    records = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    empty_df = spark.range(0).filter(F.lit(False))
    return empty_df.select(
        F.lit(None).cast(to_struct_type(schema)).alias("row")
    ).select("row.*")
