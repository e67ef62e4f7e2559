"""Jobs that write, load and audit the CSV extract."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.files import join_path
from waybill.schemas import SHIPMENT_COLUMNS
from waybill.sources import csv_extract
from waybill.sources.csv_extract import HEADER, OK
from waybill.sources.releases import replacing
from waybill.sources.tables import read_table
from waybill.workspace import resolve_output_folder

CSV_FOLDER = "shipments_csv"
EXTRACT_LINES_FOLDER = "extract_lines"


class LoadedExtract(NamedTuple):
    """Typed rows and quarantined lines with their ``reason``, both with file name and line number."""

    loaded: DataFrame
    quarantined: DataFrame


def load_lines(lines_df: DataFrame, carriers: DataFrame, target: str) -> LoadedExtract:
    """Write valid lines as typed rows and quarantine invalid ones, skipping headers.

    Both tables are partitions of one write, so the text is parsed once and they commit together.
    """
    validated_df = csv_extract.validate_lines(lines_df, carriers).filter(
        F.col("outcome") != HEADER
    )
    is_valid = F.col("outcome") == OK
    routed_df = validated_df.select(
        "file_name",
        "line_no",
        *(F.when(is_valid, F.col(name)).alias(name) for name in SHIPMENT_COLUMNS),
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(~is_valid, F.col("outcome")).alias("reason"),
        F.when(is_valid, "loaded").otherwise("quarantined").alias("table"),
    )
    output_path = join_path(target, EXTRACT_LINES_FOLDER)
    with replacing(lines_df.sparkSession, output_path) as staging_path:
        routed_df.write.partitionBy("table").parquet(staging_path)

    stored_df = lines_df.sparkSession.read.schema(routed_df.schema).parquet(output_path)

    def select_partition(name: str, *columns: str) -> DataFrame:
        return stored_df.filter(F.col("table") == name).select(
            "file_name", "line_no", *columns
        )

    return LoadedExtract(
        select_partition("loaded", *SHIPMENT_COLUMNS),
        select_partition("quarantined", "line", "reason"),
    )


def audit_lines(lines_df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and validation outcome."""
    return (
        csv_extract.validate_lines(lines_df, carriers)
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def export_csv_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all shipments to the CSV extract and read the records back."""
    output_path = join_path(resolve_output_folder(spark, target, "export"), CSV_FOLDER)
    shipments, carriers = (
        read_table(spark, source, name) for name in ("shipments", "carriers")
    )
    csv_extract.write_extract(csv_extract.to_extract(shipments, carriers), output_path)
    return csv_extract.read_extract(spark, output_path)


def load_csv_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the received extract lines into typed rows, quarantining invalid lines."""
    lines_df, carriers = (
        read_table(spark, source, name) for name in ("shipment_extract", "carriers")
    )
    return load_lines(
        lines_df, carriers, resolve_output_folder(spark, target, "extract")
    ).loaded


def extract_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report valid line counts and rejection reasons for the sender of each extract file."""
    lines_df, carriers = (
        read_table(spark, source, name) for name in ("shipment_extract", "carriers")
    )
    return audit_lines(lines_df, carriers)
