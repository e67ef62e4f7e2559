"""Compact the small files that daily appends create in a partitioned shipment dataset."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import files
from waybill.errors import DataCheckError
from waybill.functions.numbers import null_to_zero, total_cost
from waybill.history.partitions import DATASET_SCHEMA
from waybill.operators.joins import skew_safe_join
from waybill.sources import datasets
from waybill.sources.datasets import (
    LONG_REGION_COLUMN,
    PARTITION_COLUMNS,
    REGION_COLUMN,
)
from waybill.sources.releases import release
from waybill.workspace import materialize

ROWS_PER_FILE = 1_000_000

_PARTITION_KEYS = (*PARTITION_COLUMNS, LONG_REGION_COLUMN)


def _get_file_stats(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    by_file = df.groupBy(*_PARTITION_KEYS, F.col("_metadata.file_path").alias("file"))
    return by_file.agg(F.count("*").alias("rows"), *extra_aggs)


def _plan_compaction(df: DataFrame, limit: int) -> DataFrame:
    """Return each file's ``rows``, partition row offset (``before``) and partition ``action``."""
    window = Window.partitionBy(*PARTITION_COLUMNS)
    min_files = F.ceil(F.sum("rows").over(window) / limit)
    is_compact = (F.max("rows").over(window) <= limit) & (
        F.count("*").over(window) < 2 * min_files
    )
    row_offset = F.sum("rows").over(window.orderBy("file")) - F.col("rows")
    action = F.when(is_compact, "kept").otherwise("rewritten")
    return _get_file_stats(df).withColumns({"before": row_offset, "action": action})


def _write_compacted(
    df: DataFrame, files_to_rewrite: DataFrame, limit: int, path: str
) -> None:
    """Index each partition's rows across its files and write them in chunks of ``limit`` rows.

    Each chunk goes to a single task, so a partition gets the minimum number of files and a skewed
    partition is spread across many tasks.
    """
    metadata_cols = {
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    filtered_df = datasets.filter_to_partitions(
        df.withColumns(metadata_cols), files_to_rewrite
    )
    offsets = files_to_rewrite.select(
        F.col("file").alias("_file"), F.col("before").alias("_before")
    )
    indexed_df = skew_safe_join(
        filtered_df, offsets, "_file", "inner", spread_by="_row"
    )
    chunk_id = F.call_function("div", F.col("_before") + F.col("_row"), F.lit(limit))
    output_df = indexed_df.repartition(*PARTITION_COLUMNS, chunk_id).select(*df.columns)
    output_df.write.partitionBy(*PARTITION_COLUMNS).option(
        "maxRecordsPerFile", limit
    ).parquet(path)


def _build_compaction_report(plan_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    stats_before = plan_df.groupBy(*_PARTITION_KEYS).agg(
        F.count("*").alias("files_before"),
        F.max(F.col("action") != "kept").alias("rewritten"),
    )
    stats_after = _get_file_stats(compacted_df, F.sum("shipping_cost").alias("cost"))
    return (
        stats_before.unionByName(stats_after, allowMissingColumns=True)
        .withColumn(REGION_COLUMN, F.coalesce(LONG_REGION_COLUMN, REGION_COLUMN))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.max("files_before").alias("files_before"),
            F.count("file").alias("files_after"),
            F.max("rewritten").alias("rewritten"),
            F.sum("rows").alias("row_count"),
            total_cost("cost").alias("total_shipping_cost"),
        )
    )


def _infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Merge all file schemas so no column is lost, and append the declared partition columns."""
    if (
        not datasets.read_storage_format(spark, path, DATASET_SCHEMA)
        .select(REGION_COLUMN)
        .head()
    ):
        return DATASET_SCHEMA
    merged_df = spark.read.parquet(path, mergeSchema=True, recursiveFileLookup=True)
    partition_fields = (DATASET_SCHEMA[name] for name in PARTITION_COLUMNS)
    return StructType([*merged_df.schema, *partition_fields])


def compact_dataset(
    spark: SparkSession, path: str, limit: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the dataset at ``path`` and return a per-partition report.

    A partition is skipped if no file exceeds ``limit`` rows and it has fewer than twice the minimum
    number of files. Other partitions are rewritten, and the row count is validated before the new
    files replace the old. An interrupted run loses no data, and a rerun completes the work.

    Concurrent appends are not supported. The output of a streaming file sink is rejected because
    the sink tracks its files in a metadata log.
    """
    if files.exists(spark, files.join_path(path, "_spark_metadata")):
        raise ValueError(f"a stream keeps a log of the files in {path}")
    parent_dir, name = posixpath.split(files.qualify_path(spark, path))
    with release(
        spark, parent_dir, depth=datasets.PARTITION_FOLDER_DEPTH
    ) as staging_dir:
        merged_schema = _infer_merged_schema(spark, path)
        schema = StructType(
            [field for field in merged_schema if field.name != LONG_REGION_COLUMN]
        )
        df = datasets.read_storage_format(spark, path, schema)
        plan_df = materialize(_plan_compaction(df, limit))
        files_to_rewrite = plan_df.filter(F.col("action") != "kept")
        _write_compacted(
            df.select(*merged_schema.names),
            files_to_rewrite,
            limit,
            files.join_path(staging_dir, name),
        )
        expected_count = files_to_rewrite.agg(null_to_zero(F.sum("rows"))).first()[0]
        written_count = datasets.read_storage_format(
            spark, files.join_path(staging_dir, name), schema
        ).count()
        if written_count != expected_count:
            raise DataCheckError(
                f"row count after compaction: {written_count}, not {expected_count}"
            )
    return _build_compaction_report(
        plan_df, datasets.read_storage_format(spark, path, schema)
    )
