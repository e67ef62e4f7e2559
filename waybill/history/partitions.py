"""Apply the change feed to the partitioned shipments, rewriting only the affected partitions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from waybill import files
from waybill.functions import delivery
from waybill.functions.changes import is_delete
from waybill.functions.conditions import is_false_or_null, first_matching_label
from waybill.functions.numbers import COST_TOTAL_TYPE, null_to_zero
from waybill.history.merge import get_latest_changes
from waybill.operators.joins import sift, rows_rejected_by_key_filter
from waybill.operators.sizes import get_advisory_partition_bytes
from waybill.schemas import SCHEMAS, SHIPMENT_COLUMNS, build_schema
from waybill.sources import datasets
from waybill.sources.datasets import (
    LONG_REGION_COLUMN,
    PARTITION_COLUMNS,
    REGION_COLUMN,
)
from waybill.sources.releases import release
from waybill.sources.tables import create_empty_table, read_table
from waybill.workspace import materialize, resolve_output_folder

DATASET_DIR = "partitioned_shipments"
APPLIED_CHANGES_DIR = "applied_changes"
DATASET_SCHEMA = StructType(
    [
        *SCHEMAS["shipments"],
        *build_schema(shipment_year=IntegerType(), shipment_month=IntegerType()),
    ]
)

_PARTITION_KEYS = (*PARTITION_COLUMNS, LONG_REGION_COLUMN)
# Files below this fraction of the advisory partition size are compacted when their partition is
# rewritten. The fraction is low because the advisory size measures shuffle data, and Parquet is
# several times more compact.
_SMALL_FILE_SHARE = 1 / 8


def _read_dataset(spark: SparkSession, target: str) -> DataFrame:
    return datasets.read_storage_format(
        spark, files.join_path(target, DATASET_DIR), DATASET_SCHEMA
    )


def _drop_stale_changes(changes: DataFrame, target: str) -> DataFrame:
    """Return each shipment's latest change, unless it is older than the logged ``applied_id``."""
    spark = changes.sparkSession
    log_path = files.join_path(target, APPLIED_CHANGES_DIR)
    applied_log = create_empty_table(spark, "shipment_id string, change_id bigint")
    if files.exists(spark, log_path):
        applied_log = sift(
            datasets.read_with_schema_of(applied_log, log_path), changes, "shipment_id"
        )
    applied_ids = applied_log.groupBy("shipment_id").agg(
        F.max("change_id").alias("applied_id")
    )
    joined = get_latest_changes(changes).join(applied_ids, "shipment_id", "left")
    return joined.filter(is_false_or_null(F.col("change_id") < F.col("applied_id")))


def _find_outgoing_rows(stored: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Return the ID, partition keys and ``file`` of each stored row to be replaced or deleted."""
    row_locations = stored.select(
        "shipment_id", *_PARTITION_KEYS, F.col("_metadata.file_path").alias("file")
    )
    return sift(row_locations, changed_ids, "shipment_id").join(
        changed_ids, "shipment_id", "left_semi"
    )


def _plan_refresh(
    stored: DataFrame, outgoing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return each partition's ``rows_before``, ``action`` and one ``file`` with outgoing rows."""
    counts = (
        df.groupBy(*_PARTITION_KEYS, *extra_keys).agg(F.count("*").alias(name))
        for df, name, *extra_keys in (
            (stored, "rows_before"),
            (outgoing, "leaving", "file"),
            (incoming, "entering"),
        )
    )
    totals = (
        null_to_zero(F.sum(name)).alias(name)
        for name in ("rows_before", "leaving", "entering")
    )
    rows_before = F.col("rows_before")
    rows_out = F.col("leaving")
    rows_in = F.col("entering")
    action = first_matching_label(
        {
            "created": rows_before == 0,
            "removed": rows_before + rows_in == rows_out,
            "rewritten": rows_out + rows_in > 0,
        }
    ).otherwise("kept")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy(*_PARTITION_KEYS)
        .agg(*totals, F.max("file").alias("file"))
        .select(*_PARTITION_KEYS, "rows_before", action.alias("action"), "file")
    )


def _build_refreshed_rows(
    affected: DataFrame,
    outgoing: DataFrame,
    changed_ids: DataFrame,
    incoming: DataFrame,
) -> DataFrame:
    """Build the new contents of the ``affected`` partitions, clustered for writing.

    Rows in large files are already clustered, so those known to be unchanged skip the shuffle.
    Only rows that may match ``outgoing`` are anti-joined against ``changed_ids``.
    """
    small_file_threshold = (
        get_advisory_partition_bytes(affected.sparkSession) * _SMALL_FILE_SHARE
    )
    in_small_file = F.col("file_size") < small_file_threshold
    unchanged = rows_rejected_by_key_filter(affected, outgoing, "shipment_id")
    false_positives = sift(affected, outgoing, "shipment_id").join(
        changed_ids, "shipment_id", "left_anti"
    )
    to_cluster = (
        unchanged.filter(in_small_file).unionByName(false_positives).drop("file_size")
    )
    already_clustered = unchanged.filter(~in_small_file).drop("file_size")
    return datasets.cluster_for_write(to_cluster.unionByName(incoming)).unionByName(
        already_clustered
    )


def refresh_partitions(changes: DataFrame, target: str) -> DataFrame:
    """Apply ``changes`` to the dataset in ``target`` and report the outcome for each partition.

    Affected partitions are found by scanning only the ID column, and only those partitions are
    read in full. Their replacements are written to a staging directory and then swapped in. A rerun
    completes any interrupted swap before reading the dataset. Applied change IDs are logged next to
    the dataset in the same swap, so a stale change in a later feed cannot overwrite newer data.
    """
    spark = changes.sparkSession
    with release(spark, target, depth=datasets.PARTITION_FOLDER_DEPTH) as staging_dir:
        latest_changes = materialize(_drop_stale_changes(changes, target))
        new_changes = latest_changes.filter(
            is_false_or_null(F.col("change_id") == F.col("applied_id"))
        )
        datasets.write_unpartitioned(
            new_changes.select("shipment_id", "change_id"),
            files.join_path(staging_dir, APPLIED_CHANGES_DIR),
        )

        stored = _read_dataset(spark, target)
        changed_ids = latest_changes.select("shipment_id")
        upserts = latest_changes.filter(~is_delete()).select(*SHIPMENT_COLUMNS)
        incoming = datasets.to_storage_format(
            upserts.withColumns(delivery.shipment_calendar())
        )
        outgoing = materialize(_find_outgoing_rows(stored, changed_ids))
        refresh_plan = materialize(_plan_refresh(stored, outgoing, incoming))

        with_file_size = stored.withColumn("file_size", F.col("_metadata.file_size"))
        affected = datasets.filter_to_partitions(
            with_file_size, refresh_plan.filter(F.col("action") != "kept")
        )
        refreshed_rows = _build_refreshed_rows(
            affected, outgoing, changed_ids, incoming
        )
        # Use concurrent writers so tasks that copy whole files need not buffer and sort every row.
        with datasets.use_concurrent_writers(spark):
            datasets.write_partitions(
                refreshed_rows,
                files.join_path(staging_dir, DATASET_DIR),
                clustered=True,
            )
        for removed_partition in refresh_plan.filter(
            F.col("action") == "removed"
        ).toLocalIterator():
            files.make_folder(
                spark,
                files.join_path(
                    staging_dir,
                    DATASET_DIR,
                    datasets.get_partition_path(removed_partition.file),
                ),
            )
    return _build_refresh_report(refresh_plan, _read_dataset(spark, target))


def _build_refresh_report(refresh_plan: DataFrame, refreshed: DataFrame) -> DataFrame:
    totals_after = refreshed.groupBy(*PARTITION_COLUMNS, LONG_REGION_COLUMN).agg(
        F.count("*").alias("rows_after"), F.sum("shipping_cost").alias("cost_after")
    )
    metric_columns = ("rows_before", "rows_after", "cost_after")
    return (
        refresh_plan.unionByName(totals_after, allowMissingColumns=True)
        .withColumn(REGION_COLUMN, F.coalesce(LONG_REGION_COLUMN, REGION_COLUMN))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.max("action").alias("action"),
            *(null_to_zero(F.sum(c)).alias(c) for c in metric_columns),
        )
        .withColumn("cost_after", F.col("cost_after").cast(COST_TOTAL_TYPE))
    )


def refresh_changed_partitions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the dataset partitioned by region and month if missing, then apply the change feed."""
    target = resolve_output_folder(spark, target, "partitions")
    if not files.exists(spark, files.join_path(target, DATASET_DIR)):
        shipments = read_table(spark, source, "shipments").withColumns(
            delivery.shipment_calendar()
        )
        datasets.overwrite_partitioned(shipments, files.join_path(target, DATASET_DIR))
    return refresh_partitions(read_table(spark, source, "shipment_changes"), target)
