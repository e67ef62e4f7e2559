"""Merge the change feed into the stored shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from waybill.files import join_path
from waybill.functions.changes import is_delete
from waybill.functions.conditions import is_false_or_null
from waybill.operators.joins import sift, rows_rejected_by_key_filter
from waybill.operators.records import get_latest_records
from waybill.schemas import SCHEMAS, SHIPMENT_COLUMNS, build_schema
from waybill.sources.tables import read_table
from waybill.sources.versions import VersionedTable
from waybill.workspace import resolve_output_folder

# change_id is null for rows that have never changed. Deleted rows are retained as tombstones.
_MERGED_SCHEMA = StructType(
    [
        *build_schema(change_id=LongType(), is_deleted=BooleanType()),
        *SCHEMAS["shipments"],
    ]
)


def get_changed_ids(changes: DataFrame) -> DataFrame:
    """Return the distinct ``shipment_id`` values in the change feed."""
    return changes.select("shipment_id").distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each shipment, including its ``change_id`` and ``op``.

    Changes are ordered by ``change_id`` alone, so duplicates and arrival order do not matter.
    """
    change_rows = changes.select("change_id", "op", *SHIPMENT_COLUMNS)
    return get_latest_records(change_rows, "shipment_id", by="change_id")


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed shipment, excluding deleted shipments."""
    return get_latest_changes(changes).filter(~is_delete()).select(*SHIPMENT_COLUMNS)


def apply_changes(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the feed's upserts and deletes to ``shipments``. The operation is idempotent."""
    unchanged = shipments.join(get_changed_ids(changes), "shipment_id", "left_anti")
    return unchanged.unionByName(get_upsert_rows(changes))


def merge_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``stored``, keeping the row with the highest change ID per shipment.

    Only stored rows that may match the feed are shuffled; the rest pass through unchanged.
    """
    incoming = changes.withColumn("is_deleted", is_delete()).select(
        *_MERGED_SCHEMA.names
    )
    candidates = incoming.unionByName(sift(stored, changes, "shipment_id"))
    unchanged = rows_rejected_by_key_filter(stored, changes, "shipment_id")
    return get_latest_records(candidates, "shipment_id", by=None).unionByName(unchanged)


def _merged_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, join_path(target, "merged_shipments"), _MERGED_SCHEMA)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """Read the shipments from the latest completed merge into ``target``, excluding tombstones."""
    merged = _merged_table(spark, target).read_last()
    return merged.filter(is_false_or_null(F.col("is_deleted"))).select(
        *SHIPMENT_COLUMNS
    )


def merge_shipment_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored shipments and return the resulting table.

    The first merge into a target is seeded from the source shipments. Each merge writes a new
    version, so an interrupted run leaves the previous version readable and a rerun completes the
    merge. The table tracks each shipment's latest change, including deletes, so a stale change in
    a later feed cannot overwrite newer data.
    """
    target = resolve_output_folder(spark, target, "merge")
    table = _merged_table(spark, target)
    stored = table.read_last()
    if table.last() is None:
        source_shipments = read_table(spark, source, "shipments")
        stored = stored.unionByName(source_shipments, allowMissingColumns=True)
    table.write_next(
        merge_versions(stored, read_table(spark, source, "shipment_changes"))
    )
    return read_merged(spark, target)
