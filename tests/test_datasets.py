"""Tests for partitioned datasets, versioned tables and the shared working directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.samples import EDGE_CASE_TEXTS, make_df, shipment
from waybill import files
from waybill.functions.delivery import shipment_calendar
from waybill.sources.buckets import get_or_create_bucketed_copy
from waybill.sources.datasets import (
    filter_to_partitions,
    overwrite_partitioned,
    read_partitioned,
)
from waybill.sources.releases import REPLACED_FOLDER
from waybill.sources.versions import VersionedTable
from waybill.streaming.keyed_table import KeyedTable
from waybill.workspace import materialize, get_shared_folder


def make_shipments_with_calendar(spark, regions):
    rows = [shipment(region, destination_region=region) for region in regions]
    return make_df(spark, "shipments", rows).withColumns(shipment_calendar())


def test_partition_values_round_trip_and_empty_string_becomes_null(spark, target):
    stored_df = overwrite_partitioned(
        make_shipments_with_calendar(spark, EDGE_CASE_TEXTS), target
    )
    expected = sorted((text, text or None) for text in EDGE_CASE_TEXTS)
    assert (
        collect_sorted_rows(stored_df, "shipment_id", "destination_region") == expected
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "40k")
    skewed_df = session.range(60_000, numPartitions=8).withColumns(
        {
            "destination_region": F.when(F.col("id") >= 100, "North").otherwise(
                "South"
            ),
            "shipment_year": F.lit(2026),
            "shipment_month": F.lit(1),
        }
    )
    paths = overwrite_partitioned(skewed_df, target).inputFiles()
    assert sum("North" in path for path in paths) > 3
    assert sum("South" in path for path in paths) == 1


def corrupt_south_partition(target: str) -> None:
    for path in Path(target, "destination_region=South").rglob("*.parquet"):
        # Deliberately corrupt the file so that any read that opens it fails.
        path.write_bytes(b"not parquet")


def test_region_filter_prunes_other_partitions(spark, target):
    stored_df = overwrite_partitioned(
        make_shipments_with_calendar(spark, ["North", "South"]), target
    )
    corrupt_south_partition(target)
    assert len(stored_df.filter(F.col("destination_region") == "North").collect()) == 1


def test_filter_to_partitions_prunes_other_partitions(spark, target):
    stored_df = overwrite_partitioned(
        make_shipments_with_calendar(spark, ["North", "South", ""]), target
    )
    partitions_df = materialize(stored_df).filter(F.col("shipment_id") != "South")
    corrupt_south_partition(target)
    assert collect_sorted_rows(
        filter_to_partitions(stored_df, partitions_df), "shipment_id"
    ) == [("",), ("North",)]


def test_failed_overwrite_preserves_existing_dataset(spark, target):
    stored_df = overwrite_partitioned(
        make_shipments_with_calendar(spark, ["North"]), target
    )
    failing_df = make_shipments_with_calendar(spark, ["East", "West"]).withColumn(
        "status", F.raise_error("halfway").cast("string")
    )
    with pytest.raises(Exception, match="halfway"):
        overwrite_partitioned(failing_df, target)
    assert collect_sorted_rows(stored_df, "shipment_id") == [("North",)]


@pytest.mark.parametrize("region", ["North", "", "x" * 300])
def test_reads_single_region_when_dataset_has_hashed_partition_value(
    spark, target, region
):
    df = make_shipments_with_calendar(spark, ["North", "South", "", "x" * 300])
    overwrite_partitioned(df, target)
    corrupt_south_partition(target)
    region_df = read_partitioned(spark, target, df.schema, region)
    assert collect_sorted_rows(region_df, "shipment_id") == [(region,)]


def test_version_is_visible_only_after_write_completes(spark, target):
    table = VersionedTable(spark, target, "id bigint")
    assert collect_sorted_rows(table.read_last()) == []
    table.write_next(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write_next(spark.range(9).select(F.raise_error("stopped").alias("id")))
    assert (table.last(), table.read_last().count()) == (0, 2)
    table.write_next(spark.range(3))
    assert (table.numbers(), table.read_last().count(), table.read_all().count()) == (
        [0, 1],
        3,
        5,
    )


def test_partial_output_from_interrupted_write_is_neither_read_nor_deleted(
    spark, target
):
    table = VersionedTable(spark, target, "id bigint")
    for folder in (Path(table.location(0)), Path(target, "rows")):
        folder.mkdir(parents=True)
        # Simulate a truncated file left by an interrupted write.
        (folder / "part-0.parquet").write_text("cut off")
    assert collect_sorted_rows(table.write_next(spark.range(2))) == [(0,), (1,)]
    assert collect_sorted_rows(
        get_or_create_bucketed_copy(spark.range(2), "id", target)
    ) == [(0,), (1,)]
    assert len(list(Path(target, REPLACED_FOLDER).rglob("part-0.parquet"))) == 2


def test_keyed_table_reads_are_consistent_across_snapshots(spark, target):
    table = KeyedTable(spark, target, "id bigint, batch int", "id", snapshot_every=2)
    state, expected_states = {}, []
    for batch_id in range(5):
        batch_df = spark.range(batch_id, batch_id + 3).withColumn(
            "batch", F.lit(batch_id)
        )
        table.upsert(batch_df, batch_id, present=F.col("id") != 2 * batch_id)
        state |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        if batch_id < 3:
            del state[2 * batch_id]
        expected_states.append(sorted(state.items()))
    assert [
        collect_sorted_rows(table.read(before=batch_id + 1)) for batch_id in range(5)
    ] == expected_states


def test_keyed_table_merges_each_batch_exactly_once_across_snapshots(spark, target):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, target, "id bigint, n bigint", "id", sum_by_id, snapshot_every=2
    )
    for batch_id in (0, 1, 1, 2):
        table.upsert(spark.range(batch_id, 3).withColumn("n", F.lit(1)), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2), (2, 3)]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    shared_folder = files.qualify_path(spark, get_shared_folder(spark))
    assert all(
        files.qualify_path(spark, path).startswith(shared_folder)
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_write_json_record_does_not_overwrite_existing_file(spark, target):
    path = files.join_path(target, "record.json")
    files.write_json_record(spark, path, {"text": "Fjärd"})
    with pytest.raises(FileExistsError):
        files.write_json_record(spark, path, {})
    assert files.read_json_record(spark, path) == {"text": "Fjärd"}
