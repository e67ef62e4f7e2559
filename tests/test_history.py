"""Tests for applying changes to stored tables: idempotency, in-place updates and crash recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparing import get_parquet_mtimes, rows_moved, collect_sorted_rows
from tests.samples import make_change, make_df, shipment
from waybill import files
from waybill.functions.delivery import shipment_calendar
from waybill.history import merge
from waybill.history.compaction import compact_dataset
from waybill.history.customers import customer_dimension, upsert_customers
from waybill.history.merge import merge_shipment_changes, read_merged
from waybill.history.partitions import (
    DATASET_DIR,
    DATASET_SCHEMA,
    refresh_changed_partitions,
)
from waybill.operators import joins
from waybill.schemas import SHIPMENT_COLUMNS
from waybill.sources import datasets


@pytest.fixture
def changed(source_with) -> str:
    """Return a source whose feed updates S1, moves S3 to a new region and month, and deletes S6."""
    s1, _, s3, _, _, s6, _ = samples.make_golden_tables()["shipments"]
    return source_with(
        shipment_changes=[
            make_change(2, "U", s1, actual_delivery_date=None),
            make_change(1, "D", s1),
            make_change(
                3, "U", s3, destination_region="West", shipment_date=date(2026, 4, 1)
            ),
            make_change(4, "D", s6),
        ]
    )


def test_failed_merge_leaves_table_unchanged_and_rerun_completes(
    spark, golden, changed, target, monkeypatch
):
    before = collect_sorted_rows(merge_shipment_changes(spark, golden, target))
    with monkeypatch.context() as patch:
        failing_columns = {"status": F.raise_error("stopped")}
        patch.setattr(
            merge,
            "merge_versions",
            lambda stored_df, changes_df: stored_df.withColumns(failing_columns),
        )
        with pytest.raises(Exception, match="stopped"):
            merge_shipment_changes(spark, changed, target)
    assert collect_sorted_rows(read_merged(spark, target)) == before

    after = collect_sorted_rows(merge_shipment_changes(spark, changed, target))
    assert [row[0] for row in after] == ["S1", "S2", "S3", "S4", "S5", "S7"]
    assert collect_sorted_rows(merge_shipment_changes(spark, changed, target)) == after
    assert collect_sorted_rows(merge_shipment_changes(spark, golden, target)) == after


def test_merge_ignores_stale_changes_in_later_batch(spark, source_with, target):
    s1, s2, *_ = samples.make_golden_tables()["shipments"]
    batches = (
        [make_change(9, "D", s1), make_change(8, "U", s2, status="newer")],
        [make_change(3, "U", s1), make_change(4, "D", s2)],
        [make_change(10, "I", s1, status="again")],
    )
    merged_dfs = [
        merge_shipment_changes(spark, source_with(shipment_changes=batch), target)
        for batch in batches
    ]
    states = [
        collect_sorted_rows(df.filter("shipment_id < 'S3'"), "shipment_id", "status")
        for df in merged_dfs
    ]
    assert states == [
        [("S2", "newer")],
        [("S2", "newer")],
        [("S1", "again"), ("S2", "newer")],
    ]


def read_dataset_rows(spark, target: str) -> list[tuple]:
    stored_df = datasets.read_partitioned(
        spark, str(Path(target, DATASET_DIR)), DATASET_SCHEMA
    )
    return collect_sorted_rows(stored_df, *SHIPMENT_COLUMNS)


def test_refresh_rewrites_only_changed_partitions(spark, golden, changed, target):
    refresh_changed_partitions(spark, golden, target)
    mtimes_before = get_parquet_mtimes(Path(target, DATASET_DIR))
    report_df = refresh_changed_partitions(spark, changed, target)
    assert collect_sorted_rows(
        report_df, "destination_region", "shipment_month", "action"
    ) == [
        ("East", 7, "kept"),
        ("East", 12, "removed"),
        ("North", 1, "rewritten"),
        ("North", 2, "removed"),
        ("South", 3, "kept"),
        ("West", 4, "created"),
    ]
    mtimes_after = get_parquet_mtimes(Path(target, DATASET_DIR))
    unchanged_partitions = {
        Path(path).parent.name
        for path, _ in mtimes_before.items() & mtimes_after.items()
    }
    assert (
        unchanged_partitions == {"shipment_month=7", "shipment_month=3"}
        and len(mtimes_after) == 4
    )

    expected = collect_sorted_rows(merge_shipment_changes(spark, changed))
    assert read_dataset_rows(spark, target) == expected
    refresh_changed_partitions(spark, changed, target)
    assert read_dataset_rows(spark, target) == expected


def test_refresh_ignores_stale_changes_in_later_batch(spark, source_with, target):
    def refresh(*changes) -> set:
        report_df = refresh_changed_partitions(
            spark, source_with(shipment_changes=changes), target
        )
        return set(collect_sorted_rows(report_df, "action"))

    s1, s2, *_ = samples.make_golden_tables()["shipments"]
    refresh(make_change(9, "D", s1), make_change(8, "U", s2, status="newer"))
    rows = read_dataset_rows(spark, target)
    assert refresh(make_change(3, "U", s1), make_change(4, "D", s2)) == {("kept",)}
    assert (
        read_dataset_rows(spark, target) == rows
        and rows[0][0] == "S2"
        and "newer" in rows[0]
    )
    refresh(make_change(10, "I", s1), make_change(7, "D", s2))
    assert read_dataset_rows(spark, target) == [
        tuple(s1[name] for name in SHIPMENT_COLUMNS),
        *rows,
    ]


def session_with_advisory_size(spark, advisory_size: str):
    """Create a session that broadcasts the partition list but not the IDs of 1,000 changes."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_size)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session


@pytest.mark.parametrize(("advisory_size", "shuffles"), [("256k", 0), ("64m", 1)])
def test_unchanged_rows_are_shuffled_only_to_compact_small_files(
    spark, source_with, target, tmp_path, advisory_size, shuffles
):
    session = session_with_advisory_size(spark, advisory_size)
    initial_rows = [shipment(f"S{n}") for n in range(30_000)]
    refresh_changed_partitions(session, source_with(shipments=initial_rows), target)
    for start in (0, 1000):
        changes = [
            make_change(n, "U", initial_rows[n], status="New")
            for n in range(start, start + 1000)
        ]
        (event_log_dir := tmp_path / f"events-{start}").mkdir()
        with rows_moved(session, event_log_dir) as row_counts:
            refresh_changed_partitions(
                session, source_with(shipment_changes=changes), target
            )
        assert row_counts["shuffled"] // 28_000 == shuffles
        assert len(get_parquet_mtimes(Path(target, DATASET_DIR))) == 2 - shuffles
    rows = read_dataset_rows(session, target)
    assert (len(rows), sum("New" in row for row in rows)) == (30_000, 2000)


@pytest.mark.parametrize("advisory_size", ["8k", "64m"])
def test_refresh_preserves_null_and_duplicate_ids_unmatched_by_change_feed(
    spark, source_with, target, monkeypatch, advisory_size
):
    # Shrink the Bloom filter so that many unchanged rows pass it as false positives.
    monkeypatch.setattr(joins, "_SIEVE_WORD_BITS", 1)
    edge_case_rows = [
        shipment(None),
        shipment("twice"),
        shipment("", destination_region=None),
    ] * 2
    unchanged_rows = [*edge_case_rows, *(shipment(f"K{n}") for n in range(100))]
    deleted_rows = [shipment(f"G{n}") for n in range(50)]
    moved_row = shipment("moved", destination_region=None)
    deletes = [
        make_change(n, "D", row)
        for n, row in enumerate([*deleted_rows, shipment(None)])
    ]
    source = source_with(
        shipments=[
            *unchanged_rows,
            *deleted_rows,
            shipment("moved"),
            shipment("moved"),
        ],
        shipment_changes=[*deletes, make_change(99, "U", moved_row)] * 2,
    )
    refresh_changed_partitions(
        session_with_advisory_size(spark, advisory_size), source, target
    )
    assert read_dataset_rows(spark, target) == collect_sorted_rows(
        make_df(spark, "shipments", [*unchanged_rows, moved_row])
    )


def inject_failure_after_backup(patch, partition_path: str) -> None:
    original_move = files.move

    def move_then_interrupt(spark, location: str, destination: str) -> None:
        original_move(spark, location, destination)
        if location.endswith(partition_path):
            raise KeyboardInterrupt

    patch.setattr(files, "move", move_then_interrupt)


def test_refresh_interrupted_during_partition_swap_recovers_without_data_loss(
    spark, changed, target, monkeypatch
):
    with monkeypatch.context() as patch:
        inject_failure_after_backup(patch, "North/shipment_year=2026/shipment_month=1")
        with pytest.raises(KeyboardInterrupt):
            refresh_changed_partitions(spark, changed, target)
    assert "S2" not in [row[0] for row in read_dataset_rows(spark, target)]

    refresh_changed_partitions(spark, changed, target)
    assert read_dataset_rows(spark, target) == collect_sorted_rows(
        merge_shipment_changes(spark, changed)
    )


def test_upsert_customers_is_idempotent(spark, awkward, target):
    first_run_df = upsert_customers(spark, awkward, target)
    second_run_df = upsert_customers(spark, awkward, target)
    assert set(collect_sorted_rows(first_run_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(collect_sorted_rows(second_run_df, "action")) == {("unchanged",)}
    assert collect_sorted_rows(
        customer_dimension(spark, target).read_last()
    ) == collect_sorted_rows(first_run_df.drop("action"))


def append_files(spark, target: str, **row_counts_by_region: list[int]) -> str:
    """Append one file per row count for each region, with an extra column not in the schema."""
    dataset_path = str(Path(target, DATASET_DIR))
    for file_index in range(max(map(len, row_counts_by_region.values()))):
        rows = [
            shipment(f"{region} {file_index} {row_index}", destination_region=region)
            for region, row_counts in row_counts_by_region.items()
            for row_index in range(sum(row_counts[file_index : file_index + 1]))
        ]
        df = make_df(spark, "shipments", rows).withColumns(
            shipment_calendar() | {"note": F.lit(7)}
        )
        writer = datasets.to_storage_format(df).coalesce(1).write.mode("append")
        writer.partitionBy(*datasets.PARTITION_COLUMNS).parquet(dataset_path)
    return dataset_path


def test_compaction_rewrites_only_partitions_with_too_many_or_oversized_files(
    spark, target
):
    row_counts = {
        "Single": [10],
        "Enough": [4, 4, 3],
        "Twice": [3, 3, 3, 2],
        "Large": [25],
        "": [1, 1],
    }
    dataset_path = append_files(spark, target, **row_counts)
    rows = read_dataset_rows(spark, target)
    mtimes_before = get_parquet_mtimes(dataset_path)
    report_df = compact_dataset(spark, dataset_path, limit=10)
    assert collect_sorted_rows(
        report_df, "destination_region", "files_before", "files_after", "rewritten"
    ) == [
        (None, 2, 1, True),
        ("Enough", 3, 3, False),
        ("Large", 1, 3, True),
        ("Single", 1, 1, False),
        ("Twice", 4, 2, True),
    ]
    mtimes_after = get_parquet_mtimes(dataset_path)
    assert (
        len(mtimes_before.items() & mtimes_after.items()) == 4
        and read_dataset_rows(spark, target) == rows
    )
    assert collect_sorted_rows(spark.read.parquet(dataset_path), "note") == [
        (7,)
    ] * len(rows)
    assert set(
        collect_sorted_rows(compact_dataset(spark, dataset_path, limit=10), "rewritten")
    ) == {(False,)}
    assert get_parquet_mtimes(dataset_path) == mtimes_after


def test_interrupted_compaction_recovers_without_data_loss(spark, target, monkeypatch):
    dataset_path = append_files(spark, target, North=[2, 2], South=[1, 3])
    rows = read_dataset_rows(spark, target)
    with monkeypatch.context() as patch:
        inject_failure_after_backup(patch, "South/shipment_year=2026/shipment_month=7")
        with pytest.raises(KeyboardInterrupt):
            compact_dataset(spark, dataset_path)
    assert (
        collect_sorted_rows(
            compact_dataset(spark, dataset_path), "files_after", "row_count"
        )
        == [(1, 4)] * 2
    )
    assert read_dataset_rows(spark, target) == rows


def test_compaction_preserves_columns_of_externally_written_dataset(spark, target):
    df = make_df(spark, "shipments", [shipment("A", destination_region="001")])
    writer = df.withColumns(shipment_calendar()).write.partitionBy(
        *datasets.PARTITION_COLUMNS
    )
    for _ in range(2):
        writer.parquet(target, mode="append")
    columns = spark.read.parquet(target).columns
    assert collect_sorted_rows(compact_dataset(spark, target)) == [
        ("001", 2026, 7, 2, 1, True, 2, 20)
    ]
    assert spark.read.parquet(target).columns == columns
