"""Tests for streaming jobs: out-of-order data, cross-batch duplicates and failure recovery."""

from __future__ import annotations

import itertools
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparing import assert_matches_sql, rows_moved, collect_sorted_rows
from tests.samples import make_change, shipment
from waybill import files
from waybill.errors import DataCheckError
from waybill.history.compaction import compact_dataset
from waybill.sources.versions import VersionedTable
from waybill.statements import get_job_sql
from waybill.streaming import change_log, counters, holding, ingest, mart, tracking
from waybill.streaming.feeds import start_stream
from waybill.streaming.repeats import read_behind_watermark
from waybill.streaming.runtime import await_queries

# Stream name -> (replay job whose SQL defines the expected final result, output table reader).
STREAMS = {
    "tracker": (
        tracking.stream_shipment_tracker,
        lambda *args: tracking.tracking_table(*args).read(),
    ),
    "deliveries": (
        tracking.stream_booking_to_delivery,
        lambda *args: tracking.deliveries_table(*args).read(),
    ),
    "alerts": (
        tracking.stream_overdue_alerts,
        lambda *args: tracking.alerts_table(*args).read(),
    ),
    "activity": (
        counters.stream_hourly_carrier_activity,
        counters.read_hourly_activity,
    ),
    "change-log": (
        change_log.stream_enrich_changes,
        lambda *args: change_log.enriched_log_table(*args).read_all(),
    ),
    "mart": (mart.stream_performance_mart, mart.read_live_mart),
    "quality": (
        counters.stream_quality_counters,
        lambda *args: counters.quality_counters_table(*args).read_last(),
    ),
}


@pytest.fixture
def feed(spark, tmp_path, target):
    """Return a function that writes rows to a new file, runs a stream and reads its output."""
    landing_dir = tmp_path / "landing"
    file_counter = itertools.count()
    landing_dir.mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_batch(name: str, source: str, rows: list[dict], slack: str | None = None):
        if rows:
            table = "shipment_intake" if name == "quality" else "shipment_changes"
            pq.write_table(
                samples.make_arrow_table(table, rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        await_queries(
            start_stream(session, name, str(landing_dir), source, target, slack=slack)
        )
        return STREAMS[name][1](session, target)

    return run_batch


def inject_failure_after_write(patch) -> None:
    original_write = VersionedTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped before the batch was committed")

    patch.setattr(VersionedTable, "write", write_then_fail)


def test_replay_resumes_from_checkpoint_after_failure(
    spark, awkward, target, monkeypatch
):
    job = counters.stream_hourly_carrier_activity
    with monkeypatch.context() as patch:
        inject_failure_after_write(patch)
        with pytest.raises(StreamingQueryException):
            job(spark, awkward, target)
    assert_matches_sql(job(spark, awkward, target), get_job_sql(job), awkward)

    late_table = counters.late_changes_table(spark, target)
    late_predicate = "received_at > changed_at + INTERVAL 24 HOURS"
    expected_sql = f"SELECT DISTINCT * FROM shipment_changes WHERE {late_predicate}"
    assert_matches_sql(late_table.read_all(), expected_sql, awkward)
    assert late_table.numbers() == [0, 1, 2]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replay_raises_when_source_feed_has_changed(spark, source_with, target):
    changes = [make_change(1, "I", shipment("A")), make_change(2, "I", shipment("B"))]
    for _ in range(2):
        source = source_with(shipment_changes=changes[:1])
        assert tracking.stream_shipment_tracker(spark, source, target).count() == 1
    with pytest.raises(DataCheckError, match="has changed"):
        tracking.stream_shipment_tracker(
            spark, source_with(shipment_changes=changes), target
        )


OPEN_SHIPMENT = shipment("A", actual_delivery_date=None, status="In Transit")


def test_alert_fires_at_deadline_and_is_retracted_by_late_arriving_delivery(
    feed, golden
):
    assert (
        collect_sorted_rows(
            feed("alerts", golden, [make_change(1, "I", OPEN_SHIPMENT, "2026-07-03")])
        )
        == []
    )
    unrelated_change = make_change(9, "U", shipment("B"), "2026-07-05")
    assert collect_sorted_rows(feed("alerts", golden, [unrelated_change])) == [
        ("A", "C1", 1, datetime(2026, 7, 5))
    ]
    on_time_delivery = make_change(2, "U", shipment("A"), "2026-07-04 23:59")
    assert collect_sorted_rows(feed("alerts", golden, [on_time_delivery])) == []


def test_delivery_match_waits_for_booking_and_is_retracted_by_earlier_booking(
    feed, golden
):
    delivery_change = make_change(
        5, "U", shipment("A", actual_delivery_date=date(2026, 7, 9)), "2026-07-17"
    )
    assert collect_sorted_rows(feed("deliveries", golden, [delivery_change])) == []
    matched_df = feed(
        "deliveries", golden, [make_change(2, "I", OPEN_SHIPMENT, "2026-07-03")]
    )
    assert collect_sorted_rows(matched_df, "shipment_id", "original_delay_days") == [
        ("A", 5)
    ]
    assert (
        collect_sorted_rows(
            feed(
                "deliveries",
                golden,
                [make_change(1, "I", OPEN_SHIPMENT, "2026-07-02 23:59")],
            )
        )
        == []
    )


def test_mart_is_up_to_date_after_every_batch(feed, golden):
    def apply_and_get_totals(*changes) -> dict:
        return dict(
            collect_sorted_rows(
                feed("mart", golden, changes), "destination_region", "total_shipments"
            )
        )

    s6, s7 = samples.make_golden_tables()["shipments"][5:]
    region_update = make_change(5, "U", s7, destination_region="West")
    assert apply_and_get_totals(make_change(4, "D", s6), region_update) == {
        "North": 3,
        "South": 2,
        "West": 1,
    }
    assert apply_and_get_totals(make_change(3, "U", s6), region_update) == {
        "North": 3,
        "South": 2,
        "West": 1,
    }
    assert apply_and_get_totals(make_change(6, "I", s6), make_change(7, "D", s7)) == {
        "North": 3,
        "South": 2,
        "East": 1,
    }


def test_mart_batch_does_not_shuffle_stored_shipments(
    feed, spark, source_with, tmp_path
):
    rows = [shipment(f"S{number:05}") for number in range(20_000)]
    source = source_with(shipments=rows)
    feed("mart", source, [make_change(1, "D", rows[7])])
    # Simulate a new Spark application, whose catalog has no entries for the bucketed tables.
    for table in spark.catalog.listTables(pattern="waybill_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    with rows_moved(spark, tmp_path) as metrics:
        totals = feed(
            "mart",
            source,
            [make_change(2, "D", rows[0]), make_change(3, "D", rows[-1])],
        )
    assert (
        collect_sorted_rows(totals, "total_shipments") == [(19_997,)]
        and 0 < metrics["shuffled"] < 100
    )


def test_processing_time_trigger_picks_up_new_files(spark, golden, target, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (query,) = start_stream(
        spark, "tracker", str(landing_dir), golden, target, every="1 second"
    )
    try:
        for number, op in enumerate("DI"):
            rows = samples.make_arrow_table(
                "shipment_changes", [make_change(number, op, OPEN_SHIPMENT)]
            )
            pq.write_table(rows, tmp_path / "whole.parquet")
            (tmp_path / "whole.parquet").rename(landing_dir / f"{number}.parquet")
            query.processAllAvailable()
            tracking_df = tracking.tracking_table(spark, target).read()
            assert collect_sorted_rows(tracking_df, "is_deleted", "change_count") == [
                (op == "D", number + 1)
            ]
    finally:
        query.stop()


def test_watermark_evicts_old_ids_from_state_and_still_deduplicates(
    feed, spark, golden, target
):
    changes = [
        make_change(day, "U", OPEN_SHIPMENT, f"2026-07-{day}")
        for day in (10, 20, 30, 31)
    ]
    for rows in ([changes[0], changes[1]], [changes[2]], [changes[3], *changes[:3]]):
        tracking_df = feed("tracker", golden, rows, slack="2 days")
    assert collect_sorted_rows(tracking_df, "last_change_id", "change_count") == [
        (31, 4)
    ]
    state_df = spark.read.format("statestore").load(f"{target}/_checkpoints/tracking")
    assert collect_sorted_rows(state_df, "key.change_id") == [(30,), (31,)]


def test_record_behind_watermark_is_quarantined(feed, spark, golden, target):
    for number, day in enumerate((20, 30, 31, 10)):
        tracking_df = feed(
            "tracker",
            golden,
            [make_change(number, "U", OPEN_SHIPMENT, f"2026-07-{day}")],
            "2 days",
        )
    assert collect_sorted_rows(tracking_df, "change_count") == [(3,)]
    assert collect_sorted_rows(
        read_behind_watermark(spark, target, "tracking"), "change_id"
    ) == [(3,)]


def test_shipment_is_held_until_customer_arrives_across_batches_and_restarts(
    spark, golden, target, tmp_path, monkeypatch
):
    def run_batch(table: str, *rows: tuple[int, int, dict]) -> None:
        intake_rows = [
            {"intake_id": n, **r, "loaded_at": datetime(2026, 7, 3, hour)}
            for n, hour, r in rows
        ]
        table_dir = tmp_path / "landing" / table
        pq.write_table(
            samples.make_arrow_table(table, intake_rows),
            table_dir / f"{next(file_counter)}.parquet",
        )
        await_queries(
            start_stream(spark, "holding", str(table_dir.parent), golden, target)
        )

    def read_states() -> list[tuple]:
        return collect_sorted_rows(
            holding.read_holding_states(spark, target),
            "intake_id",
            "state",
            "held_hours",
        )

    file_counter = itertools.count()
    valid_customer = {"customer_id": "C1", "customer_name": "Known"}
    for table in ("shipment_intake", "customer_intake"):
        (tmp_path / "landing" / table).mkdir(parents=True)
    valid_row = (1, 2, shipment("A"))
    zero_weight_row = (2, 2, shipment("B", package_weight_kg=0))
    run_batch(
        "shipment_intake",
        valid_row,
        zero_weight_row,
        (3, 2, shipment("C", customer_id="c1")),
    )
    assert read_states() == [
        (1, "held", None),
        (2, "rejected", None),
        (3, "held", None),
    ]

    with monkeypatch.context() as patch:
        inject_failure_after_write(patch)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            run_batch(
                "customer_intake", (1, 9, valid_customer), (2, 1, {"customer_id": "c1"})
            )
    run_batch("shipment_intake", valid_row, (4, 11, shipment("A")))
    assert [read_states()[n] for n in (0, 2, 3)] == [
        (1, "released", 7),
        (3, "held", None),
        (4, "released", 0),
    ]
    run_batch("customer_intake", (3, 5, valid_customer))
    assert read_states()[0] == (1, "released", 3)
    released_df = holding.released_shipments_table(spark, target).read_all()
    assert (
        collect_sorted_rows(released_df, *valid_row[2])
        == [tuple(valid_row[2].values())] * 2
    )


@pytest.fixture
def intakes(spark, golden, target, tmp_path, without_broadcasts):
    """Return a function that runs one holding-stream batch on both intakes and counts rows read."""
    landing_dir = tmp_path / "landing"
    batch_counter = itertools.count()

    def run_batch(shipments=(), customers=()) -> int:
        batch_id = next(batch_counter)
        for table, rows in (
            ("shipment_intake", shipments),
            ("customer_intake", customers),
        ):
            intake_rows = [
                {"loaded_at": datetime(2026, 7, 3, batch_id), **row} for row in rows
            ]
            (landing_dir / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                samples.make_arrow_table(table, intake_rows),
                landing_dir / table / f"{batch_id}.parquet",
            )
        (event_log_dir := tmp_path / f"events-{batch_id}").mkdir()
        with rows_moved(spark, event_log_dir) as metrics:
            await_queries(
                start_stream(spark, "holding", str(landing_dir), golden, target)
            )
        return metrics["read"]

    return run_batch


def make_intake_shipment(intake_id: int, customer_id: str | None) -> dict:
    return shipment("S", intake_id=intake_id, customer_id=customer_id)


def make_intake_customer(intake_id: int, customer_id: str | None, **overrides) -> dict:
    return {
        "intake_id": intake_id,
        "customer_id": customer_id,
        "customer_name": "Known",
    } | overrides


def test_held_rows_are_read_once_and_only_when_a_customer_arrives(
    spark, target, intakes
):
    intakes([make_intake_shipment(n, "C1") for n in range(3000)])
    assert intakes([make_intake_shipment(-1, "C2")]) < 3000
    assert intakes(customers=[make_intake_customer(1, "C1")]) // 3000 == 1
    state_counts = holding.read_holding_states(spark, target).groupBy("state").count()
    assert collect_sorted_rows(state_counts) == [("held", 1), ("released", 3000)]


def test_holding_handles_edge_case_and_duplicate_rows_in_one_batch(
    spark, target, intakes
):
    initial_shipments = [
        make_intake_shipment(n, customer_id)
        for n, customer_id in enumerate(("C1", "C2", "", None, "C3"))
    ]
    intakes(
        initial_shipments * 2,
        [make_intake_customer(1, "C1"), make_intake_customer(2, None)],
    )
    late_customers = [
        make_intake_customer(3, "C1"),
        make_intake_customer(4, "C2"),
        make_intake_customer(5, "C2"),
    ]
    incomplete_customers = [
        make_intake_customer(6, "", loaded_at=None),
        make_intake_customer(7, "C3", customer_name=None),
    ]
    intakes(
        [
            *initial_shipments,
            make_intake_shipment(5, "C1"),
            make_intake_shipment(6, "C2"),
            make_intake_shipment(7, "C3"),
        ],
        late_customers + incomplete_customers,
    )
    intakes(initial_shipments, late_customers)
    states_df = holding.read_holding_states(spark, target)
    assert collect_sorted_rows(states_df, "intake_id", "state", "held_hours") == [
        (0, "released", 0),
        (1, "released", 1),
        (2, "released", 0),
        (3, "rejected", None),
        (4, "held", None),
        (5, "released", 0),
        (6, "released", 0),
        (7, "held", None),
    ]


@pytest.mark.parametrize(
    "last_moved", ["_ready.json", "region=North", ingest.QUARANTINE_TABLE]
)
def test_ingest_is_exactly_once_after_mid_batch_failure(
    spark, golden, target, tmp_path, monkeypatch, last_moved
):
    # Synthetic test data. The ID "shipment_id" makes these lines look like header rows.
    line = "shipment_id,C1,W1,Carrier 2,2026-01-30,2026-02-02,,Delivered,2.5,100,"
    landing_dir = tmp_path / "landing"
    original_move = files.move
    landing_dir.mkdir()

    def ingest_file(name: str) -> None:
        (landing_dir / name).write_text(f"{line}North\n{line}South\ncut off")
        await_queries(start_stream(spark, "ingest", str(landing_dir), golden, target))

    def move_then_fail(session, location: str, destination: str) -> None:
        original_move(session, location, destination)
        if last_moved in destination:
            raise OSError("stopped in the batch")

    with monkeypatch.context() as patch:
        patch.setattr(files, "move", move_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped in the batch"):
            ingest_file("a.csv")
    ingest_file("b.csv")
    compaction_report = compact_dataset(spark, f"{target}/{ingest.INGESTED_TABLE}")
    assert (
        collect_sorted_rows(compaction_report, "files_before", "files_after")
        == [(2, 1)] * 2
    )
    ingested_rows = collect_sorted_rows(
        ingest.read_ingested(spark, target), "file_name", "destination_region"
    )
    assert ingested_rows == list(
        itertools.product(("a.csv", "b.csv"), ("North", "South"))
    )
    assert collect_sorted_rows(ingest.read_quarantined(spark, target), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_text_files_are_ingested_exactly_once(spark, golden, target, tmp_path):
    # The invalid lines are synthetic test data.
    valid_line = "S1,C1,W1,Carrier 2,2026-01-30,2026-02-02,,Delivered,2.5,100,North"
    extracts = {
        "a.csv": ["shipment_id,and so on", valid_line, valid_line.replace("2.5", "0")],
        "b.csv": [valid_line, "cut off", valid_line.replace("North", "N" * 4000)],
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in extracts.items():
        (landing_dir / name).write_text("\n".join(lines))
        await_queries(start_stream(spark, "ingest", str(landing_dir), golden, target))
    assert collect_sorted_rows(
        ingest.read_ingested(spark, target), "file_name", "destination_region"
    ) == [
        ("a.csv", "North"),
        ("b.csv", "N" * 4000),
        ("b.csv", "North"),
    ]
    quarantined_rows = collect_sorted_rows(
        ingest.read_quarantined(spark, target), "file_name", "reason"
    )
    assert quarantined_rows == [("a.csv", "bad_weight"), ("b.csv", "bad_shape")]
