"""Edge-case tests for each job: ties, nulls and boundaries, with hand-computed expected results.

All customers, addresses and extract lines are synthetic test data.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.samples import make_change, make_intake_rows, shipment
from waybill.catalog import JOBS


@pytest.fixture
def run(spark, source_with):
    """Return a helper that runs a job on golden tables with overrides and collects given columns."""

    def run_job(job: str, columns: str, where: str = "true", **tables) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job](spark, source_with(**tables)).filter(where), *columns.split()
        )

    return run_job


def day(day_number: int) -> date:
    """Return the given day of July 2026; values outside 1-31 roll over into other months."""
    return date(2026, 6, 30) + timedelta(day_number)


def make_shipment(
    shipment_id: str, ship_day: int = 1, delay: int | None = 0, cost=10, **overrides
) -> dict:
    """Build a shipment row with an expected delivery date three days after ``ship_day``."""
    dates = {
        "shipment_date": day(ship_day),
        "expected_delivery_date": day(ship_day + 3),
        "actual_delivery_date": None if delay is None else day(ship_day + 3 + delay),
    }
    return shipment(shipment_id, **dates, shipping_cost=Decimal(cost)) | overrides


def make_customer_version(
    intake_id: int, loaded_at: str, city: str | None, **overrides
) -> dict:
    """Build a customer intake row."""
    row = {"customer_id": "C1", "customer_name": "Name", "city": city, "region": "X"}
    return {
        "intake_id": intake_id,
        "loaded_at": datetime.fromisoformat(loaded_at),
        **row,
        **overrides,
    }


def test_as_of_join_uses_latest_version_by_end_of_ship_date_and_keeps_nulls(run):
    versions = [
        make_customer_version(9, "2026-07-02 00:00", "Ash"),
        make_customer_version(3, "2026-07-03 23:59:59", "Elm"),
        *[make_customer_version(4, "2026-07-03 23:59:59", None)] * 2,
        make_customer_version(1, "2026-07-05 00:00", "Oak"),
        make_customer_version(8, "2026-07-01", "Yew", customer_id="c1"),
    ]
    rows = [make_shipment(f"S{ship_day}", ship_day) for ship_day in range(1, 6)]
    columns = "shipment_id intake_id customer_city"
    assert run(
        "customer_as_of_shipment", columns, shipments=rows, customer_intake=versions
    ) == [
        ("S1", None, None),
        ("S2", 9, "Ash"),
        ("S3", 4, None),
        ("S4", 4, None),
        ("S5", 1, "Oak"),
    ]


def test_location_change_starts_new_period_unless_superseded(run):
    cities = [(1, "Ash"), (2, "Elm"), (2, "Ash"), (3, None), (4, None), (5, "Ash")]
    versions = [
        make_customer_version(n, f"2026-07-0{load_day}", city)
        for n, (load_day, city) in enumerate(cities)
    ]
    actual = run(
        "customer_location_history",
        "period_no city valid_to",
        customer_intake=versions * 2,
    )
    assert actual == [
        (1, "Ash", datetime(2026, 7, 3)),
        (2, None, datetime(2026, 7, 5)),
        (3, "Ash", None),
    ]


def test_running_spend_breaks_ties_by_code_point_and_30d_window_includes_whole_day(run):
    rows = [
        make_shipment("a", 1, cost=1),
        make_shipment("B", 1, cost=2),
        make_shipment("C", 30, cost=4),
        make_shipment("D", 31, cost=-8),
    ]
    columns = "shipment_id running_cost shipments_30d cost_30d"
    assert run("customer_running_spend", columns, shipments=rows) == [
        ("B", 2, 2, 3),
        ("C", 7, 3, 7),
        ("D", -1, 2, -4),
        ("a", 3, 2, 3),
    ]


def test_daily_snapshot_applies_received_changes_and_ignores_stale_ones(run):
    changes = [
        *[
            make_change(
                5,
                "U",
                make_shipment("A", delay=1, destination_region="West"),
                "2026-07-03 23:59",
            )
        ]
        * 2,
        make_change(4, "D", make_shipment("A"), "2026-07-04"),
        make_change(6, "D", make_shipment("B"), "2026-07-04"),
        make_change(
            7, "d", make_shipment("C", delay=1, status="Delayed"), "2026-07-09"
        ),
    ]
    columns = "refresh_date destination_region total_shipments delay_rate_pct"
    tables = {
        "shipments": [make_shipment("A"), make_shipment("B")],
        "shipment_changes": changes,
    }
    assert run("daily_mart_snapshots", columns, **tables) == [
        (day(3), "North", 1, 0),
        (day(3), "West", 1, 100),
        (day(4), "West", 1, 100),
        (day(9), "North", 1, None),
        (day(9), "West", 1, 100),
    ]


def test_resequences_only_shipments_whose_position_changed(run):
    rows = [
        make_shipment("A", 1),
        make_shipment("B", 3),
        make_shipment("C", 5),
        make_shipment("D", 7),
        make_shipment("E", 1, customer_id="C2"),
    ]
    changes = [
        make_change(1, "U", make_shipment("B", 3, package_weight_kg=0)),
        make_change(2, "I", make_shipment("N", 2)),
        make_change(3, "U", make_shipment("E", 1, customer_id="C3")),
        make_change(4, "U", make_shipment("A", 1, cost=99)),
    ]
    assert run(
        "resequence_customer_history", "*", shipments=rows, shipment_changes=changes
    ) == [
        ("C", "C1", 3, day(2), 3),
        ("E", "C3", 1, None, 1),
        ("N", "C1", 2, day(1), None),
    ]


def test_identity_clusters_link_transitively_and_ignore_blanks_and_placeholders(run):
    accounts = [
        ("C1", "Ann", "Ash", " A@example.com"),
        ("B2", "Bo ", "Elm", "a@example.com"),
        ("a3", "bo", "ELM", None),
        *[("blank1", "Cy", " ", ""), ("blank2", "Cy", " ", "")],
        *[("upper", "Änne", "Oak", None), ("lower", "änne", "Oak", None)],
        *((f"m{n:02}", f"M{n}", None, "twenty@example.com") for n in range(20)),
        *((f"p{n:02}", f"P{n}", None, "placeholder@example.com") for n in range(21)),
    ]
    rows = [
        dict(zip(("customer_id", "customer_name", "city", "email"), row))
        for row in accounts
    ]
    columns = "cluster_id cluster_accounts cluster_shipments"
    actual = run(
        "customer_identity_clusters", columns, "cluster_accounts > 1", customers=rows
    )
    assert actual == [("B2", 3, 4)] * 3 + [("m00", 20, 0)] * 20


def test_stratum_sample_size_increases_at_101_rows(run):
    strata = {
        carrier: [f"é{carrier}-{n}" for n in range(size)]
        for carrier, size in enumerate((1, 100, 101))
    }
    rows = [
        make_shipment(shipment_id, carrier_id=carrier)
        for carrier, ids in strata.items()
        for shipment_id in ids
    ]
    sorted_ids = {
        carrier: sorted(ids, key=lambda x: hashlib.sha256(x.encode()).digest())
        for carrier, ids in strata.items()
    }
    actual = run(
        "stratified_audit_sample",
        "stratum_rows sample_rows shipment_id",
        shipments=rows,
    )
    assert actual == [
        (1, 1, sorted_ids[0][0]),
        (100, 1, sorted_ids[1][0]),
        *((101, 2, shipment_id) for shipment_id in sorted(sorted_ids[2][:2])),
    ]


def test_volume_balancing_is_proportional_to_capacity_and_excludes_ineligible_shipments(
    run,
):
    capacities = {"W1": 1, "W2": 3, "W3": 0}
    warehouses = [
        {"warehouse_id": warehouse_id, "capacity": capacity}
        for warehouse_id, capacity in capacities.items()
    ]
    rows = [
        make_shipment(str(n), warehouse_id=warehouse_id)
        for n, warehouse_id in enumerate(["W1"] * 7 + ["W2", "W3", "W9"])
    ]
    rows += [
        make_shipment("cancelled", status="Cancelled"),
        make_shipment("next month", 32),
    ]
    columns = "month_start warehouse_id actual_shipments planned_shipments"
    assert run(
        "warehouse_volume_balancing", columns, shipments=rows, warehouses=warehouses
    ) == [
        (day(1), "W1", 7, pytest.approx(2)),
        (day(1), "W2", 1, pytest.approx(6)),
        (day(32), "W1", 1, pytest.approx(1)),
    ]


def test_change_is_late_after_one_day_and_out_of_order_only_if_newer_change_arrived_first(
    run,
):
    def make_update(sequence_no: int, changed_at: str, received_at: str) -> dict:
        return make_change(
            sequence_no,
            "U",
            make_shipment("A"),
            changed_at,
            received_at=datetime.fromisoformat(received_at),
        )

    changes = [
        *[make_update(2, "2026-07-03 10:00", "2026-07-04 10:00")] * 3,
        make_update(3, "2026-07-04 08:00", "2026-07-04 10:00"),
        make_update(1, "2026-07-03 10:00", "2026-07-04 11:00"),
    ]
    assert run("change_feed_health", "*", shipment_changes=changes) == [
        (day(4), 3, 2, 1, 1, 17, 25)
    ]


def extract(*lines: str) -> list[dict]:
    return [
        {"file_name": "a.csv", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


CSV_LINE = "A,C1,W1,Carrier 1,2026-07-01,2026-07-04,,Delivered,2,10.0,North"


def test_reconciliation_counts_duplicate_lines_and_matches_null_delivery_dates(run):
    higher_cost_line = CSV_LINE.replace("10.0", "12.5")
    unknown_id_line = CSV_LINE.replace("A,", "a,")
    lines = extract(
        "shipment_id,",
        CSV_LINE,
        higher_cost_line,
        higher_cost_line,
        unknown_id_line,
        "cut off",
    )
    actual = run(
        "extract_source_reconciliation",
        "*",
        shipments=[make_shipment("A", delay=None)],
        shipment_extract=lines,
    )
    assert actual == [("a.csv", 4, 1, 2, 1, 5, 10)]


def test_extract_audit_assigns_first_matching_outcome(run):
    lines = extract(
        CSV_LINE.replace("A,", "shipment_id,"),
        CSV_LINE.replace("North", '"N, ""upper"""').replace(",2,", ",-99999999.99,"),
        CSV_LINE.replace("North", 'N"').replace("C1", ""),
        CSV_LINE.replace("C1", '""').replace("07-01", "02-30"),
        CSV_LINE.replace("07-01", "02-29").replace(",2,", ",1e3,"),
        CSV_LINE.replace(",2,", ",123456789,").replace("Carrier", "CARRIER"),
        CSV_LINE.replace("Carrier", " Carrier"),
    )
    actual = run("extract_file_audit", "first_line_no outcome", shipment_extract=lines)
    outcomes = "header ok bad_shape missing_value bad_date bad_number unknown_carrier"
    assert actual == list(enumerate(outcomes.split(), 1))


def test_repaired_mart_deduplicates_bookings_across_spelling_variants(run):
    rows = [
        make_shipment("A"),
        make_shipment("B", destination_region="north "),
        make_shipment("C", cost=5, status="DELIVERED"),
    ]
    columns = (
        "destination_region total_shipments delivered_shipments total_shipping_cost"
    )
    assert run("repaired_performance_mart", columns, shipments=rows) == [
        ("North", 2, 2, 15)
    ]


def test_duplicate_booking_detection_ignores_status_and_delivery_date(run):
    rows = [
        make_shipment("b"),
        make_shipment("B", delay=None, status="Cancelled"),
        make_shipment("a", delay=2),
        make_shipment("A", cost="10.01"),
    ]
    actual = run(
        "double_booked_shipments",
        "shipment_id original_shipment_id booking_count",
        shipments=rows,
    )
    assert actual == [("a", "B", 3), ("b", "B", 3)]


def test_spelling_audit_breaks_ties_by_lowest_value_and_does_not_trim_tabs(run):
    spellings = ["north", "NORTH ", "\tnorth", "", " ", " "]
    rows = [
        make_shipment(str(n), destination_region=text)
        for n, text in enumerate(spellings)
    ]
    actual = run(
        "label_spelling_audit",
        "spelling usual_spelling",
        "column_name <> 'status'",
        shipments=rows,
    )
    assert dict(actual) == {
        "": " ",
        " ": " ",
        "\tnorth": "\tnorth",
        "NORTH ": "NORTH ",
        "north": "NORTH ",
    }


def test_reports_all_status_date_conflicts_and_does_not_flag_late_delivery(run):
    rows = [
        make_shipment("A", delay=5),
        make_shipment("B", delay=-4, status="Delayed"),
        make_shipment("C", delay=None, status="Delayed"),
    ]
    rows += [
        make_shipment("D", delay=-3, status="Cancelled"),
        make_shipment("E", delay=None, status="delivered"),
    ]
    assert run("status_date_conflicts", "shipment_id conflict", shipments=rows) == [
        ("B", "arrived_before_sent"),
        ("B", "delayed_but_on_time"),
        ("C", "arrival_missing"),
        ("D", "arrival_unexpected"),
        ("E", "unknown_status"),
    ]


def test_late_streaks_ignore_open_shipments(run):
    rows = [
        make_shipment(f"S{n}", n, delay)
        for n, delay in enumerate([1, None, 2, 3, 0, 1, None, 1], 1)
    ]
    assert run("customer_late_streaks", "*", shipments=rows) == [
        ("C1", "S1", day(1), day(4), 3, 6)
    ]


def test_carrier_switch_uses_outcome_known_as_of_next_ship_date(run):
    rows = [
        make_shipment("A", 1, 1),
        make_shipment("B", 5, 1, carrier_id=2),
        make_shipment("C", 8, 0, carrier_id=2),
        make_shipment("D", 11),
    ]
    assert run(
        "carrier_switch_after_delay", "carrier_id outcome switches", shipments=rows
    ) == [
        (1, "late", 1),
        (2, "not_arrived", 0),
        (2, "on_time", 1),
    ]


def test_backlog_age_bands_include_upper_bound(run):
    rows = [make_shipment(str(age), 37 - age, None) for age in (0, 1, 7, 8, 30, 31)]
    rows += [
        make_shipment("today", 40),
        make_shipment("cancelled", 1, None, status="Cancelled"),
    ]
    actual = run(
        "overdue_backlog_ageing",
        "max_days_overdue age_band overdue_shipments",
        shipments=rows,
    )
    assert actual == [(7, "1-7", 2), (30, "8-30", 2), (31, "31+", 1)]


def test_daily_load_counts_shipment_as_open_until_day_before_delivery(run):
    rows = [
        make_shipment("A", 1),
        make_shipment("B", 3, None),
        make_shipment("C", 3, -3),
        make_shipment("D", 4, None, status="Cancelled"),
    ]
    actual = run("warehouse_daily_load", "*", "warehouse_id = 'W1'", shipments=rows)
    assert [row[1:] for row in actual] == [
        (day(1), 1, 1, 0.2),
        (day(3), 2, 2, 0.4),
        (day(4), 0, 1, 0.2),
    ]


def test_transit_time_percentiles_are_not_interpolated(run):
    rows = [make_shipment(str(days), delay=days - 3) for days in range(-1, 10)]
    actual = run(
        "transit_time_percentiles",
        "arrivals p50_days p90_days p99_days",
        shipments=rows,
    )
    assert actual == [(10, 4, 8, 9)]


def test_rolling_rates_use_calendar_day_windows_weighted_by_shipment_count(run):
    rows = [
        make_shipment("A", -3, 1),
        make_shipment("B", 4),
        make_shipment("C", 4),
        make_shipment("D", 5),
        make_shipment("E", 25),
        make_shipment("F", 26),
    ]
    actual = run(
        "rolling_on_time_rate",
        "arrival_date on_time_rate_7d on_time_rate_28d",
        shipments=rows,
    )
    assert actual == [
        (day(1), 0, 0),
        (day(7), 2 / 3, 2 / 3),
        (day(8), 1, 0.75),
        (day(28), 1, 0.8),
        (day(29), 1, 1),
    ]


def test_spend_rank_breaks_ties_by_customer_id_code_point(run):
    spend = {"a": 1, "B": 1, "C1": 6, "refunded": -1}
    rows = [
        make_shipment(customer_id, cost=cost, customer_id=customer_id)
        for customer_id, cost in spend.items()
    ]
    concentration = run(
        "customer_spend_concentration",
        "cost_rank customer_id cumulative_share",
        shipments=rows,
    )
    assert concentration == [(1, "C1", 0.75), (2, "B", 0.875), (3, "a", 1)]
    top_customers = run(
        "top_customers_per_region",
        "cost_rank customer_id customer_name",
        shipments=rows,
    )
    assert top_customers == [
        (1, "C1", "Customer 1"),
        (2, "B", None),
        (3, "a", None),
        (4, "refunded", None),
    ]


def test_weight_on_boundary_falls_in_higher_band(run):
    weights = ("0", "0.99", "1", "4.99", "5", "50")
    rows = [
        make_shipment(weight, package_weight_kg=Decimal(weight)) for weight in weights
    ]
    actual = run("cost_by_weight_band", "band_from_kg shipment_count", shipments=rows)
    assert actual == [(0, 1), (1, 2), (5, 1), (50, 1)]


def test_status_duration_starts_at_first_change_and_ignores_deletes(run):
    events = [
        ("I", "Open", 1),
        ("D", "Gone", 2),
        ("U", "Open", 3),
        ("U", "Done", 6),
        ("U", "done", 5),
    ]
    changes = [
        make_change(n, op, make_shipment("A", status=status), f"2026-07-03 0{hour}:00")
        for n, (op, status, hour) in enumerate(events)
    ]
    actual = run(
        "status_transition_times",
        "from_status to_status avg_hours",
        shipment_changes=changes * 2,
    )
    assert actual == [("Done", "done", -1), ("Open", "Done", 5)]


def test_cohort_retention_uses_calendar_months(run):
    rows = [
        make_shipment("A", 31),
        make_shipment("B", 32),
        make_shipment("C", 1, customer_id="C2"),
        make_shipment("D", 185, customer_id="C2"),
    ]
    actual = run(
        "customer_cohort_retention",
        "cohort_month months_since retention",
        shipments=rows,
    )
    assert actual == [(day(1), 0, 1), (day(1), 1, 0.5), (day(1), 6, 0.5)]


def test_tied_carriers_share_rank_and_previous_rate_is_null_after_missing_month(run):
    rows = [
        make_shipment(str(n), delay=delay, carrier_id=n)
        for n, delay in enumerate((0, 0, 1, None), 1)
    ]
    rows += [make_shipment("May", -40, 1), make_shipment("June", 0, 1, carrier_id=2)]
    columns = "carrier_id on_time_rank previous_on_time_rate"
    july_filter = "month(month_start) = 7"
    actual = run("monthly_carrier_scorecard", columns, july_filter, shipments=rows)
    assert actual == [(1, 1, None), (2, 1, 0), (3, 3, None), (4, None, None)]


def test_best_carrier_requires_ten_deliveries_and_breaks_ties_by_volume(run):
    delays_by_carrier = {1: [0, 1] * 5, 2: [0, 1] * 6, 3: [0] * 9 + [None]}
    rows = [
        make_shipment(f"{carrier_id} {n}", delay=delay, carrier_id=carrier_id)
        for carrier_id, delays in delays_by_carrier.items()
        for n, delay in enumerate(delays)
    ]
    assert run(
        "best_carrier_per_lane", "carrier_id carriers_compared", shipments=rows
    ) == [(2, 2)]


def test_summary_includes_every_customer_and_breaks_ties_by_lowest_carrier_id(run):
    rows = [
        make_shipment("A", 1, carrier_id=3),
        make_shipment("B", 4, None, carrier_id=2),
        make_shipment("C", customer_id="C2"),
    ]
    columns = (
        "customer_id total_shipping_cost avg_gap_days on_time_rate main_carrier_id"
    )
    actual = run("customer_shipping_summary", columns, shipments=rows)
    assert actual == [
        ("C1", 20, 3, 1, 2),
        ("C2", 10, None, 1, 1),
        ("C3", 0, None, None, None),
    ]


def test_tariff_fit_requires_distinct_weights_and_r_squared_requires_distinct_costs(
    run,
):
    observations = [(1, 1, 7), (1, 3, 11), (2, 2, 5), (2, 2, 6), (3, 1, 4), (3, 2, 4)]
    rows = [
        make_shipment(
            str(n), cost=cost, carrier_id=carrier_id, package_weight_kg=weight
        )
        for n, (carrier_id, weight, cost) in enumerate(observations)
    ]
    actual = run(
        "carrier_tariff_fit", "carrier_id base_fee fee_per_kg r_squared", shipments=rows
    )
    assert actual == [
        pytest.approx(row)
        for row in ((1, 5, 2, 1), (2, None, None, None), (3, 4, 0, None))
    ]


INTAKE = make_intake_rows(
    [
        make_shipment("A"),
        make_shipment("A", package_weight_kg=None, status="delivered"),
        make_shipment("B", delay=None, cost=0, carrier_id=None),
        make_shipment("", customer_id="c1", destination_region=None),
        make_shipment(None, warehouse_id="W" * 21, package_weight_kg=10**8),
    ]
)


def test_diff_lists_changed_columns_in_order_and_is_null_safe(run):
    tables = {
        "shipment_intake": INTAKE,
        "shipments": [make_shipment("A"), make_shipment("B", delay=None, cost=0)],
    }
    assert run(
        "intake_source_diff", "shipment_id outcome changed_columns", **tables
    ) == [
        ("", "new", None),
        ("A", "changed", "status,package_weight_kg"),
        ("B", "changed", "carrier_id"),
    ]


def test_audits_count_duplicates_and_treat_null_as_missing(run):
    tables = {"shipment_intake": INTAKE * 2}
    intake_filter = "table_name = 'shipment_intake'"
    assert run(
        "audit_unique_keys",
        "null_rows repeated_values surplus_rows",
        intake_filter,
        **tables,
    ) == [(2, 3, 5)]
    fk_violations = run("audit_foreign_keys", "intake_id column_name copies", **tables)
    assert fk_violations == [(4, "customer_id", 2), (5, "warehouse_id", 2)]
    constraint_violations = run(
        "audit_column_constraints",
        "column_name rule_name",
        "failing_rows = 2",
        **tables,
    )
    assert constraint_violations == [
        ("carrier_id", "not_null"),
        ("destination_region", "not_null"),
        ("package_weight_kg", "not_null"),
        ("package_weight_kg", "precision"),
        ("warehouse_id", "max_length"),
    ]
