"""Tests for report results on small, hand-checked inputs and for query plan efficiency."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.samples import make_change, make_df, shipment
from waybill.functions import delivery
from waybill.reports import billing, carriers, customer_sequences, punctuality
from waybill.sources.tables import read_table


def july_date(day: int) -> date:
    return date(2026, 7, day)


def test_consolidation_batch_starts_on_first_day_outside_previous_window(spark):
    rows = [shipment(str(day), shipment_date=july_date(day)) for day in (1, 3, 4, 6, 9)]
    batches = customer_sequences.find_consolidations(make_df(spark, "shipments", rows))
    assert collect_sorted_rows(batches, "batch_start", "batch_end") == [
        (july_date(1), july_date(3)),
        (july_date(4), july_date(6)),
    ]


def test_overbilling_requires_cost_above_twice_the_lower_median(spark):
    costs = ("1", "2", "10", "11", "20", "20.01")
    rows = [shipment(cost, shipping_cost=Decimal(cost)) for cost in costs]
    overbilled_df = billing.find_overbilled(make_df(spark, "shipments", rows))
    assert collect_sorted_rows(
        overbilled_df, "shipment_id", "peer_count", "median_cost"
    ) == [("20.01", 6, 10)]


def test_arrival_curve_treats_open_shipments_as_right_censored(spark):
    trips = [(1, july_date(2)), (1, july_date(5)), (1, None), (7, None)]
    rows = [
        shipment(
            str(n),
            shipment_date=july_date(ship_day),
            actual_delivery_date=delivery_date,
            status="In Transit",
        )
        for n, (ship_day, delivery_date) in enumerate(trips)
    ]
    rows += [
        shipment(s, actual_delivery_date=None, status=s)
        for s in ("Delivered", "Delayed")
    ]
    curve_df = punctuality.estimate_arrival_curves(make_df(spark, "shipments", rows))
    days, at_risk, shares = zip(
        *collect_sorted_rows(curve_df, "transit_days", "at_risk", "arrived_share")
    )
    assert (days, at_risk) == ((0, 1, 4, 6), (4, 3, 2, 1))
    assert shares == pytest.approx((0, 1 / 3, 2 / 3, 2 / 3))


def test_rate_and_mix_effects_sum_to_monthly_change(spark, realistic):
    shipments = read_table(spark, realistic, "shipments")
    rates = collect_sorted_rows(
        shipments.groupBy(delivery.month_start()).agg(F.avg(delivery.on_time_flag()))
    )
    non_null_rates = [(month, rate) for month, rate in rates if rate is not None]
    changes = {
        month: rate - prev_rate
        for (_, prev_rate), (month, rate) in zip(non_null_rates, non_null_rates[1:])
    }
    effects = punctuality.decompose_on_time_rate_change(shipments).groupBy(
        "month_start"
    )
    totals = effects.agg(F.sum(F.col("rate_effect") + F.col("mix_effect")))
    assert dict(collect_sorted_rows(totals)) == pytest.approx(changes)


def test_postponed_shipment_is_on_time_only_against_revised_date(spark):
    postponed = shipment(
        "S1", expected_delivery_date=july_date(9), actual_delivery_date=july_date(8)
    )
    shipments_df = make_df(spark, "shipments", [shipment("S1"), shipment("unchanged")])
    changes_df = make_df(spark, "shipment_changes", [make_change(1, "U", postponed)])
    assert collect_sorted_rows(
        punctuality.compare_promised_dates(shipments_df, changes_df)
    ) == [(1, 1, 1, 1, 5.0, 1, 0.0, 1.0)]


def test_postponements_are_counted_even_if_reverted(spark):
    days = enumerate((6, 9, 9, 4))
    changes = [
        make_change(n, "U", shipment("S1", expected_delivery_date=july_date(day)))
        for n, day in days
    ]
    shipments_df = make_df(spark, "shipments", [shipment("S1")])
    actual = punctuality.compare_promised_dates(
        shipments_df, make_df(spark, "shipment_changes", changes * 2)
    )
    columns = ("postponed_shipments", "postponements", "avg_days_postponed")
    assert collect_sorted_rows(actual, *columns) == [(1, 2, 2.5)]
