"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import scoring
from tests.comparing import collect_sorted_rows
from tests.samples import shipment
from waybill.learning import (
    anomalies,
    attribution,
    customers,
    deliveries,
    disruptions,
    volumes,
)
from waybill.sources.tables import read_star

CUTOFF = date(2026, 6, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_shipments_pandas(source: str) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/shipments.parquet")


def perturb_after_cutoff(shipments):
    """Overwrite all statuses and any delivery dates unknown at the cutoff, then reorder rows."""
    delivery_date = F.col("actual_delivery_date")
    is_known = (delivery_date < CUTOFF) & (F.col("shipment_date") < CUTOFF)
    masked_date = F.when(is_known, delivery_date).otherwise(F.lit(date(2027, 1, 1)))
    perturbed_df = shipments.withColumns(
        {"status": F.lit("x"), "actual_delivery_date": masked_date}
    )
    return perturbed_df.repartition(3)


def test_late_delivery_risk_is_accurate_without_leakage(spark, realistic):
    scores = deliveries.late_delivery_risk(spark, realistic)
    auc, bias = scoring.evaluate_lateness_scores(
        to_pandas(scores), read_shipments_pandas(realistic)
    )
    assert auc >= 0.75 and abs(bias) <= 0.05
    star = read_star(spark, realistic)
    perturbed_scores = deliveries.score_lateness(
        star._replace(shipments=perturb_after_cutoff(star.shipments))
    )
    assert collect_sorted_rows(perturbed_scores) == collect_sorted_rows(scores)


def test_transit_predictions_beat_promised_date_baseline_without_leakage(
    spark, realistic
):
    predictions = deliveries.transit_days_prediction(spark, realistic)
    assert (
        scoring.transit_error_ratio(
            to_pandas(predictions), read_shipments_pandas(realistic)
        )
        <= 0.9
    )
    star = read_star(spark, realistic)
    perturbed_predictions = deliveries.predict_transit(
        star._replace(shipments=perturb_after_cutoff(star.shipments))
    )
    assert collect_sorted_rows(perturbed_predictions) == collect_sorted_rows(
        predictions
    )


@pytest.mark.parametrize(
    "cutoff", [date(2020, 1, 1), date(2025, 12, 22), date(2026, 1, 15)]
)
def test_scores_every_new_shipment_with_little_or_no_training_data(
    spark, awkward, cutoff
):
    shipments = read_shipments_pandas(awkward)
    new_ids = sorted(shipments.shipment_id[shipments.shipment_date >= cutoff])
    risks = collect_sorted_rows(deliveries.late_delivery_risk(spark, awkward, cutoff))
    predictions = collect_sorted_rows(
        deliveries.transit_days_prediction(spark, awkward, cutoff)
    )
    assert [row[0] for row in risks] == [row[0] for row in predictions] == new_ids
    assert all(0 <= risk <= 1 for _, risk in risks)
    assert all(0 <= predicted < math.inf for _, _, predicted in predictions)


def test_transit_model_learns_per_region_and_slow_lane_delays(spark, source_with):
    def make_shipments(name: str, delay: int, count: int, **overrides) -> list[dict]:
        dates = {
            "shipment_date": date(2026, 1, 5),
            "expected_delivery_date": date(2026, 1, 8),
        }
        delivery_date = date(2026, 1, 8) + timedelta(delay)
        history = (
            shipment(f"{name} {n}", actual_delivery_date=delivery_date, **dates)
            for n in range(count)
        )
        return [row | overrides for row in (*history, shipment(name))]

    delays = {f"R{number}": 6 * (number % 2) for number in range(1200)}
    rows = [
        r
        for n, days in delays.items()
        for r in make_shipments(n, days, 20, destination_region=n)
    ]
    rows += make_shipments("slow lane", 12, 40, warehouse_id="W2") + make_shipments(
        "usual lane", 0, 40
    )
    rows += make_shipments(
        "other lane", 0, 40, warehouse_id="W2", destination_region="R0"
    )
    rows += make_shipments("lost parcel", 130, 1, customer_id="C2")
    predictions = deliveries.transit_days_prediction(spark, source_with(shipments=rows))
    actual = {
        name: days - promised
        for name, promised, days in collect_sorted_rows(predictions)
    }
    expected = delays | {
        "slow lane": 12,
        "usual lane": 0,
        "other lane": 0,
        "lost parcel": 0,
    }
    assert actual == pytest.approx(expected, abs=0.8)


def test_churn_risk_is_accurate_without_leakage(spark, realistic):
    scores = customers.customer_lapse_risk(spark, realistic)
    auc, bias = scoring.evaluate_churn_scores(
        to_pandas(scores), read_shipments_pandas(realistic), CUTOFF
    )
    assert auc >= 0.78 and abs(bias) <= 0.05
    history_df = read_star(spark, realistic).shipments.where(
        F.col("shipment_date") < CUTOFF
    )
    assert collect_sorted_rows(
        customers.score_churn(perturb_after_cutoff(history_df))
    ) == collect_sorted_rows(scores)


def test_churn_risk_with_insufficient_history(spark, source_with):
    days = (date(2026, 5, 20), date(2026, 5, 29), CUTOFF)
    source = source_with(
        shipments=[shipment(str(day), shipment_date=day) for day in days]
    )
    assert collect_sorted_rows(customers.customer_lapse_risk(spark, source)) == [
        ("C1", 2, 3, 0.5)
    ]


def test_segments_are_compact_and_deterministic(spark, realistic):
    shipments = read_star(spark, realistic).shipments
    segments = customers.customer_segments(spark, realistic)
    scatter, nearest_centroid_share = scoring.evaluate_segments(to_pandas(segments))
    assert scatter <= 0.4 and nearest_centroid_share >= 0.98
    assert set(collect_sorted_rows(segments, "segment")) == {(n,) for n in range(5)}
    assert collect_sorted_rows(
        customers.segment_customers(shipments.repartition(5))
    ) == collect_sorted_rows(segments)


def test_segmentation_with_fewer_distinct_profiles_than_segments(spark, source_with):
    rows = [shipment(str(n), customer_id=name) for n, name in enumerate("ABCC")]
    rows.append(shipment("invalid", customer_id="D", package_weight_kg=0))
    assert collect_sorted_rows(
        customers.customer_segments(spark, source_with(shipments=rows))
    ) == [
        ("A", 1, 2.0, 10.0, 0, 0),
        ("B", 1, 2.0, 10.0, 0, 0),
        ("C", 2, 2.0, 10.0, 0, 1),
    ]


def test_forecast_beats_recent_mean_baseline_without_leakage(spark, realistic):
    forecast = volumes.warehouse_volume_forecast(spark, realistic)
    first_day = volumes.FIRST_DAY
    error_ratio = scoring.forecast_error_ratio(
        to_pandas(forecast), read_shipments_pandas(realistic), first_day
    )
    assert error_ratio <= 0.8
    star = read_star(spark, realistic)
    history_df = star.shipments.where(F.col("shipment_date") < first_day).repartition(3)
    assert collect_sorted_rows(
        volumes.forecast_volumes(history_df, star.warehouses)
    ) == collect_sorted_rows(forecast)


def test_forecast_keeps_weekly_seasonality_and_is_zero_for_idle_warehouse(
    spark, source_with
):
    mondays = [volumes.FIRST_DAY - timedelta(weeks=n) for n in range(1, 6)]
    rows = [
        shipment(f"{day} {n}", shipment_date=day) for day in mondays for n in range(3)
    ]
    forecast = collect_sorted_rows(
        volumes.warehouse_volume_forecast(spark, source_with(shipments=rows))
    )
    assert [row[2] for row in forecast] == [3, 0, 0, 0, 0, 0, 0] * 2 + [0] * 14


def test_delay_effects_match_reference_backfitting(spark, awkward, without_broadcasts):
    rows = (
        read_shipments_pandas(awkward)
        .dropna(subset="actual_delivery_date")
        .to_dict("records")
    )
    keys = ("carrier_id", "warehouse_id", "destination_region", "customer_id")
    factors = dict(zip(("carrier", "warehouse", "destination", "customer"), keys))
    delays = [
        (row["actual_delivery_date"] - row["expected_delivery_date"]).days
        for row in rows
    ]
    levels = [
        [(factor, str(row[key])) for factor, key in factors.items()] for row in rows
    ]
    mean, effects, counts = sum(delays) / len(delays), {}, {}
    for factor_index in list(range(4)) * 5:
        residuals = {}
        for delay, row_levels in zip(delays, levels):
            other_effects = sum(
                effects.get(level, 0)
                for level in row_levels
                if level != row_levels[factor_index]
            )
            residuals.setdefault(row_levels[factor_index], []).append(
                delay - mean - other_effects
            )
        effects |= {
            level: sum(values) / (len(values) + 10)
            for level, values in residuals.items()
        }
        counts |= {level: len(values) for level, values in residuals.items()}

    actual = collect_sorted_rows(attribution.delay_driver_effects(spark, awkward))
    assert {row[:2]: row[2] for row in actual} == counts
    assert {row[:2]: row[3] for row in actual} == pytest.approx(effects, abs=1e-10)


def make_daily_shipments(num_days: int, delay_fn=lambda carrier, day: 0) -> list[dict]:
    """Generate one shipment per day for each of 20 customers with distinct shipping profiles."""
    rng, rows = random.Random(0), []
    for day in (date(2026, 1, 1) + timedelta(n) for n in range(num_days)):
        for customer in range(20):
            carrier = 1 + customer % 2
            weight = (1 + 3 * customer) * rng.uniform(0.8, 1.2)
            transit_days = 3 + rng.choice((-1, 0, 0, 1)) + delay_fn(carrier, day)
            rows.append(
                shipment(
                    f"{day} {customer}",
                    customer_id=f"C{customer}",
                    warehouse_id=f"W{customer % 5}",
                    carrier_id=carrier,
                    shipment_date=day,
                    expected_delivery_date=day + timedelta(3),
                    actual_delivery_date=day + timedelta(transit_days),
                    package_weight_kg=round(Decimal(weight), 2),
                    shipping_cost=round(
                        Decimal((20 + 5 * weight) * rng.uniform(0.9, 1.1)), 2
                    ),
                )
            )
    return rows


def test_injected_anomalies_rank_highest_with_correct_reasons(spark, source_with):
    rows = make_daily_shipments(60)
    light_row, heavy_row = rows[0], rows[10]
    injected = {
        "weight": {
            name: heavy_row[name] for name in ("package_weight_kg", "shipping_cost")
        },
        "cost": {"shipping_cost": 3 * light_row["shipping_cost"]},
        "lane": {"destination_region": "Far away"},
        "transit": {"actual_delivery_date": date(2026, 2, 15)},
    }
    rows += [
        light_row | overrides | {"shipment_id": reason}
        for reason, overrides in injected.items()
    ]
    scores = anomalies.shipment_anomaly_scores(spark, source_with(shipments=rows))
    top_ranked = collect_sorted_rows(
        scores.where("anomaly_rank <= 4"), "shipment_id", "main_reason"
    )
    assert top_ranked == [(reason, reason) for reason in sorted(injected)]


def test_every_shipment_has_finite_anomaly_score_and_unique_rank(
    spark, awkward, without_broadcasts
):
    scores = anomalies.shipment_anomaly_scores(spark, awkward)
    ranks, values = zip(*collect_sorted_rows(scores, "anomaly_rank", "anomaly_score"))
    assert list(ranks) == list(range(1, len(read_shipments_pandas(awkward)) + 1))
    assert (
        list(values) == sorted(values, reverse=True)
        and 0 <= values[-1] < values[0] < math.inf
    )


def test_detects_exact_disruption_dates_and_ignores_single_outlier(spark, source_with):
    periods = {
        (1, date(2026, 2, 2), date(2026, 2, 11)): 2,
        (1, date(2026, 4, 1), date(2026, 4, 3)): 3,
        (2, date(2026, 3, 2), date(2026, 3, 15)): -1,
    }

    def get_delay(carrier: int, day: date) -> int:
        active_periods = (
            key for key in periods if key[0] == carrier and key[1] <= day <= key[2]
        )
        return sum(periods[key] for key in active_periods)

    rows = make_daily_shipments(150, get_delay)
    rows[301]["actual_delivery_date"] += timedelta(90)
    source = source_with(shipments=rows)
    actual = disruptions.delivery_disruption_periods(spark, source)
    period_columns = ("entity_id", "period_start", "period_end")
    actual = collect_sorted_rows(
        actual, *period_columns, "shift_days", "affected_shipments", "others_shift_days"
    )
    assert {(int(row[0]), *row[1:3]): row[3] for row in actual} == pytest.approx(
        periods, abs=0.4
    )
    assert [row[4] for row in actual] == [100, 30, 140]
    assert [row[5] for row in actual] == pytest.approx([0, 0, 0], abs=0.3)

    disrupted_df = disruptions.disrupted_shipments(spark, source)
    delayed_rows = [
        row for row in rows if get_delay(row["carrier_id"], row["shipment_date"]) > 0
    ]
    assert collect_sorted_rows(disrupted_df, "shipment_id") == sorted(
        (row["shipment_id"],) for row in delayed_rows
    )


@pytest.mark.parametrize(
    "troubled",
    [["carrier"], ["warehouse"], ["carrier", "warehouse"], ["network"]],
    ids="+".join,
)
def test_long_slowdown_is_fully_reported_and_attributed_only_to_its_cause(
    spark, source_with, troubled
):
    entity_ids = {"carrier": "1", "warehouse": "W2", "network": "all"}
    start, end = date(2026, 2, 2), date(2026, 2, 11)
    rows = make_daily_shipments(120)
    delayed_ids = set()
    for row, entity_type in itertools.product(rows, troubled):
        if (
            str(row.get(f"{entity_type}_id", "all")) == entity_ids[entity_type]
            and start <= row["shipment_date"] <= end
        ):
            row["actual_delivery_date"] += timedelta(
                0 if row["shipment_id"] in delayed_ids else 12
            )
            delayed_ids.add(row["shipment_id"])
    source = source_with(shipments=rows)
    periods_df = disruptions.delivery_disruption_periods(spark, source)
    columns = ("entity_type", "entity_id", "period_start", "period_end", "shift_days")
    assert collect_sorted_rows(periods_df, *columns) == [
        (entity_type, entity_ids[entity_type], start, end, pytest.approx(12, abs=0.5))
        for entity_type in troubled
    ]
    disrupted_rows = collect_sorted_rows(
        disruptions.disrupted_shipments(spark, source), "shipment_id"
    )
    assert [shipment_id for (shipment_id,) in disrupted_rows] == sorted(delayed_ids)


def test_detects_carrier_that_stops_delivering(spark, source_with):
    rows = make_daily_shipments(120)
    start = date(2026, 4, 1)
    for row in rows:
        if row["carrier_id"] == 2 and row["shipment_date"] >= start:
            row.update(actual_delivery_date=None, status="In Transit")
    periods_df = disruptions.delivery_disruption_periods(
        spark, source_with(shipments=rows)
    )
    assert collect_sorted_rows(
        periods_df, "entity_id", "period_start", "overdue_shipments", "avg_delay_days"
    ) == [("2", start, 260, 13.5)]


def test_march_peak_is_attributed_to_network(spark, realistic):
    (peak,) = disruptions.delivery_disruption_periods(spark, realistic).collect()
    assert (peak.entity_type, peak.direction) == ("network", "slower")
    assert peak.period_start.month == peak.period_end.month == 3


def test_archived_disruptions_are_attributed_to_carriers_and_warehouses(
    spark, realistic
):
    periods = disruptions.archived_disruption_periods(spark, realistic).collect()
    assert {period.entity_type for period in periods} == {"carrier", "warehouse"}
    for period in periods:
        assert (
            5 <= (period.period_end - period.period_start).days <= 22
            and period.shift_days > 2
        )


def test_incomplete_recent_days_do_not_cause_false_disruptions(spark, source_with):
    rows = make_daily_shipments(120)
    for row in rows:
        if row["actual_delivery_date"] > rows[-1]["shipment_date"]:
            row["actual_delivery_date"] = None
    assert disruptions.delivery_disruption_periods(
        spark, source_with(shipments=rows)
    ).isEmpty()
