"""Tests for the structure, distributions and reproducibility of the synthetic tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from waybill.plans import synthetic
from waybill.sources.tables import read_star

REGIONS = ["North", "South", "East", "West", "Central"]


def assert_shares(values: pd.Series, expected_shares: dict) -> None:
    counts = values.value_counts()
    assert set(counts.index) <= set(expected_shares)
    for value, share in expected_shares.items():
        expected = share * len(values)
        assert abs(counts.get(value, 0) - expected) <= 5 + 5 * math.sqrt(
            expected
        ), value


def assert_uniform(values: pd.Series, choices) -> None:
    assert_shares(values, dict.fromkeys(choices, 1 / len(choices)))


def days_between(start: pd.Series, end: pd.Series) -> pd.Series:
    return (end - start).map(lambda delta: delta.days)


def test_customers_have_sequential_ids_and_independent_city_and_region(
    spark, realistic, target
):
    loaded_at = datetime(2026, 3, 8, 2, 30)
    result = synthetic.generate_test_dimensions(
        spark, realistic, target, loaded_at=loaded_at
    )
    assert collect_sorted_rows(
        result, "customer_id", "customer_name", "email", "created_at"
    ) == [
        (f"CUST{n:06d}", f"Customer {n}", f"customer{n}@example.com", loaded_at)
        for n in range(1, read_star(spark, realistic).customers.count() + 1)
    ]
    customers_pdf = synthetic.generate_customers(spark, 100_000).toArrow().to_pandas()
    locations = [f"City_{n}{region}" for n in range(1, 101) for region in REGIONS]
    assert_uniform(customers_pdf.city + customers_pdf.region, locations)


def test_long_customer_ids_are_not_truncated(spark):
    customers = synthetic.generate_customers(spark, 1_000_001)
    last_customer = customers.where("customer_name = 'Customer 1000001'")
    assert collect_sorted_rows(last_customer, "customer_id") == [("CUST1000001",)]


def test_shipments_match_expected_distributions(spark, awkward):
    star = read_star(spark, awkward)
    pdf = (
        synthetic.generate_test_shipments(spark, awkward, size=40_000)
        .toArrow()
        .to_pandas()
    )
    assert sorted(pdf.shipment_id) == [f"SHP{n:08d}" for n in range(1, 40_001)]
    for dimension in star[1:]:
        key = dimension.columns[0]
        assert_uniform(
            pdf[key], [value for (value,) in collect_sorted_rows(dimension, key)]
        )
    assert_uniform(pdf.destination_region, REGIONS)
    assert_uniform(
        pdf.shipment_date, [date(2026, 1, 1) + timedelta(n) for n in range(181)]
    )
    assert_uniform(
        days_between(pdf.shipment_date, pdf.expected_delivery_date), range(2, 8)
    )
    status_shares = {
        "Delivered": 0.7,
        "In Transit": 0.15,
        "Delayed": 0.1,
        "Cancelled": 0.05,
    }
    assert_shares(pdf.status, status_shares)

    delay_ranges = {"Delivered": range(-1, 2), "Delayed": range(1, 6)}
    assert (pdf.actual_delivery_date.notna() == pdf.status.isin(delay_ranges)).all()
    for status, days in delay_ranges.items():
        subset = pdf[pdf.status == status]
        assert_uniform(
            days_between(subset.expected_delivery_date, subset.actual_delivery_date),
            days,
        )

    weight = pdf.package_weight_kg
    cost = pdf.shipping_cost
    assert (
        weight.between(0.5, 50).all()
        and cost.between(50 + 8 * weight, 150 + 20 * weight).all()
    )
    assert (weight.mean(), cost.mean()) == pytest.approx((25.25, 453.5), rel=0.01)


def test_shipments_are_deterministic_for_a_given_seed(spark, awkward):
    dimensions = read_star(spark, awkward)[1:]
    shuffled = [df.orderBy(F.rand(1)).repartition(5) for df in dimensions]
    baseline = collect_sorted_rows(synthetic.generate_shipments(*dimensions, 300))
    assert (
        collect_sorted_rows(synthetic.generate_shipments(*shuffled, 500))[:300]
        == baseline
    )
    assert (
        collect_sorted_rows(synthetic.generate_shipments(*dimensions, 300, seed=7))
        != baseline
    )


def test_shipment_generation_rejects_empty_dimension(spark, source_with):
    with pytest.raises(ValueError, match="carrier_id"):
        synthetic.generate_test_shipments(spark, source_with(carriers=[]))
