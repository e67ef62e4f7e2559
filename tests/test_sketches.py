"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from waybill.reports import sketches
from waybill.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def crowded(spark, realistic, tmp_path_factory) -> str:
    """Write more customers than any sketch holds exactly, some near the heavy-hitter threshold."""
    hash_bucket = F.pmod(F.xxhash64("shipment_id", "copy"), F.lit(120_000))
    customer_id = F.when(hash_bucket < 40_000, 0).when(
        hash_bucket < 60_000, F.floor(F.sqrt(hash_bucket - 40_000))
    )
    df = (
        read_table(spark, realistic, "shipments")
        .withColumn("copy", F.explode(F.lit(list(range(15)))))
        .withColumn("customer_id", customer_id.otherwise(hash_bucket))
    )
    source = str(tmp_path_factory.mktemp("crowded"))
    write_table(df.repartition(8), source, "shipments")
    return source


@pytest.fixture(params=["awkward", "crowded"])
def case(request) -> tuple[str, pd.DataFrame]:
    source = request.getfixturevalue(request.param)
    pdf = pd.read_parquet(f"{source}/shipments.parquet")
    return source, pdf.assign(
        month_start=pdf.shipment_date.map(lambda day: day.replace(day=1))
    )


def test_active_customers(spark, case):
    source, pdf = case
    customers_by_group = {}
    for month, region, customer in zip(
        pdf.month_start, pdf.destination_region, pdf.customer_id
    ):
        for group_key in ((month, region), (month, None), (None, region), (None, None)):
            customers_by_group.setdefault(group_key, []).append(customer)
    actual = sketches.approx_active_customers(spark, source).collect()
    assert len(actual) == len(customers_by_group)
    for month, region, shipment_count, estimate in actual:
        distinct_count = len(set(customers_by_group[month, region]))
        assert shipment_count == len(customers_by_group[month, region])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


@pytest.mark.parametrize("tasks_per_merge", [1, 1000])
def test_cost_quantiles(spark, case, monkeypatch, tasks_per_merge):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", tasks_per_merge)
    source, pdf = case
    valid_pdf = pdf[(pdf.package_weight_kg > 0) & (pdf.shipping_cost >= 0)]
    groups = dict(list(valid_pdf.groupby(["carrier_id", "month_start"]).shipping_cost))
    actual = sketches.approx_cost_quantiles(spark, source).collect()
    assert {row[:3] for row in actual} == {
        (*key, p) for key in groups for p in (50, 90, 99)
    }
    for carrier, month, percentile, count, estimate in actual:
        costs = groups[carrier, month]
        assert count == len(costs) and (costs == estimate).any()
        assert (costs < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (costs <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1


def test_heavy_hitter_customers(spark, case):
    source, pdf = case
    exact_counts = pdf.customer_id.value_counts()
    total = len(pdf)
    actual = sketches.approx_heavy_customers(spark, source).collect()
    reported_ids = {row.customer_id for row in actual}
    assert set(exact_counts.index[exact_counts >= 0.002 * total]) <= reported_ids
    assert reported_ids <= set(
        exact_counts.index[exact_counts >= 0.001 * total]
    ) and len(reported_ids) == len(actual)
    for customer, estimate, reported_total in actual:
        assert (
            reported_total == total
            and abs(estimate - exact_counts[customer]) <= 0.001 * total
        )


def test_carrier_overlap(spark, case):
    source, pdf = case
    customers = pdf.groupby("carrier_id").customer_id.agg(set).to_dict()
    actual = sorted(sketches.approx_carrier_overlap(spark, source).collect())
    assert [row[:2] for row in actual] == list(combinations(sorted(customers), 2))
    for a, b, approx_union, approx_intersection in actual:
        exact_union = len(customers[a] | customers[b])
        errors = (
            approx_union - exact_union,
            approx_intersection - len(customers[a] & customers[b]),
        )
        assert 0 <= approx_intersection <= approx_union and max(
            map(abs, errors)
        ) <= max(3, 0.05 * exact_union)
