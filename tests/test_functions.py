"""Edge-case tests for the column expressions."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.samples import make_df, shipment
from waybill.functions import clock, delivery
from waybill.functions.numbers import rounded_ratio
from waybill.functions.text import normalize_text

RATIOS = st.tuples(st.integers(-(10**20), 10**20), st.integers(0, 10**12))


def round_half_away_from_zero(cents: int, count: int) -> Decimal | None:
    if count == 0:
        return None
    magnitude = math.floor(Fraction(abs(cents), count) + Fraction(1, 2))
    return Decimal(magnitude if cents >= 0 else -magnitude) / 100


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(RATIOS, min_size=50, max_size=100))
@example([(10_000, 20_001), (20_100, 200), (-20_100, 200), (1, 2), (-1, 2), (5, 0)])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    amounts = pa.array(
        [Decimal(cents) / 100 for cents, _ in pairs], pa.decimal128(22, 2)
    )
    df = spark.createDataFrame(
        pa.table({"amount": amounts, "n": [n for _, n in pairs]})
    )
    actual = [value for (value,) in df.select(rounded_ratio("amount", "n")).collect()]
    assert actual == [round_half_away_from_zero(*pair) for pair in pairs]


def test_cost_per_kg_is_null_for_non_positive_weight(spark):
    rows = [shipment("a", package_weight_kg=Decimal(weight)) for weight in (0, -2, 3)]
    actual = collect_sorted_rows(
        make_df(spark, "shipments", rows).select(delivery.cost_per_kg())
    )
    assert actual == [(None,), (None,), (Decimal("3.3333333333333"),)]


def test_normalize_text_trims_only_spaces_and_lowercases_only_ascii(spark):
    actual = (
        spark.range(1).select(normalize_text(F.lit("  \tÄB İ c\u00a0 "))).first()[0]
    )
    assert actual == "\tÄb İ c\u00a0"


def test_timestamp_functions_ignore_dst_gap_in_session_time_zone(spark):
    timestamps = {"start": "2026-03-08 01:30:00", "end": "2026-03-08 02:30:00.5"}
    df = spark.range(1).withColumns(
        {k: F.lit(v).cast("timestamp_ntz") for k, v in timestamps.items()}
    )
    result_df = df.select(
        clock.truncate_to_hour("end"), clock.seconds_between("start", "end")
    )
    assert collect_sorted_rows(result_df) == [
        (datetime(2026, 3, 8, 2), Decimal("3600.5"))
    ]
