"""Tests for writing and validating CSV extracts. The malformed lines are synthetic test data."""

from __future__ import annotations

import csv
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import samples
from tests.comparing import collect_sorted_rows
from waybill.plans.extracts import CSV_FOLDER, export_csv_extract, load_lines
from waybill.sources import csv_extract

VALID_LINE = "S1,C1,W1,Carrier 2,2026-01-30,2026-02-02,,Delivered,2.5,-100,North"
EXPECTED_OUTCOMES = {
    VALID_LINE: "ok",
    VALID_LINE.replace("S1", '"S,""1"""').replace(",,", ',"",'): "ok",
    VALID_LINE.replace("North", '"' + 'x""' * 50_000 + '"'): "ok",
    "shipment_id,anything": "header",
    "": "bad_shape",
    VALID_LINE + ",": "bad_shape",
    VALID_LINE.replace("C1", 'C"1'): "bad_shape",
    VALID_LINE.replace("C1", '"C1" '): "bad_shape",
    VALID_LINE.replace("C1", '""'): "missing_value",
    VALID_LINE.replace("02-02", "02-30"): "bad_date",
    VALID_LINE.replace("02-02", "2-2").replace("2.5", "x"): "bad_date",
    VALID_LINE.replace("2.5", "2.555"): "bad_number",
    VALID_LINE.replace("2.5", "25e-1"): "bad_number",
    VALID_LINE.replace("2.5", "2.5 "): "bad_number",
    VALID_LINE.replace("Carrier", "CARRIER"): "unknown_carrier",
}


def make_extract_and_carriers(spark):
    lines = [
        {"file_name": "f", "line_no": n, "line": line}
        for n, line in enumerate(EXPECTED_OUTCOMES, 1)
    ]
    carriers_df = samples.make_df(
        spark, "carriers", samples.make_golden_tables()["carriers"]
    )
    return samples.make_df(spark, "shipment_extract", lines), carriers_df


def test_validate_lines_assigns_first_matching_outcome(spark):
    validated_df = csv_extract.validate_lines(*make_extract_and_carriers(spark))
    assert (
        dict(collect_sorted_rows(validated_df, "line", "outcome")) == EXPECTED_OUTCOMES
    )


def test_non_header_lines_are_loaded_or_quarantined(spark, target):
    loaded_df, quarantined_df = load_lines(*make_extract_and_carriers(spark), target)
    assert collect_sorted_rows(
        loaded_df, "line_no", "shipment_id", "carrier_id", "actual_delivery_date"
    ) == [
        (1, "S1", 2, None),
        (2, 'S,"1"', 2, None),
        (3, "S1", 2, None),
    ]
    expected_rejects = {
        line: outcome
        for line, outcome in EXPECTED_OUTCOMES.items()
        if outcome not in ("ok", "header")
    }
    assert (
        dict(collect_sorted_rows(quarantined_df, "line", "reason")) == expected_rejects
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {n}" * (n % 3) for n in range(4000)],
        "b.csv": ["one", "", "three"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    assert collect_sorted_rows(csv_extract.read_lines(session, str(tmp_path))) == [
        (name, line_no, line)
        for name in lines_by_file
        for line_no, line in enumerate(lines_by_file[name], 1)
    ]


def test_export_overwrites_previous_extract_and_writes_standard_csv(
    spark, golden, source_with, target
):
    export_csv_extract(spark, golden, target)
    row = samples.shipment(
        "S9", actual_delivery_date=None, status="", destination_region='a,"b"'
    )
    export_csv_extract(spark, source_with(shipments=[row]), target)
    file_contents = [
        path.read_text().splitlines() for path in Path(target, CSV_FOLDER).glob("*.csv")
    ]
    assert all(
        next(csv.reader(lines)) == csv_extract.EXTRACT_SCHEMA.names
        for lines in file_contents
    )
    records = [line for lines in file_contents for line in lines[1:]]
    assert records == [
        'S9,C1,W1,Carrier 1,2026-07-01,2026-07-04,,,2.00,10.00,"a,""b"""'
    ]


TEXTS = st.text(
    st.sampled_from(' ,"\\\r\n\t#\x00\x1a\ufeffa') | st.characters(codec="utf-8")
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=100, max_size=200))
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("extract"))
    rows = [
        samples.shipment(text, status=text, destination_region=text) for text in texts
    ]
    shipments_df = samples.make_df(spark, "shipments", rows)
    extract_df = csv_extract.to_extract(
        shipments_df, make_extract_and_carriers(spark)[1]
    )
    csv_extract.write_extract(extract_df, folder)
    assert collect_sorted_rows(
        csv_extract.read_extract(spark, folder)
    ) == collect_sorted_rows(extract_df.replace("", None))
