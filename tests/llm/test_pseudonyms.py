"""Tests that pseudonymisation is bijective, format-preserving and consistent for equal values.

All numbers, addresses, dates and keys are synthetic.
"""

from __future__ import annotations

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    prose,
    read_stored_rows,
)
from waybill.llm.expressions import exclusive_scan
from waybill.llm.feistel import bounded_value, permute
from waybill.llm.pseudonyms import (
    SECRET_CONFIG_KEY,
    reverse_pseudonym,
    pseudonymise,
    pseudonymised_documents,
)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def passes_mod_97(value: str) -> bool:
    chars = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


DATE_FORMATS = (
    *("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y", "%d/%m/%Y"),
    *("%B %d, %Y", "%d %B %Y", "%b %d, %Y", "%d %b %Y"),
)
DATES = [datetime(2020, 2, 29).strftime(fmt) for fmt in DATE_FORMATS]
VALID_IDENTIFIERS = {
    "4111 1111 1111 1111": passes_luhn,
    "4111111111111111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "DE89 3704 0044 0532 0130 00": passes_mod_97,
    "BE68 5390 0754 7034 FROM": lambda value: passes_mod_97(value.removesuffix("FROM")),
    "GB82WEST12345698765432": passes_mod_97,
    "667-45-6789": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match,
    "+1 (545) 555-0162": re.compile(r"\+1 \([2-9]\d\d\) [2-9]").match,
    "545.555.0162": re.compile(r"[2-9]\d\d\.[2-9]").match,
    "+49 30 1234567": re.compile(r"\+49").match,
    "192.0.2.77": ipaddress.ip_address,
    "Jo.Doe7@example.com": re.compile(r".*@example\.com").match,
    "jo.doe7@example.com": re.compile(r".*@example\.com").match,
}
INVALID_IDENTIFIERS = [
    *("4111111111111112", "DE88 3704 0044 0532 0130 00", "666-45-6789", "123-00-6789"),
    *(
        "123-456-7890",
        "256.1.1.1",
        "1.2.3.4.5",
        "2021-02-29",
        "13/13/2020",
        "0001-01-01",
    ),
    *("x4111111111111111", "9" * 5000, "a" * 5000 + "@", "May 0, 2020", "@example.com"),
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    values = [*VALID_IDENTIFIERS, *DATES, *INVALID_IDENTIFIERS]
    result_df = pseudonymise(
        make_documents_df(spark, [f"é {value}." for value in values]), "key"
    )
    return {
        values[doc_id]: text[2:-1]
        for doc_id, text in collect_sorted(result_df, "doc_id", "text")
    }


def test_feistel_network_is_bijective_and_mixes_every_position(spark):
    number = F.col("id")
    middle = F.floor(number / 10) % 90 + 10
    inputs = F.array(
        bounded_value(number % 10, 0, 9),
        bounded_value(middle, 10, 99),
        bounded_value(number / 900, 0, 2),
    )
    outputs = (permute(inputs, key, F.lit(tweak)) for key, tweak in ("ax", "bx", "ay"))
    rows = spark.range(2700).select(inputs["value"], *outputs).collect()
    plaintext, *columns = ([tuple(value) for value in column] for column in zip(*rows))
    for baseline, column in zip([plaintext, columns[0], columns[0]], columns):
        assert sorted(column) == sorted(plaintext)
        for i, radix in enumerate((10, 90, 3)):
            unchanged = sum(old[i] == new[i] for old, new in zip(baseline, column))
            assert unchanged / len(rows) == pytest.approx(1 / radix, abs=0.03)


@pytest.mark.parametrize("value", VALID_IDENTIFIERS)
def test_valid_identifier_is_replaced_preserving_format(replaced, value):
    pseudonym = replaced[value]
    assert (
        pseudonym != value
        and shape(pseudonym) == shape(value)
        and VALID_IDENTIFIERS[value](pseudonym)
    )


def test_invalid_identifiers_are_unchanged(replaced):
    assert [replaced[value] for value in INVALID_IDENTIFIERS] == INVALID_IDENTIFIERS


def test_pseudonym_is_consistent_across_formats(replaced):
    def pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", replaced[value])

    assert pseudonym_digits("4111 1111 1111 1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert pseudonym_digits("+1 (545) 555-0162") == "1" + pseudonym_digits(
        "545.555.0162"
    )
    assert replaced["Jo.Doe7@example.com"].lower() == replaced["jo.doe7@example.com"]
    parsed_dates = {
        datetime.strptime(replaced[text], fmt) for text, fmt in zip(DATES, DATE_FORMATS)
    }
    assert len(parsed_dates) == 1 and parsed_dates != {datetime(2020, 2, 29)}


def test_reverse_pseudonym_restores_original_value(spark, replaced):
    values = [*VALID_IDENTIFIERS, *DATES[:4], "666-45-6789"]
    docs_df = make_documents_df(
        spark, [replaced[value].removesuffix(" FROM") for value in values]
    )
    restored_df = docs_df.select(
        "doc_id", reverse_pseudonym(F.col("text"), "key").alias("text")
    )
    expected = [*(value.removesuffix(" FROM") for value in values[:-1]), None]
    assert collect_sorted(restored_df, "doc_id", "text") == sort_null_safe(
        enumerate(expected)
    )


def test_adjacent_text_does_not_prevent_detection(spark, replaced):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    pseudonyms = {
        card: replaced[card],
        iban: replaced[f"{iban} FROM"].removesuffix(" FROM"),
    }
    cases = [
        ("since 2020 {}", card),
        ("2020 2022 {} 2020", card),
        ("seat AB12 {}", card),
        ("BE12 {}", card),
        ("{0} {0}\n{0}", card),
        ("{} 100 EUR", iban),
        ("{} 2020", iban),
    ]
    docs_df = make_documents_df(
        spark, [template.format(value) for template, value in cases]
    )
    expected = enumerate(
        template.format(pseudonyms[value]) for template, value in cases
    )
    assert collect_sorted(
        pseudonymise(docs_df, "key"), "doc_id", "text"
    ) == sort_null_safe(expected)


def test_exclusive_scan_carries_state_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "numbers array<int>")
    sums_df = df.select(
        exclusive_scan(F.col("numbers"), F.lit(7), lambda acc, x: acc + x)
    )
    expected = [[7 + sum(values[:i]) for i in values] for values in arrays]
    assert [states for (states,) in sums_df.collect()] == expected


def test_preserves_edge_case_text_and_replaces_all_occurrences(spark, replaced):
    value, long_text = "192.0.2.77", prose(1, 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, f"{long_text} {value}"),
        *[(8, " ".join([value] * 300))] * 2,
    ]
    result_df = pseudonymise(make_documents_df(spark, rows), "key").withColumn(
        "found", F.size("pseudonyms")
    )
    expected = [
        (
            doc_id,
            text and text.replace(value, replaced[value]),
            (text or "").count(value),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted(result_df, "doc_id", "text", "found") == sort_null_safe(
        expected
    )
    assert pseudonymise(make_documents_df(spark, []), "key").isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(make_documents_df(spark, []), "")


def test_uses_session_key_and_replaces_all_valid_pii(spark, realistic):
    session = spark.newSession()
    session.conf.set(SECRET_CONFIG_KEY, "another key")
    result_df = pseudonymised_documents(session, realistic)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    texts = dict(collect_sorted(result_df, "doc_id", "text"))
    pii_pattern = re.compile(
        r"[\w.]+@\S+|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    for doc_id, text in read_stored_rows(realistic):
        assert shape(texts[doc_id]) == shape(text)
        assert pii_pattern.sub("", texts[doc_id]) == pii_pattern.sub("", text)
        for value in pii_pattern.findall(text):
            assert (value in texts[doc_id]) == (
                value.isdigit() and not passes_luhn(value)
            )
    assert texts != dict(
        collect_sorted(pseudonymised_documents(spark, realistic), "doc_id", "text")
    )
