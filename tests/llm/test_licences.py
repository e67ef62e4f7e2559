"""Test licence notices against reference SQL, and SPDX expressions on handwritten cases.

All licence lines are synthetic.
"""

from __future__ import annotations

from importlib import resources

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_tables_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    prose,
    run_duckdb_query,
    write_corpus,
)
from waybill.llm.licence_expressions import (
    RestrictionLevel,
    evaluate_expression,
    tokenize_expression,
    restriction_of,
)
from waybill.llm.licences import LicenceScanner, licence_report, scan_licences

BASE_STATEMENT = (
    resources.files("waybill.llm") / "sql" / "base_notice_places.sql"
).read_text()
NOTICE_TEXTS = [
    "Released UNDER\nthe MIT-License.",
    "cc by nc cc_by_nc, CC BY-NC-SA 4.0",
    "thunder the mit license; under the mit licenses; écc by nc; cc by nc",
    f"Apache License, Version 2.0 {prose(1, 20_000)} under the mit license",
    "apache license version 22, SPDX-License-Identifier: MIT OR (",
]


@pytest.mark.parametrize(
    ("line", "restriction", "chosen"),
    [
        ("MIT */ int main", "PERMISSIVE", "mit"),
        ("GPL-2.0+ OR BSD-3-Clause.", "PERMISSIVE", "bsd-3-clause"),
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", "PERMISSIVE", "mit"),
        (
            "(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0",
            "RESTRICTED_USE",
            "cc-by-nc-4.0, mit",
        ),
        (
            "ISC AND GPL-2.0 WITH GCC-exception-3.1",
            "WEAK_COPYLEFT",
            "gpl-2.0 with gcc-exception-3.1, isc",
        ),
        ("GPL-2.0 WITH Other-exception", "COPYLEFT", "gpl-2.0 with other-exception"),
        ("LicenseRef-Mitten see the file", "UNKNOWN", "licenseref-mitten"),
        ("(" * 5000 + "CC0-1.0" + ")" * 5000, "PUBLIC_DOMAIN", "cc0-1.0"),
    ],
    ids=lambda value: value[:40],
)
def test_operator_precedence_and_semantics(line, restriction, chosen):
    terms = evaluate_expression(tokenize_expression(line))
    assert (terms.restriction.name, ", ".join(terms.chosen)) == (restriction, chosen)


@pytest.mark.parametrize(
    "line",
    [
        "",
        "MIT OR",
        "AND MIT",
        "(MIT",
        "MIT)",
        "()",
        "MIT OR AND ISC",
        "(MIT OR ISC) WITH x",
    ],
)
def test_rejects_malformed_expression(line):
    with pytest.raises(ValueError):
        evaluate_expression(tokenize_expression(line))


def joined(parts: tuple) -> tuple[str, RestrictionLevel]:
    (left, left_level), operator, (right, right_level) = parts
    return f"({left} {operator} {right})", {"OR": min, "AND": max}[operator](
        left_level, right_level
    )


@settings(deadline=None)
@given(
    st.recursive(
        st.sampled_from(["mit", "gpl-3.0", "mpl-2.0", "x"]).map(
            lambda name: (name, restriction_of(name))
        ),
        lambda children: st.tuples(
            children, st.sampled_from(["OR", "AND"]), children
        ).map(joined),
    )
)
def test_nested_expressions_match_reference_tree_evaluation(case):
    assert evaluate_expression(tokenize_expression(case[0])).restriction == case[1]


def test_scan_combines_spdx_tags_and_notices():
    text = (
        "Copyright é. All rights reserved.\n// SPDX-License-Identifier: GPL-3.0 OR MPL-2.0\n"
        "Images: Creative Commons Attribution. spdx license identifiers are useful"
    )
    _, notices, tags, labels, restriction, score = LicenceScanner().scan(text.encode())
    assert [word_index for *_, word_index in notices] == [2, 16]
    assert tags == [(5, "gpl-3.0 or mpl-2.0", True, ("mpl-2.0",))]
    assert labels == ["all-rights-reserved", "cc-by", "gpl-3.0", "mpl-2.0"]
    assert (restriction, score) == ("weak_copyleft", 3 / 7)


def test_edge_case_rows_have_no_licence_matches(spark):
    actual = collect_sorted(
        scan_licences(make_documents_df(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "labels",
        "score",
    )
    assert actual == sort_null_safe((doc_id, [], 0.0) for doc_id, _ in EDGE_CASE_ROWS)
    assert scan_licences(make_documents_df(spark, [])).isEmpty()


def test_longer_phrase_adds_its_label_and_keeps_base_label(spark, tmp_path):
    report_df = licence_report(
        spark, write_corpus(tmp_path, documents=enumerate(NOTICE_TEXTS))
    )
    assert collect_sorted(
        report_df, "doc_id", "n_base", "last_word", "labels", "restriction"
    ) == [
        (0, 1, 1, "mit", "permissive"),
        (1, 3, 6, "cc-by-nc,cc-by-nc-sa", "restricted_use"),
        (2, 0, None, "mit", "permissive"),
        (3, 2, 20_005, "apache-2,mit", "permissive"),
        (4, 0, None, "mit", "unknown"),
    ]


def test_base_columns_match_reference_sql(spark, realistic, tmp_path):
    edge_case_texts = [*NOTICE_TEXTS, *(text for _, text in EDGE_CASE_ROWS)]
    for source_dir in (
        realistic,
        write_corpus(tmp_path, documents=enumerate(edge_case_texts)),
    ):
        expected = run_duckdb_query(BASE_STATEMENT, source_dir)
        report_df = licence_report(spark, source_dir).select(*expected.column_names)
        assert_tables_equal(report_df.toArrow(), expected)
