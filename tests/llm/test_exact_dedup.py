"""Test chunk-based deduplication against direct text comparison, including hash collisions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_tables_equal, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    prose,
    run_duckdb_query,
)
from waybill.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    exact_copy_groups,
    find_exact_duplicates,
)
from waybill.statements import get_job_sql

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
SMALL_CHUNKS = {"min_bytes": 8, "max_bytes": 64, "anchor_bytes": 3}
ROWS = [
    *EDGE_CASE_ROWS,
    (20, "a b c"),
    (21, "abc"),
    (22, " a\tb\r\nc"),
    (23, "a bc"),
    (24, "ABC"),
    (25, prose(6, 30_000).replace(" ", "\n")),
    (26, prose(6, 30_000) + "."),
    *((doc_id, prose(doc_id % 7)) for doc_id in range(100, 200)),
]


def reference_dedup_results(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((doc_id, text))
    results = []
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            results.append(
                (doc_id, members[0][0], len(members), rank == 0, digest, text)
            )
    return results


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(**SMALL_CHUNKS), ChunkingConfig(digest_bits=1)],
    ids=repr,
)
def test_duplicate_groups_match_reference(spark, without_broadcasts, chunking):
    actual = collect_sorted(
        find_exact_duplicates(make_documents_df(spark, ROWS), chunking), *COLUMNS
    )
    assert actual == sort_null_safe(
        result[:5] for result in reference_dedup_results(ROWS)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a\nb"), (None, "a b")]
    actual = collect_sorted(
        find_exact_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "keep_id",
        "kept",
    )
    assert actual == [(1, 2, False), (2, 2, True), (3, 2, False), (None, 2, False)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    expected = [
        (doc_id, text)
        for doc_id, _, _, is_kept, _, text in reference_dedup_results(ROWS)
        if is_kept
    ]
    assert (
        collect_sorted(deduplicated_df, "doc_id", "text") == sort_null_safe(expected)
        and deduplicated_df.columns == docs.columns
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = prose(1, 2000)
    chunks_col = ChunkingConfig(**SMALL_CHUNKS).chunks(F.col("text"))
    (original_chunks,), (shifted_chunks,) = (
        make_documents_df(spark, [text, "new start " + text], 1)
        .select(chunks_col)
        .collect()
    )
    assert "".join(original_chunks).encode("latin-1") == text.encode()
    assert all(8 < len(chunk) <= 64 for chunk in original_chunks[:-1])
    assert (
        len(set(original_chunks) - set(shifted_chunks)) <= 5 < len(original_chunks) / 50
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, realistic):
    report_df = exact_copy_groups(spark, realistic)
    assert_tables_equal(
        report_df.toArrow(), run_duckdb_query(get_job_sql(exact_copy_groups), realistic)
    )
    assert not re.search("Python|Arrow", get_physical_plan(report_df))
