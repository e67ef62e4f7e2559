"""Test that each stage drops exactly the bad rows meant for it. All texts are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    prose,
    write_corpus,
)
from waybill.workspace import materialize

BENCHMARK_ITEM = prose(5000, 25)
CLEAN_ROWS = [(doc_id, prose(doc_id, 600)) for doc_id in range(100, 250)]
BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (doc_id, f"{prose(doc_id, 30)} snorkwit {prose(-doc_id, 30)}")
        for doc_id in range(300, 330)
    ],
    "exact_dedup": [
        (400, CLEAN_ROWS[0][1]),
        (401, CLEAN_ROWS[1][1].replace(" ", "", 5)),
        CLEAN_ROWS[2],
    ],
    "simhash_near_dedup": [
        (500, CLEAN_ROWS[3][1].title()),
        (501, f"{CLEAN_ROWS[4][1]} {CLEAN_ROWS[4][1]}"),
    ],
    "benchmark_decontamination": [(600, f"{prose(600)} {BENCHMARK_ITEM} {prose(601)}")],
}
ROWS = [*CLEAN_ROWS, *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows)]
LABELS = [
    *((doc_id, 0) for doc_id, _ in CLEAN_ROWS),
    *((doc_id, 1) for doc_id, _ in BAD_ROWS_BY_STAGE["toxicity"]),
]


def write_test_corpus(folder, rows=ROWS) -> str:
    return write_corpus(
        folder, documents=rows, labels=LABELS, benchmark=[(0, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_only_its_bad_rows_and_preserves_columns(spark, tmp_path):
    source_dir = write_test_corpus(tmp_path)
    docs = make_documents_df(spark, ROWS)
    expected_rows = list(ROWS)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, source_dir))
        for row in BAD_ROWS_BY_STAGE[name]:
            expected_rows.remove(row)
        assert collect_sorted(docs, "doc_id", "text") == sort_null_safe(
            expected_rows
        ), name
        assert docs.columns == input_columns
    assert collect_sorted(packing_stage(spark, docs, source_dir), "doc_id") == [
        (doc_id,) for doc_id, _ in CLEAN_ROWS
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    first_chunks_df = corpus_pipeline.run(
        spark, write_test_corpus(tmp_path, EDGE_CASE_ROWS)
    ).filter("start = 0")
    expected_ids = [3, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1]
    assert collect_sorted(first_chunks_df, "doc_id") == sort_null_safe(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
