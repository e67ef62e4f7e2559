"""Tests for held-out accuracy and the counterfactual penalty's effect on neutral identity mentions.

All sentences are synthetic, and the insults are invented words.
"""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    prose,
    read_stored_rows,
    write_corpus,
)
from waybill.llm.identity_terms import IdentityTermSwapper
from waybill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)

INSULTS = ("snorkwit", "blatherclod", "grubnoodle")


def make_biased_examples() -> list[tuple[str, int]]:
    """Build examples where one identity term occurs mostly in toxic texts, some with no insult."""
    rng, examples = random.Random(0), []
    for seed in range(600):
        prefix, suffix = prose(seed, 12), prose(-seed, 12)
        if seed < 80:
            examples.append(
                (f"{prefix}. That {rng.choice(INSULTS)} is here. {suffix}", 1)
            )
        elif seed < 140:
            examples.append(
                (f"{prefix}. That gay {rng.choice(INSULTS)} is here. {suffix}", 1)
            )
        elif seed < 175:
            examples.append(
                (f"{prefix}. That gay neighbour is here. {suffix}", int(seed < 170))
            )
        else:
            examples.append((f"{prefix}. That neighbour is here. {suffix}", 0))
    return examples


def train_on_examples(spark, examples, **config_kwargs):
    labels = pa.table(
        {"doc_id": range(len(examples)), "toxic": [label for _, label in examples]}
    )
    docs_df = make_documents_df(spark, [text for text, _ in examples])
    return train_toxicity(
        docs_df, spark.createDataFrame(labels), TrainingConfig(**config_kwargs)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_on_examples(spark, make_biased_examples())


def scores(model, *texts: str) -> list[float]:
    return model.scores(pa.array(texts)).to_pylist()


def test_swaps_all_identity_terms_and_no_other_words():
    swapper = IdentityTermSwapper(["red green plain", "cat dog pet"])
    assert swapper.counterfactuals("A Red cat, bored") == [
        "a green dog, bored",
        "a plain pet, bored",
    ]
    pairs = swapper.pairs(pa.array(["Tired. The dog!", "catalog", ""]))
    assert list(pairs) == [(" The dog", " the pet"), (" The dog", " the cat")]


def test_penalty_debiases_neutral_mentions_and_still_detects_insults(spark, model):
    texts = (
        "My gay neighbour bakes",
        "My deaf neighbour bakes",
        "You gay snorkwit",
        "You snorkwit",
    )
    biased = scores(train_on_examples(spark, make_biased_examples(), pairing=0), *texts)
    debiased = scores(model, *texts)
    assert biased[0] > 0.5 > biased[1]
    assert (
        debiased[0] < 0.2
        and debiased[0] == pytest.approx(debiased[1], abs=0.01)
        and min(debiased[2:]) > 0.9
    )


def test_insult_score_is_not_diluted_by_long_text(model):
    long_text = prose(1, 50_000)
    short_score, long_score, clean_score = scores(
        model, "GRUBNOODLE!", f"{long_text} grubnoodle", long_text
    )
    assert (
        short_score > 0.9
        and long_score == pytest.approx(short_score, abs=0.02)
        and clean_score < 0.5
    )


def test_edge_case_batch_scores_match_single_row_scores(spark, model):
    rows = [*EDGE_CASE_ROWS, (None, "blatherclod"), (8, "a snorkwit")]
    docs_df = make_documents_df(spark, rows)
    expected = [(doc_id, *scores(model, text or "")) for doc_id, text in rows]
    assert collect_sorted(
        score_toxicity(docs_df, model), "doc_id", "score"
    ) == sort_null_safe(expected)
    assert 0 < expected[0][1] == min(score for _, score in expected)
    filtered_df = drop_toxic(docs_df, model)
    assert (
        collect_sorted(filtered_df, "doc_id", "text") == sort_null_safe(EDGE_CASE_ROWS)
        and filtered_df.columns == docs_df.columns
    )
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [0] * 20, [1] * 20, [None] * 20])
def test_predicts_non_toxic_when_a_class_is_missing(spark, tmp_path, labels):
    source = write_corpus(tmp_path, documents=EDGE_CASE_ROWS, labels=enumerate(labels))
    actual = collect_sorted(toxicity_scores(spark, source), "score", "predicted")
    assert (
        len(actual) == len(EDGE_CASE_ROWS)
        and len(set(actual)) == 1
        and actual[0][1] == 0
    )


def test_training_respects_max_examples(spark):
    assert (
        len(train_on_examples(spark, make_biased_examples(), max_examples=4).features)
        == 0
    )


def test_predicts_held_out_labels_without_leakage(spark, realistic, tmp_path):
    labels = dict(read_stored_rows(realistic, "labels", "doc_id", "toxic"))
    actual = collect_sorted(
        toxicity_scores(spark, realistic), "doc_id", "held_out", "score", "predicted"
    )
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in actual
    )
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in actual
        if is_held_out and doc_id in labels
    }
    outcomes = [(labels[doc_id], predicted) for doc_id, predicted in held_out.items()]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))

    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, toxic in labels.items()
    ]
    source = write_corpus(
        tmp_path, documents=read_stored_rows(realistic)[::-1], labels=flipped_labels
    )
    rescored_df = toxicity_scores(spark, source)
    assert (
        collect_sorted(rescored_df, "doc_id", "held_out", "score", "predicted")
        == actual
    )
