"""Score documents for toxicity with a classifier that is robust to identity-term bias.

A word's weight is its own weight plus those of its stems. A document's score is that of its
highest-scoring word window, so an insult counts the same regardless of document length. Spark
selects the words and stems associated with toxic documents and finds the highest-scoring window of
each labelled document. Training alternates between selecting windows and fitting weights on them.

Labelled data tends to mention some groups mostly in abusive contexts, which teaches a classifier to
flag the group names. To mitigate this, the identity terms in labelled sentences are swapped, and
any score difference between a sentence and its counterfactual is penalised. This is the logit
pairing of Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_corpus_table, text_or_empty
from waybill.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from waybill.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from waybill.llm.tasks import map_texts, flat_map_texts
from waybill.llm.words import (
    EncodedWords,
    expand_group_indices,
    tokenize_words,
    prefix_sums,
)
from waybill.workspace import materialize

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 128
STEM_LENGTHS = range(4, 9)

_NUM_FOLDS = 5
_NUM_PASSES = 3
# G-test critical value (p = 0.01) for a feature's association with toxic documents.
_MIN_TEST_STATISTIC = 6.63
_MIN_RATIO = 3
# Prior odds against a given feature being associated with toxicity.
_PRIOR_ODDS = 1000
# Minimum L1 penalty per unit of weight.
_BASE_L1_PENALTY = 0.03
_SPARSE_VECTOR_SCHEMA = "features array<int>, values array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` labels are used, sampled by a hash of their ids.

    ``pairing`` is the weight of each counterfactual's squared logit difference relative to each
    example's log loss; zero disables the penalty.
    """

    max_examples: int = 20_000
    pairing: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


def _build_word_features(words: pa.Array) -> pa.Array:
    """Return the words, then their stems (``stem-``) by length; null unless the word is longer."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.utf8_replace_slice(
            pc.if_else(pc.greater(lengths, size), words, None), size, 2**31, "-"
        )
        for size in STEM_LENGTHS
    )
    return pa.concat_arrays([words, *stems])


def _feature_indices_by_word(feature_ids: pa.Array) -> np.ndarray:
    """Reshape ids for :func:`_build_word_features` into one row per word, with -1 for missing."""
    return feature_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T


class ToxicityModel(NamedTuple):
    """A linear model: word and stem (``stem-``) features, their weights, and the intercept."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = tokenize_words(texts)
        max_sums, _ = self._worst_windows(words, self._numbers(words))
        return pa.array(sigmoid(max_sums + self.bias))

    def worst_window_rows(self, texts: pa.Array) -> list:
        """Return each text's index and the features and counts of its highest-scoring window."""
        words = tokenize_words(texts)
        feature_ids = self._numbers(words)
        _, starts = self._worst_windows(words, feature_ids)
        text_ids, positions = expand_group_indices(
            np.minimum(words.bounds[1:] - starts, WINDOW_WORDS)
        )
        window_features = feature_ids[words.codes[starts[text_ids] + positions]]
        return [
            np.arange(len(texts)),
            *self._tally(len(texts), text_ids, window_features, np.ones_like(text_ids)),
        ]

    def difference_rows(self, pairs: Sequence[tuple[str, str]]) -> list:
        """Return the difference in feature counts for each pair of texts, as sparse rows."""
        words = tokenize_words(
            pa.array([text for pair in pairs for text in pair], pa.string())
        )
        text_ids, _ = expand_group_indices(np.diff(words.bounds))
        word_features = self._numbers(words)[words.codes]
        return self._tally(
            len(pairs), text_ids // 2, word_features, 1 - 2 * (text_ids % 2)
        )

    def _numbers(self, words: EncodedWords) -> np.ndarray:
        return _feature_indices_by_word(
            pc.index_in(_build_word_features(words.distinct), self.features)
        )

    def _worst_windows(
        self, words: EncodedWords, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum sum of weights over a window, and that window's start."""
        # Fixed-point sums are exact, so a text's score does not depend on the rest of the batch.
        weights = np.rint(np.append(self.weights, 0) * 1e6).astype(np.int64)
        cumulative = prefix_sums(weights[feature_ids].sum(axis=1)[words.codes])
        lengths = np.diff(words.bounds)
        positions = np.arange(len(words.codes))
        ends = np.minimum(
            positions + WINDOW_WORDS, np.repeat(words.bounds[1:], lengths)
        )
        window_sums = cumulative[ends] - cumulative[:-1]
        max_sums = np.zeros(len(lengths), np.int64)
        starts = words.bounds[:-1].copy()
        max_sums[lengths > 0] = np.maximum.reduceat(window_sums, starts[lengths > 0])
        max_positions = positions[window_sums == np.repeat(max_sums, lengths)]
        starts[lengths > 0] = max_positions[
            np.searchsorted(max_positions, starts[lengths > 0])
        ]
        return max_sums / 1e6, starts

    def _tally(
        self,
        num_rows: int,
        row_ids: np.ndarray,
        feature_ids: np.ndarray,
        signs: np.ndarray,
    ) -> list:
        """Build sparse rows of feature counts, adding each word's sign to each of its features."""
        num_cols = max(len(self.features), 1)
        word_ids, slots = np.nonzero(feature_ids >= 0)
        flat_ids, inverse = np.unique(
            row_ids[word_ids] * num_cols + feature_ids[word_ids, slots],
            return_inverse=True,
        )
        values = np.bincount(inverse, signs[word_ids], len(flat_ids)).astype(np.int32)
        flat_ids, values = flat_ids[values != 0], values[values != 0]
        offsets = np.searchsorted(flat_ids, np.arange(num_rows + 1) * num_cols).astype(
            np.int32
        )
        features = (flat_ids % num_cols).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, array) for array in (features, values)
        ]


def _distinct_pairs(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text id, code) pairs, dropping those whose code is -1."""
    packed = np.sort((text_ids << 32 | codes)[codes >= 0])
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 2**32)


def _extract_distinct_features(texts: pa.Array) -> list:
    """Return the distinct (text index, feature) pairs as two parallel arrays."""
    words = tokenize_words(texts)
    features = _build_word_features(words.distinct).dictionary_encode()
    text_ids, codes = _distinct_pairs(
        expand_group_indices(np.diff(words.bounds))[0], words.codes
    )
    text_ids, feature_ids = _distinct_pairs(
        text_ids[:, None], _feature_indices_by_word(features.indices)[codes]
    )
    return [text_ids, features.dictionary.take(feature_ids)]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct (``text``, ``toxic``) pairs. An id with conflicting labels is toxic."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or("toxic").alias("toxic")
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    )


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop stems found in no more toxic texts than one of their words, as they only add noise."""
    counts = dict(
        zip(candidates["feature"].to_pylist(), candidates["in_toxic"].to_pylist())
    )
    words = (feature for feature in counts if not feature.endswith("-"))
    stems = (
        (word, f"{word[:size]}-")
        for word in words
        for size in STEM_LENGTHS
        if word[size:]
    )
    redundant = {stem for word, stem in stems if counts.get(stem) == counts[word]}
    return candidates.filter(
        pa.array([feature not in redundant for feature in counts], pa.bool_())
    )


def _select_features(sample: DataFrame) -> tuple[ToxicityModel, np.ndarray]:
    """Build an initial model from the features that are significantly more common in toxic texts.

    Also returns each feature's L1 penalty, which grows with the number of toxic texts it may occur
    in by chance. This stops a rare word from getting a large weight by fitting a few noisy labels.
    """
    class_counts = dict(sample.groupBy("toxic").count().collect())
    total_toxic = class_counts.get(True, 0) + 0.5
    total_clean = class_counts.get(False, 0) + 0.5
    occurrences = flat_map_texts(
        sample, ["toxic"], _extract_distinct_features, "feature string"
    )
    counts = occurrences.groupBy("feature").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")

    def g_test_term(observed: Column, texts: float) -> Column:
        expected = (in_toxic + in_clean) * texts / (total_toxic + total_clean)
        return 2 * observed * F.log(F.greatest(observed, F.lit(1)) / expected)

    g_statistic = g_test_term(in_toxic, total_toxic) + g_test_term(
        in_clean, total_clean
    )
    ratio = in_toxic / total_toxic * total_clean / (in_clean + 1)
    significant = counts.filter(
        (g_statistic >= _MIN_TEST_STATISTIC) & (ratio >= _MIN_RATIO)
    )
    null_posterior = 1 / (1 + F.exp(g_statistic / 2) / _PRIOR_ODDS)
    # Squared so that one strong feature outweighs many weak ones in the initial window selection.
    derived_cols = {
        "weight": F.log(ratio) ** 2,
        "cost": _BASE_L1_PENALTY + null_posterior * in_toxic,
    }
    selected = _drop_redundant_stems(
        significant.withColumns(derived_cols).toArrow().sort_by("feature")
    )
    features = selected["feature"].combine_chunks().cast(pa.string())
    return (
        ToxicityModel(features, selected["weight"].to_numpy(), bias=-1.0),
        selected["cost"].to_numpy(),
    )


def _counterfactual_feature_diffs(
    sample: DataFrame, model: ToxicityModel, swapper: IdentityTermSwapper
) -> pa.Table:
    """Compute how feature counts change when identity terms in labelled sentences are swapped."""

    def compute_diffs(texts: pa.Array) -> list:
        pairs = list(swapper.pairs(texts))
        return [np.zeros(len(pairs), np.int64), *model.difference_rows(pairs)]

    diffs = flat_map_texts(
        sample, [], compute_diffs, _SPARSE_VECTOR_SCHEMA, size=256 * 1024
    )
    return _count_distinct_rows(diffs.filter(F.size("features") > 0))


def _count_distinct_rows(df: DataFrame) -> pa.Table:
    """Collect the distinct rows with their ``count``, in an order independent of partitioning."""
    counts = (
        df.groupBy(*df.columns).count().withColumn("order", F.xxhash64(*df.columns))
    )
    return counts.toArrow().sort_by("order")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts in ``docs`` that have a 0/1 label in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored, and duplicate texts count once. Only one window per example is
    collected to the driver. If no word separates the classes, for example when one class has no
    examples, every text gets the same score, below the threshold.
    """
    sample = _sample_labelled_texts(docs, labels, config.max_examples)
    model, l1_penalties = _select_features(sample)
    if not len(model.features):
        return model
    swapper = IdentityTermSwapper(config.identity_terms)
    diffs = SparseMatrix.of(_counterfactual_feature_diffs(sample, model, swapper))
    for _ in range(_NUM_PASSES):
        windows = _count_distinct_rows(
            flat_map_texts(
                sample, ["toxic"], model.worst_window_rows, _SPARSE_VECTOR_SCHEMA
            )
        )
        is_toxic = windows["toxic"].to_numpy()
        params = fit_paired_logistic(
            SparseMatrix.of(windows), is_toxic, diffs, config.pairing, l1_penalties
        )
        model = ToxicityModel(model.features, *params)
    is_active = model.weights > 0
    return ToxicityModel(
        model.features.filter(is_active), model.weights[is_active], model.bias
    )


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(spark, lambda texts: broadcast_model.value.scores(texts), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, using only its full text and without a shuffle.

    Null or empty texts get the model's lowest score, and identical texts get identical scores.
    Duplicate rows and null ids are scored like any other row. Empty input gives empty output.
    """
    return docs.select("doc_id", _score_column(docs.sparkSession, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, with all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def is_held_out() -> Column:
    """Return whether the row is in the 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def train_on_source(spark: SparkSession, source: str) -> ToxicityModel:
    """Train on the labelled documents of ``source``, excluding the held-out set."""
    labels = read_corpus_table(spark, source, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, source), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored = score_toxicity(
        read_corpus_table(spark, source), train_on_source(spark, source)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
