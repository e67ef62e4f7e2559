"""Count tokens under a unigram model, using dynamic programming over a trie of pre-tokens.

A unigram tokenizer (Kudo, "Subword Regularization", 2018) segments a pre-token into the pieces with
the highest total log probability. The forward score of a prefix does not depend on what follows
it, so each task inserts its distinct pre-tokens into a trie, scores every node once from its
ancestors, and stores the token count at each terminal node. A document's count is a sum of lookups.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from waybill.llm.corpus import read_corpus_table
from waybill.llm.tasks import map_texts
from waybill.llm.vocabularies import resolve_vocabulary_path
from waybill.llm.words import (
    EncodedWords,
    strings_from_buffer,
    expand_group_indices,
    to_utf8_buffer,
)

VOCABULARY_FILE = "piece_bpe_32k.model"

# Scores are fixed-point multiples of this unit, so ties are exact and sums are order-independent.
_SCORE_UNIT = 2**-20
# Log-probability penalty for byte fallback tokens, relative to the rarest piece.
_FALLBACK_PENALTY = 10
_SLICE_BYTES = 8 * 1024**2


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    Whitespace markers are converted to plain spaces. A unigram model stores log probabilities
    directly. A BPE model only ranks its pieces, so they are assigned probabilities by Zipf's law;
    the resulting token counts approximate that model's own but may differ.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = (model.id_to_piece(i).replace("▁", " ") for i in ids)
    return dict(zip(pieces, scores.tolist()))


def pretokenize(texts: pa.Array) -> EncodedWords:
    """Prefix non-empty texts with a space, then split before runs of spaces and around newlines."""
    strings = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(strings, ""), "", pc.binary_join_element_wise("", strings, " ")
    )
    buffer, offsets = to_utf8_buffer(prefixed)
    byte_values = np.frombuffer(buffer, np.uint8)
    is_space = byte_values == ord(" ")
    is_newline = byte_values == ord("\n")
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return EncodedWords.of(
        strings_from_buffer(buffer, boundaries), np.searchsorted(boundaries, offsets)
    )


class Trie(NamedTuple):
    """A byte trie stored in preorder: a node's parent is the closest preceding node one level up.

    ``depths`` and ``signs`` hold each node's depth and byte value. ``terminals`` holds the index of
    the node at which each inserted string ends.
    """

    depths: np.ndarray
    signs: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, distinct_strings: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty strings.

        In sorted order, each string adds nodes from the point where it diverges from the previous one.
        """
        order = pc.sort_indices(distinct_strings).to_numpy()
        buffer, offsets = to_utf8_buffer(distinct_strings.take(order))
        byte_values = np.frombuffer(buffer, np.uint8)
        lengths = np.diff(offsets)
        string_indices, positions = expand_group_indices(lengths)
        prev_lengths = np.append(0, lengths[:-1]).astype(np.int32)[string_indices]
        differs = (positions >= prev_lengths) | (
            byte_values != byte_values[np.arange(len(byte_values)) - prev_lengths]
        )
        cumulative_diffs = np.cumsum(differs, dtype=np.int32)
        is_new_node = (
            cumulative_diffs
            > (cumulative_diffs - differs)[offsets[:-1]][string_indices]
        )
        terminals = np.empty(len(order), np.int64)
        terminals[order] = np.cumsum(is_new_node, dtype=np.int32)[offsets[1:] - 1] - 1
        return cls(positions[is_new_node] + 1, byte_values[is_new_node], terminals)


class _SuffixState(dict):
    """An Aho-Corasick-style state: the longest suffix of a path that is a prefix of some piece.

    Maps each input byte to the next state, which is created lazily. ``endings`` holds the length
    and score of every piece that ends at this state.
    """

    __slots__ = ("endings", "_model", "_text")

    def __init__(self, model: UnigramModel, text: bytes):
        self._model, self._text = model, text
        self.endings = model.pieces_ending(text)

    def __missing__(self, byte: int) -> _SuffixState:
        self[byte] = next_state = self._model.suffix_of(self._text + bytes([byte]))
        return next_state


class UnigramModel:
    """Pieces and their log probabilities, with a low-probability fallback for out-of-vocabulary bytes."""

    def __init__(self, scores: Mapping[str, float]):
        fallback_score = min(scores.values(), default=0) - _FALLBACK_PENALTY
        scores_by_piece = {bytes([byte]): fallback_score for byte in range(256)}
        scores_by_piece |= {
            piece.encode(): score for piece, score in scores.items() if piece
        }
        self._scores = {
            piece: round(score / _SCORE_UNIT)
            for piece, score in scores_by_piece.items()
        }

    @cached_property
    def _suffixes(self) -> dict[bytes, _SuffixState | None]:
        return {
            piece[:size]: None
            for piece in self._scores
            for size in range(len(piece) + 1)
        }

    def suffix_of(self, path: bytes) -> _SuffixState:
        """Return the state for the longest suffix of ``path`` that is a prefix of some piece."""
        while path not in self._suffixes:
            path = path[1:]
        if self._suffixes[path] is None:
            self._suffixes[path] = _SuffixState(self, path)
        return self._suffixes[path]

    def pieces_ending(self, path: bytes) -> tuple[tuple[int, int], ...]:
        """Return the length and score of each piece that is a suffix of ``path``."""
        suffixes = (path[start:] for start in range(len(path)))
        return tuple(
            (len(suffix), self._scores[suffix])
            for suffix in suffixes
            if suffix in self._scores
        )

    def forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the best (Viterbi) score at each terminal and the fewest tokens that achieve it."""
        height = int(trie.depths.max(initial=0)) + 1
        states = [self.suffix_of(b"")] * height
        scores = [0] * height
        counts = [0] * height
        node_scores = array("q")
        node_counts = array("q")
        neg_inf = -math.inf
        for depth, byte in zip(memoryview(trie.depths), memoryview(trie.signs)):
            state = states[depth] = states[depth - 1][byte]
            best_score, prefix_tokens = neg_inf, 0
            for length, score in state.endings:
                score += scores[depth - length]
                if score > best_score or (
                    score == best_score and counts[depth - length] < prefix_tokens
                ):
                    best_score = score
                    prefix_tokens = counts[depth - length]
            scores[depth], counts[depth] = best_score, prefix_tokens + 1
            node_scores.append(best_score)
            node_counts.append(prefix_tokens + 1)
        return (
            np.asarray(node_scores)[trie.terminals],
            np.asarray(node_counts)[trie.terminals],
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each text."""
        pretokens = pretokenize(texts)
        scores, counts = self.forward(Trie.of(pretokens.distinct))
        columns = (
            np.diff(pretokens.bounds),
            pretokens.sums(counts),
            pretokens.sums(scores) * _SCORE_UNIT,
        )
        return pa.StructArray.from_arrays(
            columns, ["n_pretokens", "n_tokens", "log_probability"]
        )


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability``.

    Texts are counted in full, without a shuffle, and in linear time even for a single very long
    word. Ties between equally likely segmentations go to the one with the fewest tokens. Null and
    empty texts have zero tokens. Duplicate rows and null ids get no special handling, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(UnigramModel(piece_scores))
    return_type = "n_pretokens bigint, n_tokens bigint, log_probability double"
    counts = map_texts(
        spark,
        lambda texts: broadcast_model.value.count(texts),
        return_type,
        _SLICE_BYTES,
    )
    return docs.select("doc_id", counts.alias("counted")).select("doc_id", "counted.*")


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in every document using a SentencePiece vocabulary."""
    scores = read_piece_scores(resolve_vocabulary_path(VOCABULARY_FILE, tokenizers))
    return count_tokens(read_corpus_table(spark, source), scores)
