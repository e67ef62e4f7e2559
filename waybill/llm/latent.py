"""Latent semantic retrieval: find corpus passages that are similar to a set of query texts.

Passages are L2-normalised TF-IDF vectors. A randomised SVD (Halko, Martinsson and Tropp, "Finding
Structure with Randomness", 2011) of the query and corpus passages yields a low-rank basis, in
which a single matrix product compares a corpus passage with all query passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import text_or_empty
from waybill.llm.gram import CooEntries, multiply_gram, stored_gram
from waybill.llm.tasks import aggregate_array
from waybill.llm.words import (
    EncodedWords,
    expand_group_indices,
    tokenize_words,
    to_utf8_buffer,
)

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_HASH_BUCKET_BITS = 18
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_ROWS_PER_BLOCK = 256
# Each task stores its own partial sums, so larger tasks reduce total storage.
_PASSAGES_PER_TASK = 2_000_000
# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word to its bucket index in the frequency table."""
    data, offsets = to_utf8_buffer(words)
    lengths = np.diff(offsets)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
    hashes = np.add.reduceat(
        np.frombuffer(data, np.uint8) * powers[byte_positions], offsets[:-1]
    )
    return (
        (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 64 - _HASH_BUCKET_BITS
    ).astype(np.int64)


class Passages(NamedTuple):
    """Sliding-window passages with 50% overlap, each made of two consecutive rows of ``halves``.

    Each row of ``halves`` holds word codes, padded with -1 at the end of a text. For each passage,
    ``first`` is the index of its first half, ``owners`` the index of its source text, and
    ``starts`` its word offset in that text.
    """

    words: EncodedWords
    halves: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split ``texts`` into passages covering every word. Texts without words yield none."""
        words = tokenize_words(texts)
        word_counts = np.diff(words.bounds)
        half_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        text_idx, half_idx = expand_group_indices(half_counts)
        halves = np.full((len(text_idx), STRIDE), -1, np.int32)
        halves[
            np.arange(STRIDE) < (word_counts[text_idx] - half_idx * STRIDE)[:, None]
        ] = words.codes
        first = np.flatnonzero(half_idx < half_counts[text_idx] - 1)
        return cls(words, halves, first, text_idx[first], half_idx[first] * STRIDE)

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term counts as (passage, word code, count) arrays, sorted by passage and code."""
        codes = np.sort(
            np.hstack([self.halves[self.first], self.halves[self.first + 1]]), axis=1
        )
        is_run_start = np.ones(codes.shape, bool)
        is_run_start[:, 1:] = codes[:, 1:] != codes[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=codes.size)
        terms = codes.ravel()[run_starts]
        is_word = terms >= 0
        return run_starts[is_word] // PASSAGE_WORDS, terms[is_word], counts[is_word]


class CorpusFrequencies(NamedTuple):
    """A corpus's passage count and the passage-level IDF of each hash bucket."""

    passages: int
    idf: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame) -> CorpusFrequencies:
        """Compute the passage count and IDF over all passages of ``docs``."""

        def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            passages = Passages.of(batch["text"])
            vocabulary = passages.words.distinct
            doc_freq = np.bincount(passages.term_counts()[1], minlength=len(vocabulary))
            counts[:-1] += np.bincount(
                _hash_buckets(vocabulary), doc_freq, 2**_HASH_BUCKET_BITS
            )
            counts[-1] += len(passages.first)

        counts = aggregate_array(
            docs.select(text_or_empty().alias("text")),
            accumulate,
            (2**_HASH_BUCKET_BITS + 1,),
        )
        doc_freq = np.minimum(counts[:-1], counts[-1])
        idf = 1 + np.log((1 + counts[-1]) / (1 + doc_freq))
        return cls(int(counts[-1]), idf.astype(np.float32))

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the IDF of each word."""
        return self.idf[_hash_buckets(words)]

    def weigh(
        self, passages: Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, word codes and values of the TF-IDF entries, and each row's L2 norm."""
        rows, codes, counts = passages.term_counts()
        values = counts * self.of(passages.words.distinct)[codes]
        return (
            rows,
            codes,
            values,
            np.sqrt(np.bincount(rows, values**2, len(passages.first))),
        )


def lookup_term_indices(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each word's index in ``terms`` (-1 if absent), plus a final -1 for the padding code."""
    return np.append(pc.index_in(words, terms).fill_null(-1).to_numpy(), -1)


def _normalized_tfidf_entries(
    passages: Passages, frequencies: CorpusFrequencies, terms: pa.Array
) -> CooEntries:
    """Return the COO entries of the L2-normalised TF-IDF rows, restricted to ``terms``."""
    rows, codes, values, norms = frequencies.weigh(passages)
    columns = lookup_term_indices(passages.words.distinct, terms)[codes]
    in_vocab = np.flatnonzero(columns >= 0)
    return rows[in_vocab], columns[in_vocab], values[in_vocab] / norms[rows[in_vocab]]


def _iter_tfidf_blocks(
    passages: Passages, frequencies: CorpusFrequencies, terms: pa.Array
):
    """Yield the L2-normalised TF-IDF rows in small batches of (term indices, dense block)."""
    rows, columns, values = _normalized_tfidf_entries(passages, frequencies, terms)
    for start in range(0, len(passages.first), _ROWS_PER_BLOCK):
        stop = min(start + _ROWS_PER_BLOCK, len(passages.first))
        entries = slice(*np.searchsorted(rows, [start, stop]))
        term_idx, block_columns = np.unique(columns[entries], return_inverse=True)
        block = np.zeros((stop - start, len(term_idx)), np.float32)
        block[rows[entries] - start, block_columns] = values[entries]
        yield term_idx, block


def randomised_svd(
    texts: DataFrame, frequencies: CorpusFrequencies, terms: pa.Array, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the TF-IDF matrix of ``texts``.

    The matrix has one column per term and one row per passage, scaled by the square root of its
    ``weight``. It is never collected: a single pass over the texts stores partial Gram matrices,
    tasks multiply those, and only the products are summed.
    """
    sc = texts.sparkSession.sparkContext
    # Most products involve the most frequent terms, and the first columns are the cheapest to sum.
    frequency_order = np.argsort(frequencies.of(terms), kind="stable")
    vocab_broadcast = sc.broadcast((frequencies, terms.take(frequency_order)))

    def compute_weighted_entries(batch: pa.RecordBatch) -> CooEntries:
        passages = Passages.of(batch["text"])
        rows, columns, values = _normalized_tfidf_entries(
            passages, *vocab_broadcast.value
        )
        return (
            rows,
            columns,
            values * np.sqrt(batch["weight"].to_numpy())[passages.owners][rows],
        )

    shape = len(terms), min(rank + _OVERSAMPLING, len(terms))
    subspace = np.random.default_rng(0).standard_normal(shape, np.float32)[
        frequency_order
    ]
    num_partitions = max(
        sc.defaultParallelism, frequencies.passages // _PASSAGES_PER_TASK
    )
    with stored_gram(
        texts.coalesce(num_partitions), compute_weighted_entries
    ) as partial_grams:
        gram = partial_grams.coalesce(num_partitions)
        for _ in range(_POWER_ITERATIONS):
            subspace, _ = np.linalg.qr(multiply_gram(gram, subspace))
        eigenvalues, eigenvectors = np.linalg.eigh(
            subspace.T @ multiply_gram(gram, subspace)
        )
    subspace = subspace[np.argsort(frequency_order)]
    return (
        np.sqrt(eigenvalues[::-1][:rank].clip(0)),
        subspace @ eigenvectors[:, ::-1][:, :rank],
    )


class LatentIndex(NamedTuple):
    """A latent-space index of query passages (probes) to match against a corpus.

    ``embedding`` has one row per term plus a final row of zeros. Each row of ``probes`` is scaled
    so that its dot product with a normalised passage estimates their cosine similarity, and is 1
    for an exact copy. The probes' sparse TF-IDF is also stored, as sorted ``cells`` (probe and term
    index packed into one key) and ``values``. ``shares`` is the expected cosine similarity of a
    probe to a passage that contains a copy of it and is otherwise filled with other words.
    """

    frequencies: CorpusFrequencies
    terms: pa.Array
    embedding: np.ndarray
    probes: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    shares: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(
        cls, texts: pa.Array, docs: DataFrame, frequencies: CorpusFrequencies, rank: int
    ) -> LatentIndex:
        """Fit the latent space on the passages of ``texts`` and ``docs``, with equal total weights.

        The vocabulary is limited to the words of ``texts``, since no other word contributes to a
        dot product with a probe.
        """
        passages = Passages.of(texts)
        terms = passages.words.distinct
        num_probes = len(passages.first)
        query_df = docs.sparkSession.createDataFrame(
            pa.table({"text": texts})
        ).coalesce(1)
        weight = F.lit(1 / max(frequencies.passages, 1)).alias("weight")
        corpus_df = docs.select(text_or_empty().alias("text"), weight)
        training_df = corpus_df.union(
            query_df.withColumn("weight", F.lit(1 / num_probes))
        )
        singular_values, basis = randomised_svd(training_df, frequencies, terms, rank)

        blocks = _iter_tfidf_blocks(passages, frequencies, terms)
        projections = np.vstack([block @ basis[term_idx] for term_idx, block in blocks])
        # The top components are common to all passages, so whiten to keep them from dominating.
        whitened = projections / np.maximum(singular_values**2, 1 / num_probes)
        probes = whitened / (whitened * projections).sum(axis=1, keepdims=True).clip(
            1e-12
        )

        idf = frequencies.of(terms)
        rows, codes, values, norms = frequencies.weigh(passages)
        remaining_words = (
            np.diff(passages.words.bounds)[passages.owners] - passages.starts
        )
        return cls(
            frequencies,
            terms,
            embedding=np.pad(basis * idf[:, None], [(0, 1), (0, 0)]),
            probes=probes,
            cells=rows << 32 | codes,
            values=idf[codes] * values / norms[rows],
            shares=np.sqrt(np.minimum(remaining_words / PASSAGE_WORDS, 1)).astype(
                np.float32
            ),
            owners=passages.owners,
            starts=passages.starts,
        )

    def _embed(self, halves: np.ndarray) -> np.ndarray:
        """Return the latent vector for each pair of consecutive rows of term indices."""
        sums = self.embedding[halves[:, 0]]
        for term_idx in halves.T[1:]:
            sums += self.embedding[term_idx]
        return sums[:-1] + sums[1:]

    def _exact_products(
        self, term_idx: np.ndarray, probe_idx: np.ndarray
    ) -> np.ndarray:
        """Return the TF-IDF dot product of each row of term indices with its normalised probe."""
        keys = probe_idx[:, None] << 32 | term_idx
        positions = np.searchsorted(self.cells[:-1], keys)
        return (self.values[positions] * (self.cells[positions] == keys)).sum(axis=1)

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, probe, cosine) for pairs reaching ``min_cosine`` times the probe's share.

        Candidates are found by cosine similarity in the latent space, then verified against the
        exact TF-IDF cosine similarity.
        """
        *_, norms = self.frequencies.weigh(passages)
        halves = lookup_term_indices(passages.words.distinct, self.terms)[
            passages.halves
        ]
        thresholds = min_cosine * self.shares
        scaled_probes = np.ascontiguousarray((self.probes / thresholds[:, None]).T)
        for start in range(0, len(norms), _ROWS_PER_BLOCK):
            first = passages.first[start : start + _ROWS_PER_BLOCK]
            block_norms = norms[start : start + _ROWS_PER_BLOCK].astype(np.float32)
            products = (
                self._embed(halves[first[0] : first[-1] + 2])[first - first[0]]
                @ scaled_probes
            )
            rows, probe_idx = np.divmod(
                np.flatnonzero(products >= block_norms[:, None]), len(thresholds)
            )
            term_idx = np.hstack([halves[first[rows]], halves[first[rows] + 1]])
            cosines = self._exact_products(term_idx, probe_idx) / block_norms[rows]
            is_match = cosines >= thresholds[probe_idx]
            yield from zip(
                start + rows[is_match],
                probe_idx[is_match],
                cosines[is_match].clip(max=1).tolist(),
            )
