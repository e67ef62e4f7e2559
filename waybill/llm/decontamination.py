"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Every corpus passage is compared with the benchmark passages in a latent semantic space. This step
only generates candidates, and their number is not capped. A candidate is confirmed as a leak if the
surrounding text contains most of the item's words in order, or fewer of them plus its answer.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    drop_documents,
    read_corpus_table,
    text_hash,
    text_or_empty,
)
from waybill.llm.latent import PASSAGE_WORDS, CorpusFrequencies, LatentIndex, Passages
from waybill.llm.subsequences import SubsequenceMatcher, contains_phrase
from waybill.llm.tasks import flat_map_texts
from waybill.llm.words import tokenize_words
from waybill.workspace import materialize

# Items are split into sections of at most this many words to detect partial leaks of long items.
SECTION_WORDS = 256
# If an item has no answer, use this many trailing words: the part a model would have to complete.
CLOSING_WORDS = 4
# Maximum length of a paraphrase relative to the original item.
_MAX_SPAN_RATIO = 1.5
_LEAK_COLUMN_TYPES = {
    "item_id": "bigint",
    "cosine": "double",
    "common_words": "bigint",
    "common_share": "double",
    "answer_found": "boolean",
    "first_word": "bigint",
}


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and search settings for leak detection.

    A text leaks a section if it matches ``min_share`` of the section's words in order (at least
    eight words, or all of a shorter section), or if it contains the answer and matches
    ``min_share_with_answer``. At least ``min_words`` must match in either case, so shorter items
    never match a document. Candidates must reach ``min_cosine`` similarity in a latent space of
    ``rank`` dimensions, fitted on the benchmark and every corpus passage. The benchmark is processed
    in blocks of ``block_words`` words, which bounds the broadcast size.
    """

    min_share: float = 0.65
    min_share_with_answer: float = 0.45
    min_words: int = 5
    min_cosine: float = 0.27
    rank: int = 256
    block_words: int = 50_000

    def words_needed(self, section_size: int, answer_found: bool) -> int:
        """Return the number of words a text must share with a section of ``section_size`` words."""
        base_threshold = max(self.min_share * section_size, min(section_size, 8))
        threshold = (
            min(base_threshold, self.min_share_with_answer * section_size)
            if answer_found
            else base_threshold
        )
        return max(math.ceil(threshold), self.min_words)


class _Section(NamedTuple):
    item_id: int | None
    words: list[str]
    answer: list[str]


def _tokenize_texts(texts: Iterable[str]) -> list[list[str]]:
    tokenized = tokenize_words(pa.array(texts, pa.string()))
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    return [tokens[start:stop] for start, stop in itertools.pairwise(tokenized.bounds)]


def _iter_sections(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_Section]:
    raw_answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    answer = F.coalesce(raw_answer.cast("string"), F.lit("")).alias("answer")
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text"), answer
    )
    distinct_df = items_df.distinct()
    num_partitions = 1 + (distinct_df.agg(F.sum(F.length("text"))).first()[0] or 0) // (
        8 * config.block_words
    )
    sorted_df = distinct_df.orderBy(*items_df.columns).coalesce(num_partitions)
    for rows in itertools.batched(sorted_df.toLocalIterator(), 1000):
        ids, texts, answers = zip(*rows)
        for item_id, words, answer_words in zip(
            ids, _tokenize_texts(texts), _tokenize_texts(answers)
        ):
            num_sections = (
                -(-len(words) // SECTION_WORDS) if len(words) >= config.min_words else 0
            )
            for i in range(num_sections):
                section_words = words[
                    len(words)
                    * i
                    // num_sections : len(words)
                    * (i + 1)
                    // num_sections
                ]
                yield _Section(
                    item_id,
                    section_words,
                    answer_words or section_words[-CLOSING_WORDS:],
                )


def _batch_sections(
    sections: Iterable[_Section], block_words: int
) -> Iterator[list[_Section]]:
    block, word_count = [], 0
    for section in sections:
        block.append(section)
        word_count += len(section.words) + len(section.answer)
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
    if block:
        yield block


def _merge_regions(regions: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(regions):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _find_leak_evidence(
    words: list[str], section: _Section, config: LeakSearchConfig
) -> tuple | None:
    """Return (matched word count, answer found, span start) if ``words`` leak ``section``, else None."""
    size = len(section.words)
    min_matched = config.words_needed(size, answer_found=True)
    num_matched, span = SubsequenceMatcher(section.words).best_span(
        words, math.ceil(_MAX_SPAN_RATIO * size), min_matched
    )
    context = words[span.start : span.stop + PASSAGE_WORDS + len(section.answer)]
    has_answer = num_matched >= min_matched and contains_phrase(context, section.answer)
    return (
        (num_matched, has_answer, span.start)
        if num_matched >= config.words_needed(size, has_answer)
        else None
    )


def _find_leaks_in_batch(
    texts: pa.Array,
    index: LatentIndex,
    sections: list[_Section],
    config: LeakSearchConfig,
) -> Iterator[tuple]:
    passages = Passages.of(texts)
    candidates = defaultdict(list)
    for passage_idx, probe_idx, cosine in index.search(passages, config.min_cosine):
        candidates[passages.owners[passage_idx], index.owners[probe_idx]].append(
            (cosine, passages.starts[passage_idx], index.starts[probe_idx])
        )
    vocab, codes, bounds = passages.words
    for (text_idx, section_idx), hits in candidates.items():
        section, text_codes = (
            sections[section_idx],
            codes[bounds[text_idx] : bounds[text_idx + 1]],
        )
        size, cosine = len(section.words), max(hits)[0]
        regions = (
            (
                max(start - int(_MAX_SPAN_RATIO * (probe_start + PASSAGE_WORDS)), 0),
                start
                + int(_MAX_SPAN_RATIO * (size - probe_start))
                + 2 * PASSAGE_WORDS
                + len(section.answer),
            )
            for _, start, probe_start in hits
        )
        leaks = []
        for start, stop in _merge_regions(regions):
            if evidence := _find_leak_evidence(
                vocab.take(text_codes[start:stop]).to_pylist(), section, config
            ):
                leaks.append((*evidence[:2], start + evidence[2]))
        if leaks:
            num_matched, has_answer, first_word = max(leaks, key=lambda leak: leak[:2])
            yield text_idx, section.item_id, cosine, num_matched, num_matched / size, has_answer, first_word


def _search_block(
    docs: DataFrame,
    index: LatentIndex,
    sections: list[_Section],
    config: LeakSearchConfig,
) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast((index, sections))

    def search_batch(texts: pa.Array) -> list:
        rows = np.array(
            list(_find_leaks_in_batch(texts, *broadcast_block.value, config)), object
        )
        return rows.reshape(-1, 1 + len(_LEAK_COLUMN_TYPES)).T.tolist()

    schema = ", ".join(map(" ".join, _LEAK_COLUMN_TYPES.items()))
    return materialize(
        flat_map_texts(docs, ["doc_id", text_hash()], search_batch, schema)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per pair of a ``docs`` row and a benchmark item section that it leaks.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``,
    ``text_hash``, ``item_id``, ``cosine``, ``common_words``, ``common_share``, ``answer_found`` and
    ``first_word`` (the start of the matching span). Matching ignores case and punctuation. Texts are
    never truncated; null and empty texts on either side match nothing. Duplicate items are counted
    once, while duplicate documents are each reported. Null ids are preserved. If either input is
    empty, the result is empty.
    """
    null_columns = (
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in _LEAK_COLUMN_TYPES.items()
    )
    leak_dfs = [docs.select("doc_id", text_hash(), *null_columns).filter(F.lit(False))]
    frequencies = CorpusFrequencies.count(docs)
    for sections in _batch_sections(
        _iter_sections(benchmark, config), config.block_words
    ):
        texts = pa.array([" ".join(section.words) for section in sections])
        index = LatentIndex.build(texts, docs, frequencies, config.rank)
        leak_dfs.append(_search_block(docs, index, sections, config))
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, config))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag and the evidence for its most severe leak."""
    docs = read_corpus_table(spark, source)
    leaks_df = find_leaks(docs, read_corpus_table(spark, source, "benchmark"))
    cosine = F.round("cosine", 3).alias("cosine")
    evidence = F.struct("common_share", "answer_found", "item_id", cosine)
    worst_leaks_df = leaks_df.groupBy(
        F.struct("doc_id", "text_hash").alias("document")
    ).agg(F.max(evidence).alias("worst"))
    doc_keys_df = docs.select(F.struct("doc_id", text_hash()).alias("document"))
    return doc_keys_df.join(worst_leaks_df, "document", "left").select(
        "document.doc_id", F.isnotnull("worst").alias("contaminated"), "worst.*"
    )
