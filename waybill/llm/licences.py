"""Scan documents for licence notices and SPDX identifier tags.

One Aho-Corasick automaton finds all phrases and tags in a single pass over a text's words. A word
is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from waybill.llm.corpus import read_corpus_table
from waybill.llm.licence_expressions import (
    RestrictionLevel,
    LicenceTerms,
    evaluate_expression,
    tokenize_expression,
    extract_licence_ids,
    restriction_of,
)
from waybill.llm.tasks import map_texts
from waybill.llm.words import ASCII_NORMALIZATION_TABLE
from waybill.schemas import to_struct_type

# The three notices whose match counts and positions are reported, mapped to their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Names, URLs and opening phrases of common licences, mapped to their labels.
NOTICES = BASE_NOTICES | {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license 2": "apache-2",
    "apache org licenses license 2": "apache-2",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org licenses by nd": "cc-by-nd",
    "creativecommons org licenses by nc": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

_RESULT_SCHEMA = """struct<
    n_words: bigint,
    notices: array<struct<phrase: string, label: string, word: bigint>>,
    tags: array<struct<word: bigint, expression: string, valid: boolean, chosen: array<string>>>,
    labels: array<string>,
    restriction: string,
    score: double>"""
_SPDX_TAG_PATTERN = re.compile(
    rb"(?<![^ ])%s(?![^ ])" % SPDX_TAG.encode().replace(b" ", b" +")
)
_REST_OF_LINE_PATTERN = re.compile(rb"[ \t:=\"']*([^\r\n]*)")


class LicenceScanner:
    """Extracts licence terms from texts. ``notices`` maps phrases to their labels."""

    def __init__(self, notices: Mapping[str, str] = NOTICES):
        self._labels = dict(notices)
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, SPDX_TAG):
            words = phrase.encode().translate(ASCII_NORMALIZATION_TABLE).split()
            self._automaton.add_word(self._spaced(words), (phrase, len(words)))
        self._automaton.make_automaton()

    @staticmethod
    def _spaced(words: list[bytes]) -> str:
        """Join words with a space on both sides of each, decoding one character per byte."""
        return b" ".join([b"", *words, b""]).decode("latin-1")

    def _phrases(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield (start word index, exclusive end word index, phrase) for every match."""
        haystack = self._spaced(words)
        prev_offset = 0
        end_word = 0
        for offset, (phrase, num_words) in self._automaton.iter(haystack):
            end_word = end_word + haystack.count(" ", prev_offset, offset)
            prev_offset = offset
            yield end_word - num_words, end_word, phrase

    @staticmethod
    def _expressions(
        text: bytes, normalized: bytes
    ) -> Iterator[tuple[list[str], LicenceTerms]]:
        """Yield the tokens and terms after each SPDX tag, up to the end of line or the next tag."""
        tags = list(_SPDX_TAG_PATTERN.finditer(normalized))
        for tag, stop in zip(
            tags, [*(next_tag.start() for next_tag in tags[1:]), len(text)]
        ):
            tokens = tokenize_expression(
                _REST_OF_LINE_PATTERN.match(text, tag.end(), stop)[1].decode("latin-1")
            )
            try:
                yield tokens, evaluate_expression(tokens)
            except ValueError:
                yield tokens, LicenceTerms(RestrictionLevel.UNKNOWN, ())

    def scan(self, text: bytes) -> tuple:
        """Scan one UTF-8 text and return the fields described in :func:`scan_licences`."""
        normalized = text.translate(ASCII_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = sorted(self._phrases(words), key=lambda match: (match[0], -match[1]))
        notices, tags, labels, max_end = [], [], set(), 0
        for start, end, phrase in (match for match in matches if match[2] != SPDX_TAG):
            notices.append((phrase, self._labels[phrase], start))
            if end > max_end:
                labels.add(self._labels[phrase])
                max_end = end
        levels = set(map(restriction_of, labels))
        tag_starts = (start for start, _, phrase in matches if phrase == SPDX_TAG)
        for start, (tokens, terms) in zip(
            tag_starts, self._expressions(text, normalized)
        ):
            tags.append((start, " ".join(tokens), bool(terms.chosen), terms.chosen))
            labels.update(extract_licence_ids(tokens))
            levels.add(terms.restriction)
        # "All rights reserved" often precedes a licence, so it only applies if no licence is found.
        level = max(levels - {RestrictionLevel.PROPRIETARY} or levels, default=None)
        level_name, rank = (
            (None, 0) if level is None else (level.name.lower(), level + 1)
        )
        return (
            len(words),
            notices,
            tags,
            sorted(labels),
            level_name,
            rank / len(RestrictionLevel),
        )


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return each row's ``doc_id`` and the licences found in its full text, without a shuffle.

    ``notices`` lists every phrase match with its starting word index. ``tags`` lists every SPDX
    expression with the least restrictive licences that satisfy it; a malformed expression has
    ``valid`` set to false and counts as unknown. ``labels`` combines the licences from both,
    excluding phrases nested in a longer match. ``restriction`` is the strictest applicable level,
    and ``score`` is its rank scaled to a maximum of 1.

    Texts with no matches, including null or empty ones, get a null restriction and a score of 0.
    Duplicate rows and null ids are scanned like any other row. Empty input gives empty output.
    """
    scanner = LicenceScanner(notices)
    arrow_type = to_arrow_type(to_struct_type(_RESULT_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(scanner.scan, texts.cast(pa.large_binary()).to_pylist()), arrow_type
        )

    scanned_df = docs.select(
        "doc_id",
        map_texts(docs.sparkSession, scan_batch, _RESULT_SCHEMA).alias("found"),
    )
    return scanned_df.select("doc_id", "found.*")


def licence_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's base notice positions, licence labels and restriction level."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    scanned_df = scan_licences(read_corpus_table(spark, source)).withColumn(
        "base", base_notices
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("labels", "base.label")), ",").alias(
            "labels"
        ),
        "score",
        "restriction",
    )
