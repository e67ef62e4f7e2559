"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions.

A card number maps to another valid card number and a date to another date, so the text still reads
naturally. Pseudonyms are deterministic given the value and the key, so equal values stay linkable
across documents and runs without a lookup table or a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_corpus_table, text_or_empty
from waybill.llm.expressions import let, exclusive_scan, switch
from waybill.llm.feistel import all_in_range, permute
from waybill.llm.personal_formats import PII_FORMATS, PiiFormat

SECRET_CONFIG_KEY = "spark.waybill.pseudonyms.secret"

_DEMO_KEY = "a public key for trials"
# A match must not be part of a longer word or number, but a date may be followed by a time.
_BEFORE = r"(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"

_log = logging.getLogger(__name__)


def _parse_value(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Parse ``value`` with the first valid format into ``number`` (its index), ``kind``, ``cells``."""

    def try_parse(index: int, fmt: PiiFormat) -> Column:
        def struct_if_valid(cells: Column) -> Column:
            format_fields = F.lit(str(index)).alias("number"), F.lit(fmt.kind).alias(
                "kind"
            )
            return F.when(
                all_in_range(cells), F.struct(*format_fields, cells.alias("cells"))
            )

        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), let(fmt.cells(value), struct_if_valid)
        )

    return F.coalesce(*(try_parse(index, fmt) for index, fmt in enumerate(formats)))


def _format_value(
    value: Column, parsed: Column, permuted: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Rewrite ``value`` in its ``parsed`` format, replacing its cells with ``permuted``."""

    def apply_format(new: Column) -> Column:
        branches = {
            str(index): fmt.written(value, new) for index, fmt in enumerate(formats)
        }
        return switch(parsed["number"], branches)

    return let(permuted, apply_format)


def _build_candidates(
    values: Column, segments: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Zip each text segment (``piece``) with the ``value`` starting there and its parse result."""

    def build_candidate(value: Column, segment: Column) -> Column:
        parsed = _parse_value(value, formats).alias("reading")
        return F.struct(value.alias("value"), segment.alias("piece"), parsed)

    return F.zip_with(values, segments, build_candidate)


def _build_replacements(
    candidates: Column, key: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return each candidate's ``kind``, its ``pseudonym`` if selected, and the ``rest`` of its segment.

    A value may extend into later segments. A valid value is selected unless an earlier selected
    value overlaps it.
    """

    def is_selected(candidate: Column, overlap: Column) -> Column:
        return (overlap == 0) & candidate["reading"].isNotNull()

    def consumed_length(candidate: Column, overlap: Column) -> Column:
        value_length = F.length(candidate["value"])
        return F.when(is_selected(candidate, overlap), value_length).otherwise(overlap)

    def next_overlap(overlap: Column, candidate: Column) -> Column:
        return F.greatest(
            consumed_length(candidate, overlap) - F.length(candidate["piece"]), F.lit(0)
        )

    def build_edit(candidate: Column, overlap: Column) -> Column:
        parsed = candidate["reading"]
        permuted = permute(parsed["cells"], key, parsed["kind"])
        pseudonym = _format_value(candidate["value"], parsed, permuted, formats)
        return F.struct(
            parsed["kind"].alias("kind"),
            F.when(is_selected(candidate, overlap), pseudonym).alias("pseudonym"),
            F.substr(candidate["piece"], consumed_length(candidate, overlap) + 1).alias(
                "rest"
            ),
        )

    return let(
        candidates,
        lambda items: F.zip_with(
            items, exclusive_scan(items, F.lit(0), next_overlap), build_edit
        ),
    )


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Return each row's ``doc_id``, its pseudonymised ``text`` and the ``pseudonyms`` inserted.

    The default formats are card numbers (Luhn), IBANs (mod 97), social security numbers, phone
    numbers, IPv4 addresses, valid dates from 1700 to 2099, and the local part of email addresses.
    When valid values overlap, the leftmost is replaced. Matches that fail validation are left
    unchanged, like all other text, and do not prevent a valid value starting inside them from being
    replaced. Texts are never truncated, and null and empty texts are preserved. Duplicate rows and
    null ids get no special handling, extra columns are ignored, and empty input gives empty output.

    Anyone with ``key`` can reverse a replacement with :func:`reverse_pseudonym`. A hash of the key
    appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    start_pattern = f"{_BEFORE}(?=({'|'.join(fmt.pattern for fmt in formats)}){_AFTER})"
    matches = F.regexp_extract_all(text_or_empty(), F.lit(start_pattern), 1).alias(
        "found"
    )
    # Prepend a space so that split keeps the segment before the first match even when it is empty.
    padded_segments = F.split(F.concat(F.lit(" "), "text"), start_pattern)
    segments = F.transform(
        padded_segments,
        lambda segment, index: F.substr(segment, (index == 0).cast("int") + 1),
    )
    edits = _build_replacements(
        _build_candidates(F.array_prepend("found", ""), segments, formats), key, formats
    )
    has_candidates = F.size("found") > 0
    matches_df = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), matches
    )
    edits_df = matches_df.withColumn(
        "edits", F.when(has_candidates, edits).otherwise(F.array())
    )
    parts = F.transform(
        "edits", lambda edit: F.concat_ws("", edit["pseudonym"], edit["rest"])
    )
    applied_edits = F.filter("edits", lambda edit: edit["pseudonym"].isNotNull())
    return edits_df.select(
        "doc_id",
        F.when(has_candidates, F.concat_ws("", parts))
        .otherwise(F.col("text"))
        .alias("text"),
        F.transform(applied_edits, lambda edit: edit.dropFields("rest")).alias(
            "pseudonyms"
        ),
    )


def reverse_pseudonym(
    pseudonym: Column, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Recover the original value of ``pseudonym`` using ``key``, or null if no format validates it.

    A recovered date may gain a leading zero or a full month name. Slash-separated dates are parsed
    month-first where possible, so a day-first pseudonym such as 03/04/1890 must be passed as
    03.04.1890.
    """

    def invert(parsed: Column) -> Column:
        original_numbers = permute(parsed["cells"], key, parsed["kind"], inverse=True)
        return F.when(
            parsed.isNotNull(),
            _format_value(pseudonym, parsed, original_numbers, formats),
        )

    return let(_parse_value(pseudonym, formats), invert)


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymise every document using the key configured in :data:`SECRET_CONFIG_KEY`."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    pseudonymised_df = pseudonymise(read_corpus_table(spark, source), key or _DEMO_KEY)
    return pseudonymised_df.withColumn(
        "n_pseudonyms", F.size("pseudonyms").cast("bigint")
    )
