"""Format conversations as training texts, with the spans on which the loss is taken.

A :class:`ChatTemplate` puts marks around each turn. Where a text itself holds such a mark, its
first sign is written as a character reference, so no speaker can forge a turn, and the original can
always be read back. Everything runs on built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.chat_layouts import LAYOUTS, Layout, parse_canonical_turns
from waybill.llm.expressions import let, switch
from waybill.operators.joins import skew_safe_join
from waybill.workspace import materialize

TURNS_PER_PART = 256
PART_KEYS = ("conv_id", "part", "is_whole")

_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing ``marks`` of each role, and the role whose texts are learnt.

    A turn of any other role has the three ``other_marks`` around its role and its text.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learnt_role: str = "assistant"

    def __post_init__(self):
        for mark in self._controls:
            prefix = any(
                other != mark and other.startswith(mark) for other in self._controls
            )
            if prefix or set(mark[1:]) & set(self._leads) or set(mark) & set("&#;"):
                raise ValueError(
                    f"the mark {mark!r} could arise from other marks or an escape"
                )
        if len({opening for opening, _ in self.marks.values()}) < len(self.marks):
            raise ValueError("each role needs an opening mark of its own")

    @property
    def _controls(self) -> list[str]:
        return sorted(
            {mark for pair in (*self.marks.values(), self.other_marks) for mark in pair}
        )

    @property
    def _leads(self) -> list[str]:
        """The signs that may be written as references. The ampersand must be restored last."""
        return [*sorted({mark[:1] for mark in self._controls}), "&"]

    def escape(self, text: Column) -> Column:
        """``text`` without any mark in it. Ordinary text stays as it is."""
        codes = "|".join(str(ord(lead)) for lead in self._leads)
        text = F.regexp_replace(text, f"&(?=#(?:{codes});)", "&#38;")
        for lead in self._leads[:-1]:
            rests = "|".join(
                re.escape(mark[1:]) for mark in self._controls if mark[0] == lead
            )
            text = F.regexp_replace(
                text, f"{re.escape(lead)}(?={rests})", f"&#{ord(lead)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        for lead in self._leads:
            text = F.replace(text, F.lit(f"&#{ord(lead)};"), F.lit(lead))
        return text

    def _marked(self, turn: Column) -> Column:
        before, between, after = map(F.lit, self.other_marks)
        opening, closing = (
            switch(
                turn["role"],
                {role: F.lit(pair[side]) for role, pair in self.marks.items()},
            )
            for side in (0, 1)
        )
        named = F.concat(before, self.escape(turn["role"]), between)
        return F.struct(
            F.coalesce(opening, named).alias("opening"),
            self.escape(turn["text"]).alias("body"),
            F.coalesce(closing, after).alias("closing"),
            (turn["role"] == self.learnt_role).alias("learnt"),
        )

    def render(self, turns: Column) -> Column:
        """The ``formatted`` text of ``turns``, and its ``loss_spans`` in code points from 0."""

        def append(so_far: Column, turn: Column) -> Column:
            start = so_far["end"] + F.length(turn["opening"])
            length = F.length(turn["body"])
            span = F.struct(start.alias("start"), length.alias("length"))
            spans = F.when(turn["learnt"], F.array_append(so_far["spans"], span))
            end = start + length + F.length(turn["closing"])
            return F.struct(
                end.alias("end"), spans.otherwise(so_far["spans"]).alias("spans")
            )

        def whole(marked: Column) -> Column:
            no_spans = (
                F.array().cast("array<struct<start: int, length: int>>").alias("spans")
            )
            spans = F.aggregate(
                marked, F.struct(F.lit(0).alias("end"), no_spans), append
            )["spans"]
            texts = F.transform(
                marked, lambda t: F.concat(t["opening"], t["body"], t["closing"])
            )
            return F.struct(
                F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
            )

        return let(F.transform(turns, lambda turn: self._marked(turn)), whole)

    def parse(self, formatted: Column) -> Column:
        """The turns that :meth:`render` made ``formatted`` of."""
        before, between, after = map(re.escape, self.other_marks)
        openings, closings = (
            "|".join(map(re.escape, side)) for side in zip(*self.marks.values())
        )
        pattern = (
            f"(?s)(?:({openings})|{before}(.*?){between})(.*?)(?:{closings}|{after})"
        )
        roles = {opening: F.lit(role) for role, (opening, _) in self.marks.items()}

        def read(turn: Column) -> Column:
            opening, name, body = (
                F.regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            role = F.coalesce(
                let(opening, lambda mark: switch(mark, roles)), self.unescape(name)
            )
            return F.struct(role.alias("role"), self.unescape(body).alias("text"))

        return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), read)

    def learnt_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The original text under each of the ``loss_spans``."""
        return F.transform(
            loss_spans,
            lambda s: self.unescape(F.substr(formatted, s["start"] + 1, s["length"])),
        )


def group_turns(rows: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Collect rows of ``conv_id``, ``turn``, ``role`` and ``text`` into lists of ``messages``.

    A conversation is gathered in parts of ``turns_per_part`` turn numbers, so however long it is,
    it neither fills a task nor a row. Its formatted parts, in the order of ``part``, are its whole
    formatted text; ``is_whole`` promises that a part is the only one. Null roles and texts become
    empty. Every row is a turn, even a repeated one; equal numbers are ordered by role and text, and
    null ones come last. Null ids belong together.
    """
    turn = F.col("turn").cast("bigint")
    empty = F.lit("")
    role, text = (
        F.coalesce(F.col(name).cast("string"), empty) for name in ("role", "text")
    )
    message = F.struct(role.alias("role"), text.alias("content")).alias("message")
    part = F.coalesce(F.floor(turn / turns_per_part), F.lit(2**63 - 1)).alias("part")
    in_order = F.sort_array(F.collect_list(F.struct(turn, message)))["message"]
    parts = rows.groupBy("conv_id", part).agg(in_order.alias("messages"))
    keys = rows.select("conv_id", part)
    continued = (
        keys.filter("part <> 0")
        .select("conv_id", F.lit(False).alias("is_whole"))
        .distinct()
    )
    marked = skew_safe_join(
        parts, materialize(continued), "conv_id", spread_by="part", like=keys
    )
    return marked.withColumn("is_whole", F.coalesce("is_whole", F.isnotnull("conv_id")))


def format_chats(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format the JSON in the column ``record``, whatever its layout, without a shuffle.

    Returns the ``keys``, ``fingerprint``, ``layout``, the ``formatted`` text and the ``loss_spans``
    that cover each learnt text once. A null text is an empty turn. A record without a known layout
    keeps its row, with nulls. Repeated rows stay repeated, and no rows give no rows.
    """
    converted = parse_canonical_turns(records, keys, layouts)
    rendered = converted.withColumn("turns", template.render(F.col("turns")))
    return rendered.select(*keys, "fingerprint", "layout", "turns.*")


def digest_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Digest what the formatted parts of each conversation say, to prove that nothing was lost.

    From :data:`PART_KEYS`, ``formatted`` and ``loss_spans`` alone, per ``conv_id``: ``n_turns``,
    ``turns_sha256`` (of each role and text, each followed by a line feed), ``loss_chars`` and
    ``loss_sha256`` (of the learnt texts) and ``formatted_chars``. A whole conversation is digested
    where it is. SHA-256 cannot be split, so the parts of any other do meet in one row here.
    """

    def listing(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    def digest_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    def digest(name: str) -> Column:
        own = digest_if(F.col("is_whole"), F.concat_ws("", name)).alias("text")
        in_order = F.sort_array(F.collect_list(F.struct("part", own)))["text"]
        return digest_if(~F.bool_and("is_whole"), F.concat_ws("", in_order))

    learnt = template.learnt_texts(F.col("formatted"), F.col("loss_spans"))
    parts = formatted.select(
        *PART_KEYS,
        F.transform(template.parse(F.col("formatted")), listing).alias("turns"),
        F.concat_ws("", learnt).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.array_size("turns")).alias("n_turns"),
        digest("turns").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        digest("loss").alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
