"""Convert chat records of many layouts into canonical turns, by the fingerprints of their schemas.

A record is JSON. Its *paths* name its nested fields, such as ``messages[].role``, and its
*fingerprint* is a hash of those paths that any layout reads, so the order of fields and any further
metadata play no part. The fingerprint selects a :class:`Layout`, which declares where the turns
are. A new layout is one more declaration. Everything runs on built-in functions.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.expressions import switch

_TURNS_TYPE = "array<struct<role: string, text: string>>"
# Without this, the JSON parser gives up on a text of more than twenty million characters.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def _extract_variant(node: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(node, f"$.{path}" if path else "$", kind)


def _make_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class Field:
    """One turn of ``role`` at ``path``. An ``optional`` one is no turn if it is absent or null.

    The text at ``addition``, if there is any, follows after a blank line.
    """

    role: str
    path: str
    optional: bool = False
    addition: str | None = None

    def shapes(self) -> list[set[str]]:
        """The sets of paths that a record may have for this part."""
        added = [{self.path, self.addition}] if self.addition else []
        return [{self.path}, *added, *([set()] if self.optional else [])]

    def turns(self, record: Column) -> Column:
        """This part's turns in ``record``."""
        text = _extract_variant(record, self.path)
        added = (
            [F.nullif(_extract_variant(record, self.addition), F.lit(""))]
            if self.addition
            else []
        )
        turn = _make_turn(F.lit(self.role), F.concat_ws("\n\n", text, *added))
        return F.when(text.isNull() & F.lit(self.optional), F.array()).otherwise(
            F.array(turn)
        )


@dataclass(frozen=True)
class Messages:
    """A list at ``path``, whose elements have a role at ``role`` and a text at ``text``.

    ``text`` may itself lead through a list, as ``content[].text`` does; the texts are then joined.
    ``roles`` renames roles, and others stay as they are.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """The sets of paths that a record may have for this part."""
        return [{f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}]

    def turns(self, record: Column) -> Column:
        """This part's turns in ``record``."""
        return F.transform(
            _extract_variant(record, self.path, "array<variant>"),
            lambda message: _make_turn(self._role_of(message), self._text_of(message)),
        )

    def _role_of(self, message: Column) -> Column:
        given = _extract_variant(message, self.role)
        names = F.create_map(*map(F.lit, itertools.chain(*self.roles.items())))
        return (
            F.coalesce(F.try_element_at(names, given), given) if self.roles else given
        )

    def _text_of(self, message: Column) -> Column:
        outer, listed, inner = self.text.partition("[]")
        if not listed:
            return _extract_variant(message, outer)
        blocks = _extract_variant(message, outer, "array<variant>")
        return F.concat_ws(
            "",
            F.transform(
                blocks, lambda block: _extract_variant(block, inner.lstrip("."))
            ),
        )


@dataclass(frozen=True)
class Layout:
    """A named way to store a conversation: the turns of its ``parts``, one after the other."""

    name: str
    parts: Sequence[Field | Messages]

    def shapes(self) -> list[list[str]]:
        """Each sorted list of paths that a record of this layout may have."""
        choices = itertools.product(*(part.shapes() for part in self.parts))
        return [sorted(set().union(*choice)) for choice in choices]

    def turns(self, record: Column) -> Column:
        """The canonical turns of ``record``."""
        return F.concat(*(part.turns(record).cast(_TURNS_TYPE) for part in self.parts))


_SYSTEM_FIELD = Field("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# The layouts in which public instruction and chat datasets are commonly stored.
LAYOUTS = (
    Layout(
        "prompt_completion",
        [_SYSTEM_FIELD, Field("user", "prompt"), Field("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM_FIELD, Field("user", "prompt"), Field("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [_SYSTEM_FIELD, Field("user", "question"), Field("assistant", "answer")],
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM_FIELD,
            Field("user", "instruction", addition="input"),
            Field("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM_FIELD,
            Field("user", "instruction", addition="context"),
            Field("assistant", "response"),
        ],
    ),
    Layout("messages", [_SYSTEM_FIELD, Messages("messages", "role", "content")]),
    Layout(
        "message_blocks",
        [_SYSTEM_FIELD, Messages("messages", "role", "content[].text")],
    ),
    Layout(
        "speakers",
        [_SYSTEM_FIELD, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout("dialog", [Messages("dialog.turns", "author.role", "content.parts[]")]),
)


def _expand_children(entry: Column) -> Column:
    """An object's fields or a list's elements, each with its path; anything else, as a leaf."""

    def under(step: Column, node: Column) -> Column:
        return F.struct(F.concat(entry["path"], step).alias("path"), node.alias("node"))

    fields = F.map_entries(_extract_variant(entry["node"], "", "map<string, variant>"))
    return F.coalesce(
        F.transform(
            fields, lambda each: under(F.concat(F.lit("."), each["key"]), each["value"])
        ),
        F.transform(
            _extract_variant(entry["node"], "", "array<variant>"),
            lambda n: under(F.lit("[]"), n),
        ),
        F.array(under(F.lit(""), F.lit(None).cast("variant"))),
    )


def field_paths(record: Column, depth: int) -> Column:
    """The sorted, distinct paths to the leaves of the variant ``record``, down to ``depth``."""
    root = F.array(F.struct(F.lit("").alias("path"), record.alias("node")))
    leaves = F.aggregate(
        F.sequence(F.lit(1), F.lit(depth)),
        root,
        lambda level, _: F.flatten(F.transform(level, _expand_children)),
    )
    paths = F.transform(
        F.array_distinct(leaves["path"]), lambda p: F.regexp_replace(p, r"^\.", "")
    )
    return F.sort_array(paths)


def parse_canonical_turns(
    records: DataFrame, keys: Sequence[str], layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Read the JSON text in the column ``record``, row by row and without a shuffle.

    Returns the ``keys`` and no other given column, then ``paths``, ``fingerprint``, ``layout`` and
    ``turns`` (each a ``role`` and a ``text``, empty where null). A record that is null, is no JSON,
    exceeds the 128 MB of a variant, has no turns or mixes the fields of several layouts is not
    guessed at: it keeps its row, with a null layout and null turns. Repeated rows stay repeated,
    and no rows give no rows.
    """
    shapes = [
        (tuple(shape), layout.name) for layout in layouts for shape in layout.shapes()
    ]
    if len(dict(shapes)) < len(shapes):
        raise ValueError(
            "two layouts have the same fields, so no fingerprint tells them apart"
        )
    known = sorted({path for shape, _ in shapes for path in shape})
    depth = 2 + max(path.count(".") + path.count("[]") for path in known)
    entries = ((F.xxhash64(F.lit(list(shape))), F.lit(name)) for shape, name in shapes)
    by_fingerprint = F.create_map(*itertools.chain(*entries))

    record = F.col("record")
    readers = {layout.name: layout.turns(record) for layout in layouts}
    parsed = F.from_json(record.cast("string"), "variant", _UNLIMITED_STRING_OPTIONS)
    return (
        records.select(*keys, parsed.alias("record"))
        .withColumn("paths", field_paths(record, depth))
        .withColumn(
            "fingerprint", F.xxhash64(F.filter("paths", lambda path: path.isin(known)))
        )
        .withColumn("layout", F.try_element_at(by_fingerprint, "fingerprint"))
        .withColumn("turns", switch(F.col("layout"), readers))
        .drop("record")
    )


def count_records_by_schema(converted: DataFrame) -> DataFrame:
    """The ``records`` of :func:`canonical_turns` per schema, to see which still lack a layout."""
    return converted.groupBy("fingerprint", "layout", "paths").agg(
        F.count("*").alias("records")
    )
