"""Find exact duplicate documents, ignoring whitespace, using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk is hashed to a 64-bit digest. The
digests are then checked for collisions: the distinct chunks, which are the only text ever shuffled,
are compared byte for byte, and different chunks with the same digest get variant numbers. A
document's *recipe* is the ordered list of these verified chunk identifiers, so equal recipes
guarantee equal texts, and grouping documents shuffles only eight bytes per chunk. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    mark_canonical_rows,
    keep_canonical_documents,
    read_corpus_table,
    row_identity,
    text_hash,
    text_or_empty,
)
from waybill.operators.joins import skew_safe_join
from waybill.workspace import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking and chunk hashing.

    Once a chunk reaches ``min_bytes``, it ends after the first anchor: a run of ``anchor_bytes``
    bytes that each hash to an odd number under a position-specific hash function. That takes about
    ``2 ** anchor_bytes`` more bytes, and chunks are capped at ``max_bytes``. Lowering
    ``digest_bits`` causes more hash collisions, which costs time but never changes the result.
    """

    min_bytes: int = 512
    max_bytes: int = 8192
    anchor_bytes: int = 9
    digest_bits: int = 64

    def _pattern(self) -> str:
        def build_byte_class(position: int) -> str:
            odd_hash_bytes = (
                b
                for b in range(256)
                if hashlib.sha256(bytes([position, b])).digest()[0] % 2
            )
            return "[" + "".join(f"\\x{byte:02x}" for byte in odd_hash_bytes) + "]"

        anchor = "".join(map(build_byte_class, range(self.anchor_bytes)))
        max_extra_bytes = self.max_bytes - self.min_bytes
        up_to_anchor = f".{{0,{max_extra_bytes - self.anchor_bytes}}}?{anchor}"
        return (
            f"(?s).{{1,{self.min_bytes}}}+(?:{up_to_anchor}|.{{0,{max_extra_bytes}}}+)"
        )

    def chunks(self, text: Column) -> Column:
        """Split the UTF-8 bytes of ``text`` into ordered chunks, as strings of one character per byte."""
        latin1_text = F.decode(text.cast("binary"), "ISO-8859-1")
        return F.regexp_extract_all(latin1_text, F.lit(self._pattern()), 0)

    def digest(self, chunk: Column) -> Column:
        """Return the hash of a chunk, without checking for collisions."""
        return F.shiftright(F.xxhash64(chunk), 64 - self.digest_bits)


def _text_without_whitespace() -> Column:
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", "")


def _find_hash_collisions(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the digests shared by different chunks. Each task shuffles each distinct chunk once."""
    chunks_df = docs.select(
        F.explode(config.chunks(_text_without_whitespace())).alias("chunk")
    ).distinct()
    digest_counts_df = chunks_df.groupBy(
        config.digest(F.col("chunk")).alias("digest")
    ).count()
    return digest_counts_df.filter(F.col("count") > 1).select("digest")


def _resolve_collision_variants(
    docs: DataFrame, collisions_df: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Return the position and variant number of each colliding chunk, grouped by document."""
    exploded_chunks = F.posexplode(config.chunks(_text_without_whitespace())).alias(
        "place", "chunk"
    )
    chunks_df = docs.select("doc_id", text_hash(), exploded_chunks)
    hashed_df = chunks_df.withColumn("digest", config.digest(F.col("chunk")))
    colliding_df = materialize(hashed_df.join(collisions_df, "digest", "left_semi"))
    variant_number = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants_df = (
        colliding_df.select("digest", "chunk")
        .distinct()
        .select("chunk", variant_number.alias("number"))
    )
    resolved_df = skew_safe_join(
        colliding_df, variants_df, "chunk", "inner", spread_by="doc_id"
    )
    return resolved_df.groupBy(F.struct("doc_id", "text_hash").alias("document")).agg(
        F.sort_array(F.collect_set(F.array("place", "number"))).alias("variants")
    )


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Materialize each row's identity columns, ``n_chars``, ``text_sha256`` and verified ``recipe``.

    A recipe contains the ordered chunk ``digests`` and ``variants``: a (position, variant number)
    pair for each chunk whose digest collides with that of a different chunk.
    """
    texts_df = docs.select(
        *row_identity(),
        F.length(text_or_empty()).alias("n_chars"),
        _text_without_whitespace().alias("text"),
    )
    digests = F.transform(
        config.chunks(F.col("text")), lambda chunk: config.digest(chunk)
    )
    empty_variants = F.array().cast("array<array<int>>")
    fingerprint_columns = {
        "text_sha256": F.sha2("text", 256),
        "recipe": F.struct(digests.alias("digests"), empty_variants.alias("variants")),
    }
    recipes_df = materialize(texts_df.withColumns(fingerprint_columns).drop("text"))
    collisions_df = materialize(_find_hash_collisions(docs, config))
    if collisions_df.isEmpty():
        return recipes_df
    join_condition = F.struct("doc_id", "text_hash") == F.col("document")
    joined_df = recipes_df.join(
        _resolve_collision_variants(docs, collisions_df, config), join_condition, "left"
    )
    verified_recipe = F.col("recipe").withField(
        "variants", F.coalesce("variants", empty_variants)
    )
    return materialize(
        joined_df.withColumn("recipe", verified_recipe).select(*recipes_df.columns)
    )


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns every row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of
    the text without whitespace) and ``text_hash``. The canonical row of a group is the one with the
    most characters, with ties broken by smallest id (nulls last); among identical rows, exactly one
    is kept. Null, empty and whitespace-only texts form a single group. Texts are never truncated.
    Empty input yields an empty result.
    """
    marked_df = mark_canonical_rows(
        build_chunk_recipes(docs, config), "recipe", -F.col("n_chars")
    )
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    return keep_canonical_documents(docs, find_exact_duplicates(docs, config))


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, source)).drop("text_hash")
