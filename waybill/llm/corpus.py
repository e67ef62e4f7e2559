"""Corpus table schemas and shared helpers for document operators.

A *document* is any row with a ``doc_id`` and a ``text``. Operators read only those two columns, so
additional columns may have any name. Null text is treated as empty. Ids may be duplicated or null,
so operator results identify rows by the composite key of ``doc_id`` and ``text_hash``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.operators.joins import skew_safe_join
from waybill.schemas import to_struct_type
from waybill.sources.tables import table_location
from waybill.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string, answer string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``source`` and cast it to its schema, filling missing columns with null."""
    raw_df = spark.read.parquet(table_location(source, name))
    schema = to_struct_type(SCHEMAS[name])
    missing_cols = {
        column: F.lit(None) for column in schema.names if column not in raw_df.columns
    }
    typed_cols = (F.col(field.name).cast(field.dataType) for field in schema)
    return raw_df.withColumns(missing_cols).select(*typed_cols)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def row_identity() -> list[Column]:
    """Return ``doc_id``, ``text_hash`` and a ``row`` id that is stable once materialized."""
    return [F.col("doc_id"), text_hash(), F.monotonically_increasing_id().alias("row")]


def mark_canonical_rows(df: DataFrame, group_col: str, *order_by: Column) -> DataFrame:
    """Mark one canonical row per group, adding ``keep_id``, ``group_size`` and ``kept``.

    ``df`` must be materialized and contain the :func:`row_identity` columns. The canonical row is
    the first by ``order_by``, then by ``doc_id`` with nulls last. Groups are partially aggregated
    before the shuffle, and skewed groups are joined in blocks.
    """
    sort_key = F.struct(*order_by, F.isnull("doc_id"), "doc_id", "text_hash", "row")
    groups = df.groupBy(group_col).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("size")
    )
    joined = skew_safe_join(
        df, groups.filter(F.col("size") > 1), group_col, spread_by="row"
    )
    is_singleton = F.isnull("size")
    return joined.select(
        *(name for name in df.columns if name != "row"),
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (is_singleton | (F.col("row") == F.col("best.row"))).alias("kept"),
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    # Join on a struct for null safety: unlike columns, null struct fields compare as equal.
    key_col = _temp_column_name()
    join_keys = doc_keys.select(F.struct("doc_id", "text_hash").alias(key_col))
    return docs.join(join_keys, F.struct("doc_id", text_hash()) == F.col(key_col), how)


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` that match ``drop_keys`` on ``doc_id`` and ``text_hash``.

    ``docs`` is not shuffled if Spark can broadcast the keys; otherwise it is shuffled once.
    """
    return _join_on_document_key(docs, drop_keys, "left_anti")


def keep_canonical_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows kept by :func:`mark_canonical_rows`, dropping their duplicates."""
    key_flags = dedup_results.groupBy("doc_id", "text_hash").agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept")
    )
    drop_keys = materialize(key_flags.filter(~F.col("all_kept")))
    unique_docs = drop_documents(docs, drop_keys)
    duplicate_keys = drop_keys.filter("one_kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    rank_col = _temp_column_name()
    window = Window.partitionBy("doc_id", text_hash()).orderBy(
        F.struct("*").cast("string")
    )
    ranked = _join_on_document_key(docs, duplicate_keys, "left_semi").withColumn(
        rank_col, F.row_number().over(window)
    )
    return unique_docs.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
