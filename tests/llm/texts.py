"""Small test corpora and helpers. All texts, words and insults are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.llm.corpus import SCHEMAS
from waybill.schemas import to_struct_type

Row = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
WORDS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(*[_SYLLABLES] * size)
]
_CUMULATIVE_WORD_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(WORDS) + 3))
)

# Names that collide with the operators' output and temporary columns, plus two that need escaping.
CLASHING_COLUMNS = (
    *"score fingerprint kept keep_id group_size text_hash row recipe component count size".split(),
    *"best found counted labels length start ids sequence_id offset item_id document".split(),
    *(
        "weight",
        "toxic",
        "pseudonyms",
        "n_tokens",
        "_group",
        "_rank",
        "a.b",
        "back`tick",
    ),
)


def prose(seed: int, words: int = 80) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(
        random.Random(seed).choices(
            WORDS, cum_weights=_CUMULATIVE_WORD_WEIGHTS, k=words
        )
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "Ärger ÄRGER İstanbul é 日本語の文章。 \U0001f69a \x00\x1c <|endoftext|>"),
    (6, prose(6, 30_000)),
    (7, "x" * 20_000),
    (8, prose(8)),
    (8, prose(8)),
    (8, prose(9)),
    (9, prose(8)),
    (None, prose(8)),
    (None, prose(10)),
    (None, None),
    (-(2**63), "... !!! ???"),
    (2**63 - 1, "it's  two   spaces\n\nand 'll lines "),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row | str], parts: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) rows or auto-numbered texts, plus ``CLASHING_COLUMNS``."""
    pairs = [(i, row) if isinstance(row, str) else row for i, row in enumerate(rows)]
    columns = {
        "doc_id": [doc_id for doc_id, _ in pairs],
        "text": [text for _, text in pairs],
    }
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    extra_columns = (
        F.create_map(F.lit(1), F.lit(name)).alias(name) for name in CLASHING_COLUMNS
    )
    return spark.createDataFrame(table).coalesce(parts).select("*", *extra_columns)


def sort_null_safe(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df``, sorted with :func:`sort_null_safe`."""
    return sort_null_safe(df.select(*columns).collect())


def write_corpus(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(to_struct_type(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), directory / f"{name}.parquet"
        )
    return str(directory)


def read_stored_rows(
    source: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read columns from a Parquet table, defaulting to the documents' ``doc_id`` and ``text``."""
    table = pq.read_table(
        f"{source}/{table_name}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*table.to_pydict().values()))


def run_duckdb_query(
    query: str, source: str, table_name: str = "documents"
) -> pa.Table:
    """Run ``query`` in DuckDB against one table of ``source``."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{source}/{table_name}.parquet')"
        )
        return connection.sql(query).to_arrow_table()
