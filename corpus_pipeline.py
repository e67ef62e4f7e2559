"""Turn a raw corpus into packed training sequences.

Toxic documents are dropped first, then exact duplicates, near duplicates and documents contaminated
by the benchmark. The rest are tokenized and packed. Each stage is checkpointed as Parquet in the
shared folder and read back by the next, so losing an executor recomputes at most part of one stage.

The four filters return a subset of their input rows, unchanged and with all columns. Null text is
treated as empty, so null, empty and blank texts are deduplicated to one row, as are repeated rows.
Rows with a null id are processed normally but rank last in ties. Empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from waybill.files import ManagedFolder, join_path
from waybill.llm.corpus import read_corpus_table
from waybill.llm.decontamination import drop_contaminated
from waybill.llm.exact_dedup import drop_exact_duplicates
from waybill.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_and_chunk,
    ids_checksum,
    pack_chunks,
)
from waybill.llm.simhash import drop_near_duplicates
from waybill.llm.toxicity import drop_toxic, train_on_source
from waybill.llm.vocabularies import resolve_vocabulary_path
from waybill.session import build_session
from waybill.sources.datasets import write_unpartitioned
from waybill.workspace import get_shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_on_source(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, verbatim or paraphrased."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    chunks_df = tokenize_and_chunk(docs, resolve_vocabulary_path(TOKENIZER_FILE))
    return pack_chunks(chunks_df.select("*", ids_checksum())).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the documents in ``sf_dir``.

    Each checkpoint is deleted once the next is written. The last is deleted on application exit.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(spark, get_shared_folder(spark), f"waybill-{name}")
        folder.discard_at_exit()
        docs = write_unpartitioned(
            stage(spark, docs, sf_dir), join_path(folder.location, "rows")
        )
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per padded sequence."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    args = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), args.source)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
