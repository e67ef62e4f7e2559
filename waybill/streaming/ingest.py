"""Load CSV extract files into the partitioned dataset as they arrive, each exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from waybill import files
from waybill.files import join_path
from waybill.functions import delivery
from waybill.functions.conditions import first_matching_label
from waybill.functions.numbers import total_cost, total_weight
from waybill.history.partitions import DATASET_SCHEMA
from waybill.plans.cleaning import defects
from waybill.schemas import SCHEMAS, build_schema
from waybill.sources import datasets
from waybill.sources.csv_extract import HEADER, OK, validate_lines
from waybill.sources.releases import release
from waybill.sources.tables import read_table
from waybill.streaming.replay import replay_tables
from waybill.streaming.runtime import MAX_BATCH_BYTES, start_foreach_batch
from waybill.workspace import resolve_output_folder

INGESTED_TABLE = "ingested_shipments"
QUARANTINE_TABLE = "quarantined_lines"
_INGESTED_SCHEMA = StructType(
    [*build_schema(file_name=StringType(), line_no=LongType()), *DATASET_SCHEMA]
)
_QUARANTINE_SCHEMA = StructType(
    [*SCHEMAS["shipment_extract"], *build_schema(reason=StringType())]
)


def read_text_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the text files that land in ``folder``.

    Large files are read in parallel splits, so ``line_no`` is unknown and always null.
    """
    lines = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES).text(folder)
    line_no = F.lit(None).cast("long").alias("line_no")
    return lines.select("_metadata.file_name", line_no, F.col("value").alias("line"))


def start_ingest(
    lines: DataFrame, carriers: DataFrame, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append the ``lines`` that parse and pass validation to the dataset, and quarantine the rest.

    Each line is parsed once. A batch's files for both outputs are published together. Retries are
    idempotent: a batch whose quarantine folder already exists writes nothing. The dataset is plain
    Parquet and can be compacted while the stream is stopped.
    """
    spark = lines.sparkSession
    reason = F.coalesce(F.nullif("outcome", F.lit(OK)), first_matching_label(defects()))

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        validated_df = validate_lines(batch_df, carriers, data_first=True).withColumn(
            "reason", reason
        )
        return validated_df.withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        )

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        valid_df = validated_df.filter(F.isnull("reason")).withColumns(
            delivery.shipment_calendar()
        )
        ingested_df = valid_df.select(*_INGESTED_SCHEMA.names)
        rejected_df = validated_df.filter(F.col("reason") != HEADER).select(
            *_QUARANTINE_SCHEMA.names
        )
        with release(
            spark, target, depth=datasets.PARTITION_FOLDER_DEPTH + 1
        ) as staging_path:
            if not files.exists(
                spark, join_path(target, QUARANTINE_TABLE, str(batch_id))
            ):
                datasets.write_partitions(
                    ingested_df, join_path(staging_path, INGESTED_TABLE)
                )
                datasets.write_unpartitioned(
                    rejected_df,
                    join_path(staging_path, QUARANTINE_TABLE, str(batch_id)),
                )

    for table_name in (INGESTED_TABLE, QUARANTINE_TABLE):
        files.make_folder(spark, join_path(target, table_name))
    return start_foreach_batch(
        lines, write_batch, target, "ingest", every, prepare=validate_batch
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Return the typed rows appended by :func:`start_ingest`."""
    return datasets.read_partitioned(
        spark, join_path(target, INGESTED_TABLE), _INGESTED_SCHEMA
    )


def read_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Return the lines rejected by :func:`start_ingest`, each with its ``reason``."""
    reader = spark.read.schema(_QUARANTINE_SCHEMA)
    return reader.parquet(join_path(target, QUARANTINE_TABLE), recursiveFileLookup=True)


def stream_extract_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored extract files into the dataset and return its totals per shipment date."""
    target = resolve_output_folder(spark, target, "ingest")
    job = partial(
        start_ingest, carriers=read_table(spark, source, "carriers"), target=target
    )
    # Files may arrive in any order, as long as no file is split across batches.
    replay_tables(
        spark,
        source,
        {"shipment_extract": F.hash("file_name")},
        target,
        job,
        stateful=False,
    )
    return (
        read_ingested(spark, target)
        .groupBy("shipment_date")
        .agg(
            F.count("*").alias("loaded_rows"),
            total_weight().alias("total_weight_kg"),
            total_cost().alias("total_shipping_cost"),
        )
    )
