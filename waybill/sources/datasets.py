"""Published Parquet outputs: plain tables, and shipments partitioned by region, year and month."""

from __future__ import annotations

from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waybill import files
from waybill.session import defaulting
from waybill.sources.releases import replacing

REGION_COLUMN = "destination_region"
PARTITION_COLUMNS = (REGION_COLUMN, "shipment_year", "shipment_month")
# Depth of a leaf (month) partition directory below the target directory containing the dataset.
PARTITION_FOLDER_DEPTH = 1 + len(PARTITION_COLUMNS)
MAX_ROWS_PER_FILE = 10_000_000
MAX_OPEN_FILES = 32

# The region is free text and may be invalid as a directory name: too long, containing a NUL, or
# reserved by Spark or Hadoop. Such regions use their SHA-256 digest as the partition value, and
# the original value is stored in LONG_REGION_COLUMN, which is null for all other rows.
LONG_REGION_COLUMN = "long_destination_region"
_DIGEST_PREFIX = "sha256-"
_MAX_NAME_BYTES = 255 - len(REGION_COLUMN) - len("=")
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_RESERVED_NAMES_PATTERN = r"\x00|\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z"


def read_with_schema_of(df: DataFrame, location: str) -> DataFrame:
    """Read the Parquet table at ``location`` using the schema of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_unpartitioned(df: DataFrame, location: str) -> DataFrame:
    """Write a Parquet table to a new ``location`` and read it back."""
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(location)
    return read_with_schema_of(df, location)


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` via a staged write and read it back."""
    with replacing(df.sparkSession, location) as staging_path:
        write_unpartitioned(df, staging_path)
    return read_with_schema_of(df, location)


def publish_table(df: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir`` with ``df`` and register it as a temp view."""
    published_df = overwrite_table(df, files.join_path(output_dir, name))
    published_df.createOrReplaceTempView(name)
    return published_df


def _is_invalid_partition_value(region: Column) -> Column:
    escaped_bytes = F.octet_length(region) + 2 * F.regexp_count(
        region, F.lit(_ESCAPED_CHARS_PATTERN)
    )
    might_be_too_long = 3 * F.octet_length(region) > _MAX_NAME_BYTES
    might_be_reserved = region.endswith("_") | region.contains("\x00")
    return (might_be_too_long & (escaped_bytes > _MAX_NAME_BYTES)) | (
        might_be_reserved & region.rlike(_RESERVED_NAMES_PATTERN)
    )


def region_partition_value(region: Column) -> Column:
    """Return the partition value for a region. An empty string maps to null."""
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(region, 256))
    return F.when(_is_invalid_partition_value(region), digest).otherwise(
        F.nullif(region, F.lit(""))
    )


def to_storage_format(df: DataFrame) -> DataFrame:
    """Encode the region as a partition value, keeping hashed regions in ``LONG_REGION_COLUMN``."""
    region = F.col(REGION_COLUMN)
    return df.withColumns(
        {
            LONG_REGION_COLUMN: F.when(_is_invalid_partition_value(region), region),
            REGION_COLUMN: region_partition_value(region),
        }
    )


def cluster_for_write(filed: DataFrame) -> DataFrame:
    """Cluster rows by the partition columns to avoid writing many small files.

    Uses a rebalance rather than a repartition so that Spark splits skewed partitions across tasks.
    """
    return filed.hint("rebalance", *PARTITION_COLUMNS)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tasks keep one file open per output partition instead of sorting first.

    Spark falls back to sorting the remaining rows once a task has ``MAX_OPEN_FILES`` files open.
    """
    return defaulting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def write_partitions(df: DataFrame, location: str, clustered: bool = False) -> None:
    """Write ``df`` as a partitioned dataset to a new ``location``.

    Applies :func:`to_storage_format` if needed. Set ``clustered`` to skip the shuffle when
    :func:`cluster_for_write` has already been applied.
    """
    storage_df = df if LONG_REGION_COLUMN in df.columns else to_storage_format(df)
    clustered_df = storage_df if clustered else cluster_for_write(storage_df)
    writer = clustered_df.write.partitionBy(*PARTITION_COLUMNS)
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(location)


def overwrite_partitioned(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the entire dataset at ``location`` via a staged write and read it back."""
    with replacing(df.sparkSession, location) as staging_path:
        write_partitions(df, staging_path)
    return read_partitioned(df.sparkSession, location, df.schema)


def filter_to_partitions(filed: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Filter to the partitions in ``partitions_df``, which Spark uses for partition pruning."""
    partition_key = F.concat_ws("/", *PARTITION_COLUMNS)
    return filed.join(
        partitions_df.select(partition_key.alias("_folder")),
        partition_key == F.col("_folder"),
        "left_semi",
    )


def get_partition_path(file_uri: str) -> str:
    """Return a data file's partition directory, relative to the dataset root."""
    return unquote("/".join(file_uri.split("/")[-PARTITION_FOLDER_DEPTH:-1]))


def read_storage_format(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a partitioned dataset in the format produced by :func:`to_storage_format`."""
    storage_schema = StructType(
        [*schema, StructField(LONG_REGION_COLUMN, StringType())]
    )
    return spark.read.schema(storage_schema).parquet(location)


def read_partitioned(
    spark: SparkSession, location: str, schema: StructType, region: str | None = None
) -> DataFrame:
    """Read a partitioned dataset with an explicit schema.

    Filters on the partition columns use partition pruning. If any region is stored under its
    digest, filtering on the region column no longer prunes; pass ``region`` instead.
    """
    df = read_storage_format(spark, location, schema)
    if region is not None:
        df = df.filter(
            F.col(REGION_COLUMN).eqNullSafe(region_partition_value(F.lit(region)))
        )
    digest_dir_prefix = f"{REGION_COLUMN}={_DIGEST_PREFIX}"
    if any(
        name.startswith(digest_dir_prefix)
        for name in files.list_folder(spark, location)
    ):
        df = df.withColumn(REGION_COLUMN, F.coalesce(LONG_REGION_COLUMN, REGION_COLUMN))
    return df.select(*schema.names)
