"""Bucketed copies of large tables, so that joins on the bucket key do not shuffle them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from waybill import files
from waybill.session import get_shuffle_partitions
from waybill.sources.releases import archive_existing_output


def get_or_create_bucketed_copy(df: DataFrame, key: str, base_dir: str) -> DataFrame:
    """Return the bucketed copy in ``base_dir``, writing it from ``df`` only if none exists yet.

    The copy is bucketed and sorted by ``key``, with one bucket per shuffle partition. Spark reads
    bucketing metadata only from its catalog, so each application that opens the copy registers it
    as an external table with a name derived from its location.
    """
    spark = df.sparkSession
    location = files.qualify_path(spark, files.join_path(base_dir, "rows"))
    metadata_path = files.join_path(base_dir, "layout.json")
    table_name = f"waybill_buckets_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
    if not files.exists(spark, metadata_path):
        archive_existing_output(spark, location)
        num_buckets = get_shuffle_partitions(spark)
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", "overwrite", path=location)
        files.write_json_record(spark, metadata_path, {"buckets": num_buckets})
    num_buckets = int(files.read_json_record(spark, metadata_path)["buckets"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({df.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :uri",
        {"uri": location},
    )
    return spark.table(table_name)
