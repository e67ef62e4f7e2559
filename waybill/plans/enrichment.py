"""Enrich cleaned shipments with dimension attributes, measures and per-customer sequence numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructType

from waybill.functions import delivery
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import skew_safe_join, join_in_blocks
from waybill.operators.sizes import can_broadcast
from waybill.plans.cleaning import clean_shipments
from waybill.schemas import SCHEMAS, build_schema
from waybill.sources.tables import Star, read_star
from waybill.workspace import materialize

NAME_COLUMNS = ("customer_name", "warehouse_name", "carrier_name")

_ATTRIBUTE_SCHEMA = build_schema(
    customer_name=StringType(),
    customer_region=StringType(),
    warehouse_name=StringType(),
    warehouse_region=StringType(),
    capacity=IntegerType(),
    carrier_name=StringType(),
    service_level=StringType(),
)
# The result type of cost / weight depends on the decimal types in each source table.
_COST_PER_KG_TYPES = {
    "shipments": DecimalType(25, 13),
    "shipment_intake": DecimalType(29, 15),
}


def processed_schema(source_table: str = "shipments") -> StructType:
    """Return the schema of the processed shipments derived from ``source_table``."""
    derived_schema = build_schema(
        delivery_days=IntegerType(),
        delay_days=IntegerType(),
        on_time_flag=IntegerType(),
        shipping_cost_per_kg=_COST_PER_KG_TYPES[source_table],
        shipment_year=IntegerType(),
        shipment_month=IntegerType(),
        customer_shipment_number=IntegerType(),
        previous_shipment_date=DateType(),
    )
    return StructType([*SCHEMAS[source_table], *_ATTRIBUTE_SCHEMA, *derived_schema])


def select_dimensions_by_key(
    star: Star, attributes: Sequence[str]
) -> dict[str, DataFrame]:
    """Map each join key to its dimension, projected to the key and the requested ``attributes``.

    Dimensions with none of the attributes are omitted. City and region columns are prefixed with
    the dimension name, as in ``customer_region``.
    """
    customer_renames = {"city": "customer_city", "region": "customer_region"}
    dimensions = {
        "customer_id": star.customers.withColumnsRenamed(customer_renames),
        "warehouse_id": star.warehouses.withColumnRenamed("region", "warehouse_region"),
        "carrier_id": star.carriers,
    }
    return {
        key: dimension_df.select(key, *selected_columns)
        for key, dimension_df in dimensions.items()
        if (
            selected_columns := [
                name for name in attributes if name in dimension_df.columns
            ]
        )
    }


def join_dimension_attributes(
    star: Star,
    attributes: Sequence[str],
    spread_by: str = "shipment_id",
    partitioner: BlockPartitioner | None = None,
) -> DataFrame:
    """Left join dimension ``attributes`` to the shipments; unmatched ids get nulls.

    Passing a ``partitioner`` already planned for a dimension's key saves that join a sampling pass.
    """
    df = star.shipments
    for key, dimension_df in select_dimensions_by_key(star, attributes).items():
        if partitioner and partitioner.keys == (key,):
            df = join_in_blocks(df, dimension_df, partitioner)
        else:
            df = skew_safe_join(
                df, dimension_df, key, spread_by=spread_by, like=star.shipments
            )
    return df.select(*star.shipments.columns, *attributes)


def plan_customer_blocks(
    shipments: DataFrame, num_blocks: int | None = None
) -> BlockPartitioner:
    """Plan blocks for a per-customer window ordered by shipment date, then shipment id."""
    return BlockPartitioner.plan(
        shipments, ["customer_id"], ["shipment_date", "shipment_id"], num_blocks
    )


def process_shipments(
    star: Star,
    customer_partitioner: BlockPartitioner | None = None,
    cluster: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add dimension attributes, measures and per-customer sequence numbers to cleaned shipments.

    The fact table is shuffled once, while it is still narrow. If the customer dimension is too
    large to broadcast, its join reuses the partitioning produced by the window step.

    ``cluster`` may repartition the rows once more for a writer. Its input includes the year and
    month columns. Measures and small dimensions are added afterwards, so they are never shuffled.
    """
    customer_partitioner = customer_partitioner or plan_customer_blocks(star.shipments)
    df = ordered.scan(
        customer_partitioner.label(star.shipments),
        customer_partitioner,
        customer_shipment_number=ordered.row_number(),
        previous_shipment_date=ordered.preceding_max("shipment_date"),
    )
    dimensions = select_dimensions_by_key(star, _ATTRIBUTE_SCHEMA.names)
    df = join_in_blocks(df, dimensions.pop("customer_id"), customer_partitioner)
    broadcast_keys = [
        key for key, dimension_df in dimensions.items() if can_broadcast(dimension_df)
    ]
    shuffle_keys = [key for key in dimensions if key not in broadcast_keys]
    # Join large dimensions first, because their shuffle would otherwise undo the clustering.
    for key in shuffle_keys:
        df = skew_safe_join(
            df, dimensions[key], key, spread_by="shipment_id", like=star.shipments
        )
    df = cluster(df.withColumns(delivery.shipment_calendar()))
    for key in broadcast_keys:
        df = skew_safe_join(df, dimensions[key], key, spread_by="shipment_id")
    return df.withColumns(
        {
            **delivery.shipment_measures(),
            "customer_shipment_number": F.col("customer_shipment_number").cast("int"),
        }
    ).select(*processed_schema().names)


def process_intake_ungated(spark: SparkSession, source: str) -> DataFrame:
    """Process intake shipments without the quality gate, to inspect rows with unmatched ids."""
    star = read_star(spark, source, shipments="shipment_intake")
    cleaned_df = materialize(clean_shipments(star.shipments))
    processed_df = process_shipments(star._replace(shipments=cleaned_df))
    # Unvalidated amounts span too many orders of magnitude for a fixed decimal scale.
    cost_per_kg = F.col("shipping_cost").cast("double") / F.col(
        "package_weight_kg"
    ).cast("double")
    return processed_df.withColumn("shipping_cost_per_kg", cost_per_kg)
