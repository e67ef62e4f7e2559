"""Generate valid synthetic source tables of any size to populate a new environment."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.files import join_path
from waybill.functions.delivery import (
    CANCELLED,
    DELAYED,
    DELIVERED,
    IN_TRANSIT,
    has_status,
)
from waybill.functions.draws import RandomColumns
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import skew_safe_join
from waybill.plans.extracts import CSV_FOLDER
from waybill.schemas import CONSTRAINTS
from waybill.sources import csv_extract, tables
from waybill.sources.tables import Star
from waybill.workspace import run_concurrently, materialize, resolve_output_folder

SEED = 42
LOAD_TIME = datetime(2026, 1, 1)
DEFAULT_SHIPMENT_COUNT = 500_000
DEFAULT_CUSTOMER_COUNT = 50_000

# Value distributions for generated rows. Ranges are inclusive.
REGIONS = ("North", "South", "East", "West", "Central")
CITY_NUMBER_RANGE = (1, 100)
SHIPMENT_DATE_RANGE = (date(2026, 1, 1), date(2026, 6, 30))
PROMISED_DAYS_RANGE = (2, 7)
STATUS_PERCENT = {DELIVERED: 70, IN_TRANSIT: 15, DELAYED: 10, CANCELLED: 5}
DELAY_DAYS_RANGES = {DELIVERED: (-1, 1), DELAYED: (1, 5)}
WEIGHT_KG_RANGE = (0.5, 50)
BASE_FEE = 50
FEE_PER_KG_RANGE = (8, 20)
SURCHARGE_RANGE = (0, 100)

# Default warehouses (region to capacity) and carriers (name to service level) for an environment
# generated from scratch.
DEFAULT_WAREHOUSES = {
    "North": 100_000,
    "South": 120_000,
    "East": 110_000,
    "West": 95_000,
    "Central": 150_000,
}
DEFAULT_CARRIERS = {
    "DHL": "Express",
    "FedEx": "Express",
    "UPS": "Standard",
    "BlueDart": "Express",
    "Delhivery": "Standard",
}

_ROWS_PER_TASK = 5_000_000


def _generate_row_numbers(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


def generate_warehouses(spark: SparkSession) -> DataFrame:
    """Generate one warehouse per region."""
    rows = [
        (f"WH{number:03d}", f"{region} Distribution Center", region, capacity)
        for number, (region, capacity) in enumerate(DEFAULT_WAREHOUSES.items(), 1)
    ]
    schema = "warehouse_id string, warehouse_name string, region string, capacity int"
    return tables.create_literal_table(spark, rows, schema)


def generate_carriers(spark: SparkSession) -> DataFrame:
    """Generate the five default carriers, with ids starting at 1."""
    rows = [
        (carrier_id, *carrier)
        for carrier_id, carrier in enumerate(DEFAULT_CARRIERS.items(), 1)
    ]
    schema = "carrier_id bigint, carrier_name string, service_level string"
    return tables.create_literal_table(spark, rows, schema)


def generate_customers(
    spark: SparkSession, count: int, seed: int = SEED, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Generate ``count`` customers with sequential ids and a random city and region."""
    rng = RandomColumns(seed)
    return _generate_row_numbers(spark, count).select(
        F.format_string("CUST%06d", "id").alias("customer_id"),
        F.concat(F.lit("Customer "), "id").alias("customer_name"),
        F.concat(F.lit("customer"), "id", F.lit("@example.com")).alias("email"),
        F.concat(F.lit("City_"), rng.integer("city", *CITY_NUMBER_RANGE)).alias("city"),
        rng.choice("region", REGIONS).alias("region"),
        F.lit(loaded_at.isoformat()).cast("timestamp_ntz").alias("created_at"),
    )


def _index_dimension_ids(dimension: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the dimension's ids with a 1-based index, and the number of ids."""
    ids_df = dimension.select(key)
    indexed_df = ordered.scan(
        ids_df, BlockPartitioner.plan(ids_df, [], [key]), place=ordered.row_number()
    )
    return (
        materialize(indexed_df.withColumnRenamed("place", f"{key}_place")),
        ids_df.count(),
    )


def generate_shipments(
    customers: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    count: int,
    seed: int = SEED,
) -> DataFrame:
    """Generate ``count`` shipments that pass the quality gate against the given dimensions.

    Each row samples an index into each dimension's sorted ids and looks up the id with a join,
    so the dimensions can have any size and any id format.
    """
    spark = customers.sparkSession
    rng = RandomColumns(seed)
    dimensions = {
        "customer_id": customers,
        "warehouse_id": warehouses,
        "carrier_id": carriers,
    }
    index_tasks = (
        partial(_index_dimension_ids, dimension, key)
        for key, dimension in dimensions.items()
    )
    df = row_numbers_df = _generate_row_numbers(spark, count)
    for key, (ids_df, size) in zip(dimensions, run_concurrently(spark, *index_tasks)):
        if count and not size:
            raise ValueError(f"there is no {key} to draw from")
        index_columns = {f"{key}_place": rng.integer(key, 1, max(size, 1))}
        indexed_df = df.withColumns(index_columns)
        like_df = row_numbers_df.withColumns(index_columns)
        df = skew_safe_join(
            indexed_df, ids_df, list(index_columns), spread_by="id", like=like_df
        )

    def random_days(name: str, bounds: tuple[int, int]) -> Column:
        return rng.integer(name, *bounds).cast("int")

    start_date, end_date = SHIPMENT_DATE_RANGE
    base_df = df.withColumns(
        {
            "shipment_id": F.format_string("SHP%08d", "id"),
            "shipment_date": F.lit(start_date)
            + random_days("sent", (0, (end_date - start_date).days)),
            "status": rng.weighted_choice("status", STATUS_PERCENT),
            "package_weight_kg": F.round(rng.real("weight", *WEIGHT_KG_RANGE), 2),
            "destination_region": rng.choice("destination", REGIONS),
        }
    )
    expected_date = F.col("shipment_date") + random_days("promise", PROMISED_DAYS_RANGE)
    delay_days = F.coalesce(
        *(
            F.when(has_status(status), random_days("delay", bounds))
            for status, bounds in DELAY_DAYS_RANGES.items()
        )
    )
    freight_cost = F.col("package_weight_kg") * rng.real("rate", *FEE_PER_KG_RANGE)
    shipments_df = base_df.withColumns(
        {
            "expected_delivery_date": expected_date,
            "actual_delivery_date": expected_date + delay_days,
            "shipping_cost": BASE_FEE
            + freight_cost
            + rng.real("surcharge", *SURCHARGE_RANGE),
        }
    )
    return tables.conform_to_schema(shipments_df, "shipments")


def write_dimensions(
    target: str, customers: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> list[DataFrame]:
    """Write the three dimension tables to ``target`` and read them back."""
    table_names = CONSTRAINTS["shipments"].foreign_keys.values()
    write_tasks = (
        partial(tables.write_table, df, target, name)
        for name, df in zip(table_names, (customers, warehouses, carriers))
    )
    return run_concurrently(customers.sparkSession, *write_tasks)


def write_shipments(
    target: str, shipments: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Write the shipments to ``target`` as a table and a CSV extract, and read the table back."""
    stored_df = tables.write_table(shipments, target, "shipments")
    csv_extract.write_extract(
        csv_extract.to_extract(stored_df, carriers), join_path(target, CSV_FOLDER)
    )
    return stored_df


def generate_environment(
    spark: SparkSession,
    target: str,
    shipment_count: int = DEFAULT_SHIPMENT_COUNT,
    customer_count: int = DEFAULT_CUSTOMER_COUNT,
    seed: int = SEED,
    loaded_at: datetime = LOAD_TIME,
) -> Star:
    """Generate all four tables and the CSV extract from scratch and write them to ``target``."""
    customers = generate_customers(spark, customer_count, seed, loaded_at)
    dimensions = write_dimensions(
        target, customers, generate_warehouses(spark), generate_carriers(spark)
    )
    shipments = generate_shipments(*dimensions, shipment_count, seed)
    return Star(
        write_shipments(target, shipments, carriers=dimensions[-1]), *dimensions
    )


def generate_test_dimensions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    size: int | None = None,
    seed: int = SEED,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Write synthetic customers along with the source's warehouses and carriers.

    ``size`` defaults to the source's customer count.
    """
    target = resolve_output_folder(spark, target, "generated")
    tables.require_separate_locations(spark, source, target)
    star = tables.read_star(spark, source)
    size = star.customers.count() if size is None else size
    customers = generate_customers(spark, size, seed, loaded_at)
    return write_dimensions(target, customers, star.warehouses, star.carriers)[0]


def generate_test_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write synthetic shipments for the source's dimensions, as a table and a CSV extract.

    ``size`` defaults to the source's shipment count.
    """
    target = resolve_output_folder(spark, target, "generated")
    tables.require_separate_locations(spark, source, target)
    star = tables.read_star(spark, source)
    size = star.shipments.count() if size is None else size
    shipments = generate_shipments(
        star.customers, star.warehouses, star.carriers, size, seed
    )
    return write_shipments(target, shipments, star.carriers)
