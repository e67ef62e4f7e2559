"""Explicit schemas and constraints for the input tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


_SHIPMENT_FIELDS = {
    "shipment_id": StringType(),
    "customer_id": StringType(),
    "warehouse_id": StringType(),
    "carrier_id": LongType(),
    "shipment_date": DateType(),
    "expected_delivery_date": DateType(),
    "actual_delivery_date": DateType(),
    "status": StringType(),
    "package_weight_kg": DecimalType(10, 2),
    "shipping_cost": DecimalType(12, 2),
    "destination_region": StringType(),
}
_CUSTOMER_FIELDS = {
    "customer_id": StringType(),
    "customer_name": StringType(),
    "email": StringType(),
    "city": StringType(),
    "region": StringType(),
    "created_at": TimestampNTZType(),
}
# Intake uses wider decimals so that amounts that overflow the source schema can be reported.
_SHIPMENT_INTAKE_FIELDS = _SHIPMENT_FIELDS | {
    "package_weight_kg": DecimalType(12, 2),
    "shipping_cost": DecimalType(14, 2),
}

SHIPMENT_COLUMNS = tuple(_SHIPMENT_FIELDS)
CUSTOMER_COLUMNS = tuple(_CUSTOMER_FIELDS)
DATE_COLUMNS = ("shipment_date", "expected_delivery_date", "actual_delivery_date")

SCHEMAS: Mapping[str, StructType] = {
    "shipments": build_schema(**_SHIPMENT_FIELDS),
    "shipment_archive": build_schema(**_SHIPMENT_FIELDS),
    "customers": build_schema(**_CUSTOMER_FIELDS),
    "warehouses": build_schema(
        warehouse_id=StringType(),
        warehouse_name=StringType(),
        region=StringType(),
        capacity=IntegerType(),
    ),
    "carriers": build_schema(
        carrier_id=LongType(), carrier_name=StringType(), service_level=StringType()
    ),
    "shipment_intake": build_schema(
        intake_id=LongType(), **_SHIPMENT_INTAKE_FIELDS, loaded_at=TimestampNTZType()
    ),
    "customer_intake": build_schema(
        intake_id=LongType(), **_CUSTOMER_FIELDS, loaded_at=TimestampNTZType()
    ),
    "shipment_extract": build_schema(
        file_name=StringType(), line_no=LongType(), line=StringType()
    ),
    "shipment_changes": build_schema(
        change_id=LongType(),
        op=StringType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        **_SHIPMENT_FIELDS,
    ),
}


@dataclass(frozen=True)
class TableConstraints:
    """Integrity constraints for a source table. Parquet does not enforce them, so the jobs do."""

    key: str
    required: tuple[str, ...]
    max_lengths: Mapping[str, int]
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


# Listed in load order: each table follows the tables its foreign keys reference.
CONSTRAINTS: Mapping[str, TableConstraints] = {
    "customers": TableConstraints(
        key="customer_id",
        required=("customer_name",),
        max_lengths={
            "customer_id": 20,
            "customer_name": 100,
            "email": 150,
            "city": 100,
            "region": 50,
        },
    ),
    "warehouses": TableConstraints(
        key="warehouse_id",
        required=("warehouse_name", "region", "capacity"),
        max_lengths={"warehouse_id": 20, "warehouse_name": 100, "region": 50},
    ),
    "carriers": TableConstraints(
        key="carrier_id",
        required=("carrier_name", "service_level"),
        max_lengths={"carrier_name": 100, "service_level": 50},
        unique=("carrier_name",),
    ),
    "shipments": TableConstraints(
        key="shipment_id",
        required=tuple(
            c
            for c in _SHIPMENT_FIELDS
            if c not in ("shipment_id", "actual_delivery_date")
        ),
        max_lengths={
            "shipment_id": 30,
            "customer_id": 20,
            "warehouse_id": 20,
            "status": 30,
            "destination_region": 50,
        },
        foreign_keys={
            "customer_id": "customers",
            "warehouse_id": "warehouses",
            "carrier_id": "carriers",
        },
    ),
}
LOAD_ORDER = tuple(CONSTRAINTS)
