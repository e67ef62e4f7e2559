"""Small test datasets. All people, companies and malformed text are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.schemas import SCHEMAS

Tables = dict[str, list[dict]]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of ``table_name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the declared schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_source(directory: Path, tables: Tables) -> str:
    """Write all source tables as Parquet. Omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def shipment(shipment_id: str | None, **values) -> dict:
    """Build a valid, on-time shipment for the golden dimensions, with ``values`` as overrides."""
    return {
        "shipment_id": shipment_id,
        "customer_id": "C1",
        "warehouse_id": "W1",
        "carrier_id": 1,
        "shipment_date": date(2026, 7, 1),
        "expected_delivery_date": date(2026, 7, 4),
        "actual_delivery_date": date(2026, 7, 4),
        "status": "Delivered",
        "package_weight_kg": Decimal(2),
        "shipping_cost": Decimal(10),
        "destination_region": "North",
    } | values


def make_change(
    change_id: int, op: str, row: dict, timestamp: str = "2026-07-03", **values
) -> dict:
    """Build a CDC event for ``row``; ``changed_at`` and ``received_at`` default to ``timestamp``."""
    timestamps = dict.fromkeys(
        ("changed_at", "received_at"), datetime.fromisoformat(timestamp)
    )
    return {"change_id": change_id, "op": op, **timestamps, **row, **values}


def make_intake_rows(rows: Iterable[dict]) -> list[dict]:
    """Add a sequential ``intake_id`` and a fixed ``loaded_at`` to each row."""
    loaded_at = datetime(2026, 7, 3)
    return [
        {"intake_id": n, **row, "loaded_at": loaded_at} for n, row in enumerate(rows, 1)
    ]


_GOLDEN_SHIPMENTS = """
S1,C1,W1,1,2026-01-30,2026-02-02,2026-02-01,Delivered,2.00,100.00,North
S2,C1,W1,2,2026-01-30,2026-02-03,2026-02-03,Delivered,3.00,100.00,North
S3,C1,W2,1,2026-02-26,2026-03-01,2026-03-02,Delivered,0.50,0.00,North
S4,C2,W2,2,2026-03-01,2026-03-05,2026-03-10,Delayed,10.00,250.01,South
S5,C2,W1,3,2026-03-15,2026-03-17,2026-03-18,Delivered,4.00,80.00,South
S6,C2,W1,3,2025-12-31,2026-01-04,,Cancelled,1.00,60.00,East
S7,C1,W2,3,2026-07-02,2026-07-06,,In Transit,50.00,900.00,East
"""


def make_golden_tables() -> Tables:
    """Build seven valid shipments and their dimensions, for tests with hand-computed metrics."""
    schema = make_arrow_table("shipments", []).schema
    fields = [
        [text or None for text in line.split(",")]
        for line in _GOLDEN_SHIPMENTS.split("\n")
    ]
    shipments = pa.table(list(map(list, zip(*fields[1:-1]))), names=schema.names).cast(
        schema
    )
    return {
        "shipments": shipments.to_pylist(),
        "customers": [
            {
                "customer_id": f"C{n}",
                "customer_name": f"Customer {n}",
                "city": "Ash",
                "region": "X",
            }
            for n in (1, 2, 3)
        ],
        "warehouses": [
            {
                "warehouse_id": f"W{n}",
                "warehouse_name": f"Depot {n}",
                "region": "Y",
                "capacity": 5,
            }
            for n in (1, 2)
        ],
        "carriers": [
            {
                "carrier_id": n,
                "carrier_name": f"Carrier {n}",
                "service_level": "Express",
            }
            for n in (1, 2, 3)
        ],
    }


EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        " North",
        "north",
        "NORTH ",
        "N/S:100%",
        "a=b",
        "001",
        "null",
        "#note",
        "back\\",
    ),
    *(
        '"',
        '""',
        'say "hi", twice',
        "it's",
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "\ttab",
    ),
    *("Ärger", "ärger", "\uffee", "\U0001f69a", "\u00a0North", "nul\x00", "..", "${x}"),
    *("__HIVE_DEFAULT_PARTITION__", "%" * 90, "long " * 90),
)
_STATUSES = ("Delivered",) * 6 + ("Delayed", "In Transit", "Cancelled")
_CARRIERS = {1: "Plain", 2: 'Quote "Q", Co', 3: "Fjärd", -4: " padded ", 2**40: "Idle"}
_WAREHOUSES = {"W1": 40, "W2": 7, "w1": 0, "": -3, "W5": 11}
# DST starts on this day in the test time zone: clocks jump from 02:00 to 03:00.
_DST_START = datetime(2026, 3, 8)


class _EdgeCaseGenerator(random.Random):
    """Generates skewed rows: one customer, shipment or record makes up a third of each table."""

    def __init__(self, seed: int, valid: bool):
        super().__init__(seed)
        self.valid = valid
        self.customer_ids = [f"C{n}" for n in range(90)] + [
            "",
            "c1",
            "C1 ",
            "\uffee",
            "\U0001f69a",
        ]

    def mostly(self, default, alternatives: Iterable, probability: float = 0.06):
        return (
            self.choice(list(alternatives)) if self.random() < probability else default
        )

    def spoilt(self, valid_value, *invalid_values):
        return (
            valid_value
            if self.valid
            else self.mostly(valid_value, invalid_values, 0.04)
        )

    def shipment(self, shipment_id: str) -> dict:
        winter_dates = (date(2025, 12, 20) + timedelta(n) for n in range(45))
        shipment_date = self.mostly(_DST_START.date(), winter_dates, 0.7)
        expected_date = shipment_date + timedelta(self.randint(-1, 5))
        actual_date = expected_date + timedelta(self.randint(-2, 4))
        weight = self.mostly(self.randint(1, 300), [100, 500, 5000, 10**10 - 1])
        cost = self.mostly(self.randint(900, 930), [0, 1, 1830, 9000, 10**12 - 1])
        return shipment(
            shipment_id,
            customer_id=self.spoilt(
                self.mostly("C1", self.customer_ids[10:], 0.6), "nobody"
            ),
            warehouse_id=self.spoilt(
                self.mostly("W1", list(_WAREHOUSES)[:4], 0.5), "W9"
            ),
            carrier_id=self.spoilt(self.choice(list(_CARRIERS)[:4]), 98, 99),
            shipment_date=shipment_date,
            expected_delivery_date=expected_date,
            actual_delivery_date=self.mostly(actual_date, [None], 0.3),
            status=self.mostly(
                self.choice(_STATUSES), ("delivered", "Cancelled ", *EDGE_CASE_TEXTS)
            ),
            package_weight_kg=Decimal(self.spoilt(weight, 0, -150)) / 100,
            shipping_cost=Decimal(self.spoilt(cost, -1, -99999)) / 100,
            destination_region=self.choice(("North", "North", "South")),
        )

    def shipments(self) -> list[dict]:
        rows = [self.shipment(f"S{n}") for n in range(600)]
        rows += [
            self.shipment(text) | {"destination_region": text}
            for text in EDGE_CASE_TEXTS
        ]
        return rows + [
            self.choice(rows[:3]) | {"shipment_id": f"R{n}"} for n in range(60)
        ]

    def customer(self, customer_id: str | None) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": self.mostly(f"Name {customer_id}", EDGE_CASE_TEXTS, 0.2),
            "email": self.mostly("none@example.com", (None, *EDGE_CASE_TEXTS), 0.4),
            "city": self.choice(("Ash", " ash", "Elm", "", None)),
            "region": self.choice(("North", None)),
            "created_at": self.choice((None, _DST_START + timedelta(hours=2.5))),
        }

    def customers(self) -> list[dict]:
        rows = [self.customer(customer_id) for customer_id in self.customer_ids]
        for i, row in enumerate(self.sample(rows, 35)):
            email = f"Link{i // 2}@example.com"
            name = f"Chain {(i + 1) // 2}"
            email_variant = self.choice((email, f" {email.upper()}"))
            row.update(email=email_variant, customer_name=name, city="Oak")
        return rows

    def moment(self, max_offset_days: int) -> datetime:
        hours = self.mostly(2, range(-24 * max_offset_days, 24 * max_offset_days), 0.9)
        return _DST_START + timedelta(
            hours=hours, seconds=self.choice((0, 0, 0.000001, 1800))
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=20) + [rows[5]] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def intake(self, rows: list[dict]) -> list[dict]:
        rows_with_nulls = [
            {k: self.mostly(v, [None], 0.03) for k, v in row.items()} for row in rows
        ]
        return self.with_copies(
            [
                row | {"loaded_at": self.moment(70)}
                for row in make_intake_rows(rows_with_nulls)
            ]
        )

    def any_shipment_id(self) -> str:
        return self.mostly(
            "S7", [f"S{n}" for n in range(520, 680)] + list(EDGE_CASE_TEXTS), 0.66
        )

    def changes(self) -> list[dict]:
        rows = []
        for change_id in self.sample(range(-50, 5000), 600):
            changed_at = self.moment(12)
            lag = self.choice((0, 1, -7200, 86_400, 86_400.000001, 500_000))
            op = self.choice(("I", "I", "U", "U", "U", "D", "d", ""))
            timestamps = {
                "changed_at": changed_at,
                "received_at": changed_at + timedelta(seconds=lag),
            }
            rows.append(
                make_change(
                    change_id, op, self.shipment(self.any_shipment_id()), **timestamps
                )
            )
        return self.with_copies(rows)

    def line(self) -> str:
        row = self.shipment(self.any_shipment_id())
        fields = list(
            (row | {"carrier_id": _CARRIERS.get(row["carrier_id"], "PLAIN")}).values()
        )
        if self.random() < 0.4:
            dates = (
                "2026-02-30",
                "2026-2-03",
                "0000-01-01",
                "2024-02-29",
                "2026-01-01 ",
                "1/2/26",
            )
            numbers = (
                "1e3",
                "1.",
                ".5",
                "1.234",
                "+1",
                "-0",
                "1,5",
                "\u0663",
                "9" * 9,
                "9" * 11,
            )
            fields[self.choice((1, 4, 5, 6, 8, 9))] = self.choice(
                ("", *dates, *numbers)
            )
        buffer = io.StringIO()
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.2)
        csv.writer(buffer, quoting=quoting).writerow(fields)
        line = buffer.getvalue().replace("\r", "").replace("\n", "")
        long_line = '"' + 'ab""' * 5000 + '"' + line[line.index(",") :]
        return self.mostly(
            line, ("", line[:20], line + ",", '"' + line, line + '"', long_line), 0.15
        )

    def extract(self) -> list[dict]:
        header = ",".join(SCHEMAS["shipments"].names)
        return [
            {"file_name": f"part {file_index}.csv", "line_no": line_no, "line": line}
            for file_index, num_lines in enumerate((200, 0, 40, 60, 30))
            for line_no, line in enumerate(
                [header, *(self.line() for _ in range(num_lines))], 1
            )
        ]


def make_edge_case_tables(seed: int = 1, valid: bool = False) -> Tables:
    """Build tables with skewed keys, edge-case strings, ties, extreme values, nulls and duplicates.

    Declared key and not-null constraints hold. With ``valid``, the tables pass the quality gate.
    """
    generator = _EdgeCaseGenerator(seed, valid)
    shipments = generator.shipments()
    customers = generator.customers()
    incoming_shipments = shipments[:60] + [
        generator.shipment(generator.any_shipment_id()) for _ in range(300)
    ]
    candidate_ids = generator.customer_ids + ["new", "x" * 21]
    customer_versions = [
        generator.customer(generator.mostly("C1", candidate_ids, 0.66))
        for _ in range(200)
    ]
    return {
        "shipments": shipments,
        "shipment_archive": shipments,
        "customers": customers,
        "warehouses": [
            {
                "warehouse_id": key,
                "warehouse_name": "Depot",
                "region": "North",
                "capacity": capacity,
            }
            for key, capacity in _WAREHOUSES.items()
        ],
        "carriers": [
            {"carrier_id": key, "carrier_name": name, "service_level": "AB"[key % 2]}
            for key, name in _CARRIERS.items()
        ],
        "shipment_intake": generator.intake(incoming_shipments),
        "customer_intake": generator.intake(customers[:40] + customer_versions),
        "shipment_changes": generator.changes(),
        "shipment_extract": generator.extract(),
    }
