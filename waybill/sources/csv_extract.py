"""Read, write and validate CSV extracts: the shipment columns, with carrier name replacing its ID.

Extracts written by this library are read with Spark's CSV reader. External extracts are validated
line by line, because that reader accepts input that a load must reject: stray quotes, a third
decimal place, scientific notation, or a date in another format.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from waybill.functions.conditions import first_matching_label
from waybill.operators.joins import skew_safe_join
from waybill.schemas import DATE_COLUMNS, SCHEMAS, SHIPMENT_COLUMNS
from waybill.sources.releases import replacing
from waybill.workspace import materialize

EXTRACT_SCHEMA = StructType(
    [
        StructField("carrier", StringType()) if field.name == "carrier_id" else field
        for field in SCHEMAS["shipments"]
    ]
)
OK, HEADER = "ok", "header"

# Quoted line breaks make a file unsplittable, so cap each file at a size one task can handle.
_ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OPTIONAL_COLUMN = "actual_delivery_date"
_AMOUNT_COLUMNS = ("package_weight_kg", "shipping_cost")
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(EXTRACT_SCHEMA))}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_extract(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Convert ``shipments`` to the extract schema. Unknown carriers get a null name."""
    carrier_names_df = carriers.select(
        "carrier_id", F.col("carrier_name").alias("carrier")
    )
    joined_df = skew_safe_join(
        shipments, carrier_names_df, "carrier_id", spread_by="shipment_id"
    )
    return joined_df.select(*EXTRACT_SCHEMA.names)


def write_extract(extract_df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with CSV files that include a header.

    Nulls and empty strings are both written as empty fields.
    """
    options = {**_CSV_OPTIONS, "emptyValue": "", "maxRecordsPerFile": _ROWS_PER_FILE}
    with replacing(extract_df.sparkSession, output_dir) as staging_path:
        extract_df.write.options(**options).csv(staging_path)


def read_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files written by :func:`write_extract`, failing on any malformed record."""
    reader = spark.read.schema(EXTRACT_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(input_dir, multiLine=True, mode="FAILFAST")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in ``input_dir`` as ``file_name``, ``line_no`` and ``line``.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by
    the line count of the preceding splits, so no single task has to process a whole large file.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(input_dir).select(
            *(f"_metadata.{name}" for name in (*split_keys, "file_name")),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    preceding_line_count = F.sum("lines").over(file_window) - F.col("lines")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("position").alias("first"))
        .select(*split_keys, (preceding_line_count - F.col("first") + 1).alias("shift"))
    )
    joined_df = skew_safe_join(
        lines_df, materialize(offsets_df), split_keys, "inner", spread_by="position"
    )
    line_no = F.col("position") + F.col("shift")
    return joined_df.select("file_name", line_no.alias("line_no"), "line")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null if a line with quotes is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(text: Column) -> Column:
    unescaped = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unescaped).otherwise(text)


def _text(name: str) -> Column:
    return F.col(f"_text_{name}")


def _parse_field(field: StructField) -> Column:
    """Parse a field to its declared type, or return null if it is not in the expected format."""
    text = _text(field.name)
    data_type = field.dataType
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        decimal_pattern = rf"\A-?[0-9]{{1,{integer_digits}}}(?:\.[0-9]{{1,{scale}}})?\z"
        return F.when(text.rlike(decimal_pattern), text.try_cast(data_type))
    return text


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _has_parse_error(column_names: Iterable[str]) -> Column:
    return _any_of((_text(name) != "") & F.col(name).isNull() for name in column_names)


def validate_lines(
    lines_df: DataFrame, carriers: DataFrame, data_first: bool = False
) -> DataFrame:
    """Parse each ``line``, adding the typed shipment columns and a validation ``outcome``.

    The outcome is the first match among ``header``, ``bad_shape``, ``missing_value``,
    ``bad_date``, ``bad_number`` and ``unknown_carrier``, or else ``ok``. Values are not trimmed and
    matching is case-sensitive. Malformed lines never raise, and ``lines_df`` may be streaming.

    A header is a line that starts with ``shipment_id,``. With ``data_first`` it must also fail
    validation, so a valid shipment whose ID is literally ``shipment_id`` is ``ok``.
    """
    line = F.col("line")
    # Wrap the split in explode() so that downstream filters reuse it instead of re-evaluating it.
    split_df = lines_df.withColumn("_fields", F.explode(F.array(_split_fields(line))))
    text_cols = {
        f"_text_{name}": _unquote(F.get("_fields", index))
        for index, name in enumerate(EXTRACT_SCHEMA.names)
    }
    parsed_df = split_df.withColumns(text_cols).withColumns(
        {f.name: _parse_field(f) for f in EXTRACT_SCHEMA}
    )
    carrier_lookup_df = carriers.select(
        F.col("carrier_name").alias("carrier"), "carrier_id"
    )
    error_code = first_matching_label(
        {
            "bad_shape": ~F.array_size("_fields").eqNullSafe(len(EXTRACT_SCHEMA)),
            "missing_value": _any_of(
                _text(n) == "" for n in EXTRACT_SCHEMA.names if n != _OPTIONAL_COLUMN
            ),
            "bad_date": _has_parse_error(DATE_COLUMNS),
            "bad_number": _has_parse_error(_AMOUNT_COLUMNS),
            "unknown_carrier": F.col("carrier_id").isNull(),
        }
    )
    is_header = line.startswith("shipment_id,") & (
        error_code.isNotNull() | F.lit(not data_first)
    )
    outcome = F.when(is_header, HEADER).otherwise(F.coalesce(error_code, F.lit(OK)))
    joined_df = skew_safe_join(
        parsed_df, carrier_lookup_df, "carrier", spread_by="shipment_id"
    )
    return joined_df.select(
        *lines_df.columns, *SHIPMENT_COLUMNS, outcome.alias("outcome")
    )
