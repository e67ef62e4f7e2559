"""Binary search for each row's value in a sorted array embedded in the query plan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def constant_array(json_values: Iterable[str], element_type: DataType) -> Column:
    """Build an array from JSON strings. The optimizer parses it once, regardless of length."""
    return F.from_json(F.lit(f"[{','.join(json_values)}]"), ArrayType(element_type))


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of at most ``max_size`` elements."""

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    steps = F.lit([2**bit for bit in reversed(range(max(max_size, 1).bit_length()))])
    return F.aggregate(steps, F.lit(-1), advance_index) + 1
