"""Deterministic pseudo-random columns derived from a seed and a row ID.

Spark's ``rand(seed)`` depends on the partitioning. Hashing the row ID instead produces the same
values on any cluster and across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.conditions import first_matching_label

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RandomColumns:
    """Random column generator keyed on the ID column ``row``. Different salts are independent."""

    seed: int
    row: str = "id"

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.row))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed bigint from ``low`` to ``high``, inclusive."""
        return low + F.pmod(self._bits(salt), F.lit(high - low + 1))

    def real(self, salt: str, low: float, high: float) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        fraction = (
            F.shiftrightunsigned(self._bits(salt), 64 - _MANTISSA_BITS)
            / 2.0**_MANTISSA_BITS
        )
        return low + (high - low) * fraction

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.get(
            F.lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample one key of ``weights`` with probability proportional to its weight."""
        sample = self.integer(salt, 1, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return first_matching_label(
            {value: sample <= bound for value, bound in cumulative_weights}
        )
