"""Split hot keys into blocks small enough for a single task.

A window or join sends all rows with the same key to one task, and a single customer can account for
a third of the table. :class:`BlockPartitioner` samples the rows, detects the keys that would
overload a task, and picks range boundaries along each hot key's sort order. Partitioning by the key
*and* the block id then distributes its rows evenly. The sample only affects load balancing: every
row is processed, and results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from waybill.operators.search import constant_array, count_at_most
from waybill.session import get_shuffle_partitions

BLOCKS_PER_TASK = 8
SAMPLES_PER_BLOCK = 16
# Caps the size of the sample, the collected boundaries, and any table with one row per block.
MAX_BLOCKS = 32_768


@dataclass(frozen=True, eq=False)
class BlockPartitioner:
    """Range-partitions each group of ``keys`` into blocks by ``order`` (ascending, nulls first).

    ``hot`` holds the sorted fingerprints of the hot keys, and ``cuts`` an array of range boundaries
    for each. Fingerprint collisions are harmless: the keys just share boundaries. Block ids start
    at 0 within each group, so a group that is not hot has only block 0.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    fingerprint: Column
    hot: tuple[int, ...]
    cuts: Column
    most_cuts: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> BlockPartitioner:
        """Compute the block boundaries from a sample of ``df``.

        This scans the keys, and first counts the rows unless ``row_count`` is given. Pass the
        cheapest DataFrame with roughly the right distribution, such as the input of a join.
        """
        num_blocks = min(
            BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS
        )
        row_count = df.count() if row_count is None else row_count
        fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(row_count, 1))
        sample = df.select(*keys, *order).sample(fraction=fraction, seed=0)
        # Cast so that a key hashes the same in a table that stores it as a different type.
        typed_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
        fingerprint = F.xxhash64(F.lit(0), *typed_keys)

        sort_keys = F.sort_array(F.collect_list(F.struct(*order)))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index + 1) % SAMPLES_PER_BLOCK == 0
        )
        groups = sample.groupBy(fingerprint.alias("group")).agg(
            boundaries.alias("cuts")
        )
        serialized = groups.select(
            "group", F.size("cuts").alias("size"), F.to_json("cuts")
        )
        hot_groups = sorted(serialized.filter(F.col("size") > 0).collect())
        return cls(
            tuple(keys),
            tuple(order),
            fingerprint,
            hot=tuple(group for group, _, _ in hot_groups),
            cuts=constant_array(
                (cuts for _, _, cuts in hot_groups), groups.schema["cuts"].dataType
            ),
            most_cuts=max((size for _, size, _ in hot_groups), default=0),
        )

    @property
    def column(self) -> str:
        """The name of the block id column."""
        return "_".join(("_block", *self.keys))

    def is_hot(self) -> Column:
        """Return whether the row has a hot key, meaning that its group is split into blocks."""
        return self.fingerprint.isin(*self.hot) if self.hot else F.lit(False)

    def _own_cuts(self) -> Column:
        """Look up the range boundaries for the row's key, which must be hot."""
        hot_fingerprints = constant_array(map(str, self.hot), LongType())
        return F.get(
            self.cuts,
            count_at_most(hot_fingerprints, self.fingerprint, len(self.hot)) - 1,
        )

    def _if_hot(self, value: Column) -> Column:
        return F.when(self.is_hot(), value).otherwise(0)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the block id column if it is missing. Ids are non-decreasing in the sort order."""
        if self.column in df.columns:
            return df
        fields = ", ".join(f"{name}: {dict(df.dtypes)[name]}" for name in self.order)
        sort_key = F.struct(*self.order).cast(f"struct<{fields}>")
        # Bind these as a lambda argument so they are not re-evaluated at each binary search step.
        search_args = F.array(
            F.struct(self._own_cuts().alias("cuts"), sort_key.alias("point"))
        )
        block_ids = F.transform(
            search_args, lambda s: count_at_most(s["cuts"], s["point"], self.most_cuts)
        )
        return df.withColumn(self.column, self._if_hot(block_ids[0]))

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt hot keys by hash. Cheaper than :meth:`label`; use it when order does not matter."""
        if self.column in df.columns:
            return df
        salt = F.pmod(F.hash(*self.order), F.size(self._own_cuts()) + 1)
        return df.withColumn(self.column, self._if_hot(salt))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per block of its key, for joining on the block id."""
        block_ids = F.sequence(F.lit(0), self._if_hot(F.size(self._own_cuts())))
        return df.withColumn(
            self.column, F.explode(block_ids) if self.hot else F.lit(0)
        )
