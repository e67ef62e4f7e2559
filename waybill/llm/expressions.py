"""Small tools for building large expressions out of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def switch(selector: Column, branches: Mapping[str, Column]) -> Column:
    """The branch that ``selector`` names, or null. No other branch is worked out."""
    (name, first), *others = branches.items()
    return reduce(
        lambda cases, branch: cases.when(selector == branch[0], branch[1]),
        others,
        F.when(selector == name, first),
    )


def interleave(gaps: Column, fillings: Column) -> Column:
    """The strings of ``gaps`` with those of ``fillings``, of which there is one less, between."""
    pairs = F.zip_with(
        gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)
    )
    return F.concat_ws("", pairs)


def exclusive_scan(
    values: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """The state before each of ``values``, as ``step`` folds them into ``start`` one by one.

    Appending copies an array, so the states are listed block by block to keep long arrays cheap.
    """

    def listed(
        some: Column, first: Column, advance: Callable[[Column, Column], Column]
    ) -> Column:
        def extend(states: Column, value: Column) -> Column:
            return F.array_append(states, advance(F.element_at(states, -1), value))

        return F.slice(F.aggregate(some, F.array(first), extend), 1, F.size(some))

    def cut(whole: Column) -> Column:
        def block(first: Column) -> Column:
            last = F.least(first + _SCAN_BLOCK_SIZE, F.size(whole)) - 1
            return F.transform(
                F.sequence(first, last), lambda place: F.get(whole, place)
            )

        places = F.transform(whole, lambda _, place: place)
        return F.transform(
            F.filter(places, lambda place: place % _SCAN_BLOCK_SIZE == 0), block
        )

    def through(blocks: Column) -> Column:
        entering = listed(
            blocks, start, lambda state, block: F.aggregate(block, state, step)
        )
        return F.flatten(
            F.zip_with(blocks, entering, lambda own, first: listed(own, first, step))
        )

    return let(let(values, cut), through)
