"""A keyed, format-preserving permutation, implemented as a Feistel network of built-in functions.

A value is an array of *symbols*, each a number with its own range, such as a digit, a letter or an
octet. Each round shifts every other symbol, modulo its range, by a keyed hash of the remaining ones.
This is the symbol-wise addition from Bellare, Rogaway and Spies, "The FFX Mode of Operation for
Format-Preserving Encryption" (2010). Every round is invertible, so distinct inputs never collide,
and every symbol stays in its range, so the output has the same format as the input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.llm.expressions import let

NUM_ROUNDS = 10


def bounded_value(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a symbol struct for ``value`` with the inclusive range ``low`` to ``high``."""
    fields = {"value": value, "low": F.lit(low), "size": F.lit(high) - low + 1}
    return F.struct(
        *(column.cast("bigint").alias(name) for name, column in fields.items())
    )


def all_in_range(symbols: Column) -> Column:
    """Return whether every symbol's value is within its range."""
    return F.forall(
        symbols,
        lambda s: (s["value"] >= s["low"]) & (s["value"] < s["low"] + s["size"]),
    )


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *(part.cast("string") for part in parts)), 256)


def permute(symbols: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Return the encrypted values of ``symbols``, or the decrypted values if ``inverse`` is set.

    Each combination of ``tweak`` and symbol ranges selects a separate permutation.
    """
    sign = -1 if inverse else 1
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_num: Column, derived_key: Column) -> Column:
        def shift_symbol(symbol: Column, i: Column, seed: Column) -> Column:
            shift = F.conv(F.substring(_hash(seed, i), 1, 15), 16, 10).cast("bigint")
            value = symbol["low"] + F.pmod(
                symbol["value"] - symbol["low"] + sign * shift, symbol["size"]
            )
            return F.when(
                (i + round_num) % 2 == 0, symbol.withField("value", value)
            ).otherwise(symbol)

        unchanged_half = F.filter(state["value"], lambda _, i: (i + round_num) % 2 == 1)
        return let(
            _hash(derived_key, round_num, unchanged_half),
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(symbol, i, seed)
            ),
        )

    def apply_all_rounds(derived_key: Column) -> Column:
        rounds = F.lit(list(range(1, NUM_ROUNDS + 1))[::sign])
        return F.aggregate(
            rounds,
            symbols,
            lambda state, round_num: apply_round(state, round_num, derived_key),
        )

    return let(
        _hash(key_digest, tweak, symbols["low"], symbols["size"]), apply_all_rounds
    )["value"]
