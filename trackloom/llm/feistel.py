"""A format-preserving Feistel permutation of mixed-radix digit arrays, as a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

_ROUNDS = 10


def feistel(key: str, digits: Column, ranges: Column) -> Column:
    """Apply a keyed permutation to arrays whose i-th digit is between 0 and ``ranges[i] - 1``.

    The two Feistel halves are the even and odd positions. Each round adds a keyed hash of one half to the other,
    element-wise and modulo each position's range, so the permutation is invertible and preserves the format.
    """

    def permute(radices: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_idx % 2)
            message = concat_ws(
                "|",
                lit(key),
                round_idx.cast("string"),
                radices.cast("string"),
                fixed_half.cast("string"),
            )

            def shift_digit(digest: Column, digit: Column, pos: Column) -> Column:
                shift = pmod(xxhash64(concat(digest, pos.cast("string"))), radices[pos])
                return when(
                    pos % 2 == round_idx % 2, (digit + shift) % radices[pos]
                ).otherwise(digit)

            return let(
                sha2(message, 256),
                lambda digest: transform(state, lambda d, i: shift_digit(digest, d, i)),
            )

        return aggregate(
            sequence(lit(0), lit(_ROUNDS - 1)), digits.cast("array<long>"), apply_round
        )

    return let(ranges, permute).cast("array<int>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated only once, however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]
