"""A keyed permutation of short integer sequences, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledeline.llm.expressions import let

ROUNDS = 10


def place(value: Column, *ranges: tuple[int, int]) -> Column:
    """Encode ``value`` as a digit within the first of the inclusive ``ranges`` that contains it."""

    def encode_in_range(low: int, high: int) -> Column:
        digit = (value - low).cast("bigint")
        radix = lit(high - low + 1)
        fields = struct(
            digit.alias("digit"), lit(low).alias("low"), radix.alias("radix")
        )
        return when(value.between(low, high), fields)

    return coalesce(*(encode_in_range(low, high) for low, high in ranges))


def permute(places: Column, key: Column, backwards: bool = False) -> Column:
    """Apply a Feistel network to an array of ``place`` structs and return the permuted values.

    The even and odd positions form the two halves. Each round adds offsets to the digits of one
    half, modulo their radix, derived from a SHA-384 digest of the key and the other half. Setting
    ``backwards`` inverts this, so the mapping is a bijection for any length and ranges.
    """

    def run_network(places: Column) -> Column:
        def run_round(digits: Column, round_index: Column) -> Column:
            fixed_half = F.filter(digits, lambda _, i: (i + round_index) % 2 == 1).cast(
                "array<string>"
            )
            digest = sha2(
                concat_ws(",", key, size(digits), round_index, fixed_half), 384
            )
            return let(
                digest,
                lambda digest: _apply_round(
                    digits, places, round_index, digest, backwards
                ),
            )

        first, last = lit(0), lit(ROUNDS - 1)
        rounds = sequence(last, first) if backwards else sequence(first, last)
        digits = aggregate(rounds, places["digit"].cast("array<bigint>"), run_round)
        return zip_with(digits, places["low"], lambda digit, low: digit + low)

    return let(places, run_network)


def _apply_round(
    digits: Column, places: Column, round_index: Column, digest: Column, inverse: bool
) -> Column:
    def shift_digit(digit: Column, i: Column) -> Column:
        radix = places[i]["radix"]
        shift = pmod(xxhash64(digest, i), radix)
        shifted = pmod(digit - shift if inverse else digit + shift, radix)
        return when((i + round_index) % 2 == 0, shifted).otherwise(digit)

    return transform(digits, shift_digit)
