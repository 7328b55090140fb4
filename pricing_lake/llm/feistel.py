"""A keyed permutation of mixed-radix numbers, written with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricing_lake.llm.documents import let

PASSES = 10


def permute(digits: Column, radices: Column, key: str) -> Column:
    """Map an array of digits one-to-one to another, each digit staying below its radix.

    This is a Feistel network whose halves are the even and the odd places. Each pass adds a keyed
    SHA-256 of one half to the other, digit by digit. Any pass can be undone, so different inputs
    never meet, and no result falls outside the format.
    """

    def network(radices: Column) -> Column:
        def one_pass(state: Column, number: Column) -> Column:
            def rests(_: Column, place: Column) -> Column:
                return (place + number) % 2 == 1

            def shift(seed: Column) -> Column:
                return F.transform(
                    state,
                    lambda digit, place: F.when(rests(digit, place), digit).otherwise(
                        (digit + _round_function(seed, place)) % radices[place]
                    ),
                )

            inputs = (
                part.cast("string")
                for part in (number, radices, F.filter(state, rests))
            )
            return let(F.sha2(F.concat_ws(":", F.lit(key), *inputs), 256), shift)

        passes = F.sequence(F.lit(1), F.lit(PASSES))
        return F.aggregate(passes, digits.cast("array<long>"), one_pass)

    return let(radices, network).cast("array<int>")


def _round_function(seed: Column, place: Column) -> Column:
    """Sixty pseudo-random bits, which leave no measurable bias after a small modulus."""
    digest = F.sha2(F.concat(seed, place.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
