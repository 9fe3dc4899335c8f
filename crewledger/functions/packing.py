"""Bit-packing of two integers into one ``bigint`` that preserves the pair's sort order.

Spark computes the maximum of a struct with a sort aggregate, but the maximum of a number with a hash aggregate, which
takes about half the time. The saving matters for the salary history, the largest table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftright, when

from crewledger.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class BitPacker:
    """Stores the second integer in the lowest ``bits`` bits and the first in the rest. Both may be negative."""

    bits: int

    def pack(self, first: ColumnOrName, second: ColumnOrName) -> Column:
        """Pack the pair, returning null if ``first`` is null. A null ``second`` sorts before all other values."""
        low_bits = coalesce(
            as_column(second).cast("bigint") + 2 ** (self.bits - 1), lit(0)
        )
        return as_column(first).cast("bigint") * 2**self.bits + low_bits

    def first(self, packed: ColumnOrName) -> Column:
        return shiftright(packed, self.bits).cast("int")

    def second(self, packed: ColumnOrName) -> Column:
        low_bits = as_column(packed).bitwiseAND(2**self.bits - 1)
        return when(low_bits > 0, low_bits - 2 ** (self.bits - 1)).cast("int")


# An amount needs 32 bits, or 33 if it is nullable. The remaining bits hold day counts spanning millions of years.
DAYS_AMOUNT_PACKER = BitPacker(bits=33)
AMOUNT_DAYS_PACKER = BitPacker(bits=32)
