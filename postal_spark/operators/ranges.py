"""Finding the CEP ranges that hold a CEP, without comparing every CEP with every range.

A range of numbers is a handful of decimal blocks: 12345000 to 12346999 is the two
blocks 12345*** and 12346***.  Ranges are cut into such blocks (at most 18 of each
size) and a CEP belongs to nine blocks, one of each size, so an equality join on the
block finds all ranges of a CEP, however they overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 8


def is_full_cep(c: Column) -> Column:
    """True for exactly eight ASCII digits."""
    return c.rlike(rf"\A[0-9]{{{DIGITS}}}\z")


def _numbers(start: str, end: str) -> str:
    """SQL for the whole numbers from start up to, not including, end."""
    return f"if({start} < {end}, sequence({start}, {end} - 1), CAST(array() AS array<bigint>))"


def range_blocks(ranges: DataFrame, first: str, last: str) -> DataFrame:
    """The other columns of ``ranges`` with ``power`` and ``block``, one row per decimal block.

    A block holds the CEPs whose number divided by 10 ** power is ``block``.  A range
    with an end that is NULL or not a full CEP, or that ends before it starts, has none.
    """
    others = [c for c in ranges.columns if c not in (first, last)]
    valid = ranges.filter(is_full_cep(F.col(first)) & is_full_cep(F.col(last)))
    ends = valid.select(*others, F.col(first).cast("bigint").alias("_a"), (F.col(last).cast("bigint") + 1).alias("_b")).filter("_a < _b")
    levels = []
    for power in range(DIGITS + 1):
        size = 10**power
        low, high = f"((_a + {size - 1}) div {size})", f"(_b div {size})"
        # Blocks that a block of the next size covers are left to that one.
        up_low, up_high = f"((_a + {10 * size - 1}) div {10 * size} * 10)", f"(_b div {10 * size} * 10)"
        around = f"concat({_numbers(low, up_low)}, {_numbers(up_high, high)})"
        found = f"if({up_low} < {up_high}, {around}, {_numbers(low, high)})"
        levels.append(f"transform({found}, x -> struct({power} AS power, x AS block))")
    return ends.select(*others, F.expr(f"inline(concat({', '.join(levels)}))"))


def locate_ceps(ceps: DataFrame, ranges: DataFrame, first: str, last: str) -> DataFrame:
    """``ceps`` (column ``cep`` and others, one row per full CEP) with what the ranges around each name.

    Every other column of ``ranges`` becomes the ascending list of its distinct
    non-NULL values over the ranges that hold the CEP, empty if there are none.
    """
    names = [c for c in ranges.columns if c not in (first, last)]
    blocks = range_blocks(ranges, first, last).distinct()
    powers = F.transform(
        F.array(*(F.lit(10**p) for p in range(DIGITS + 1))),
        lambda size, i: F.struct(i.alias("power"), F.floor(F.col("cep").cast("bigint") / size).alias("block")),
    )
    keyed = ceps.select(*ceps.columns, F.inline(powers))
    held = keyed.join(blocks, ["power", "block"], "left")
    return held.groupBy(*ceps.columns).agg(*(F.sort_array(F.collect_set(c)).alias(c) for c in names))
