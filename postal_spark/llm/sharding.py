"""Shard assignment by jump consistent hashing, as DataFrame expressions.

A key jumps from shard to shard by a pseudo-random sequence of its own until the
next jump would pass the last shard (Lamping and Veach, 2014).  No ring table is
needed, and one more shard takes 1/(n+1) of the keys from the others and moves no
other key.  The sequence is the published one, computed with 128-bit decimals since
SQL integers do not wrap around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postal_spark.llm.scale import stage

_MULTIPLIER = "2862933555777941757"
_WRAP = "18446744073709551616"


def _decimal(value: str) -> Column:
    return F.lit(value).cast("decimal(20,0)")


def _jumps(key: Column, shards: int) -> Column:
    """The last jump below ``shards`` and the one after it, for a 64-bit key."""
    start = F.struct(
        F.pmod(key.cast("decimal(20,0)") + _decimal(_WRAP), _decimal(_WRAP)).cast("decimal(20,0)").alias("state"),
        F.lit(-1).cast("bigint").alias("at"),
        F.lit(0).cast("bigint").alias("next"),
    )

    def jump(s: Column, _: Column) -> Column:
        state = F.pmod(s["state"] * F.lit(_MULTIPLIER).cast("decimal(19,0)") + F.lit(1), _decimal(_WRAP)).cast("decimal(20,0)")
        high = F.floor(state / F.lit(1 << 33)).cast("bigint") + 1
        after = F.floor((s["next"] + 1) * (F.lit(float(1 << 31)) / high.cast("double"))).cast("bigint")
        moved = F.struct(state.alias("state"), s["next"].alias("at"), after.alias("next"))
        return F.when(s["next"] < shards, moved).otherwise(s)

    # Every jump passes one shard at least, so `shards` steps always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to shards-1) of a 64-bit integer key."""
    return _jumps(key, shards)["at"].cast("int")


def assign_shards(
    df: DataFrame, key: str, shards: int, order: list[str] | None = None, rows_per_block: int = 200_000
) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot`` (gapless within the shard, from 0).

    Keys of any type are hashed first; NULL keys share one shard.  Slots follow no
    single sort of a shard, which may be far larger than a task: rows are numbered
    inside blocks of about ``rows_per_block`` rows, and each block starts where the
    blocks before it in the shard end.  Rows that repeat a key get different slots.
    A column that ``df`` already has under one of these names is replaced.
    """
    made = ["shard", "grown_shard", "slot"]
    kept = [c for c in df.columns if c not in made]
    blocks = max(1, -(-df.count() // (rows_per_block * shards)))
    order = order or [key]
    path = _jumps(F.xxhash64(key), shards)
    placed = df.select(*kept, path.alias("_path")).select(
        *kept,
        F.col("_path.at").cast("int").alias("shard"),
        F.when(F.col("_path.next") == shards, shards).otherwise(F.col("_path.at")).cast("int").alias("grown_shard"),
        # Repeated keys spread over blocks by the other columns of the order.
        F.pmod(F.xxhash64(*order, F.lit(5)), F.lit(blocks)).alias("_block"),
    )
    placed = stage(placed, "sharded")
    sizes = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    before = "coalesce(sum(_rows) OVER (PARTITION BY shard ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    starts = sizes.select("shard", "_block", F.expr(before).alias("_start"))
    by = ", ".join(f"`{c}`" for c in order)
    number = F.expr(f"row_number() OVER (PARTITION BY shard, _block ORDER BY {by})")
    return (
        placed.withColumn("_number", number)
        .join(starts, ["shard", "_block"])
        .select(*kept, "shard", "grown_shard", (F.col("_start") + F.col("_number") - 1).alias("slot"))
    )
