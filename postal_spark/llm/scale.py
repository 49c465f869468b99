"""Staging and joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postal_spark.session import ensure_checkpoint_dir, scratch_path

#: Groups joined by broadcast: the largest ones. Any other group then holds under 1/HEAVY of the rows.
HEAVY = 1000
ROW = "_row_number_"
#: Folders staged inside the innermost running `settle` of this thread.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and go on from the written copy.

    This cuts lineage: a lost executor costs only the stages after the copy.  The
    copies stay in the folder for as long as the caller keeps it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    if _copies.get() is not None:
        _copies.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage what ``build`` returns, then delete the copies that ``build`` staged on the way.

    Only copies of this call are deleted, so jobs in other threads keep theirs.
    """
    copies: list[str] = []
    outer = _copies.set(copies)
    try:
        built = build()
    finally:
        _copies.reset(outer)
    result = stage(built, label)
    jvm = result.sparkSession._jvm
    for path in copies:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(result.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def number_rows(df: DataFrame, label: str) -> DataFrame:
    """A staged copy with a unique number per row, which tells repeated rows and NULL ids apart."""
    return stage(df.withColumn(ROW, F.monotonically_increasing_id()), label)


def spread_join(rows: DataFrame, groups: DataFrame, key: str, weight: str, spread_by: Column) -> DataFrame:
    """``rows.join(groups, key, "left")`` for groups with one row per key, however large a group is.

    ``weight`` is the column of groups that counts its rows.  The ``HEAVY`` largest
    groups are broadcast, which is a fixed number of rows; their rows then spread
    over all tasks by ``spread_by`` instead of meeting in one.  ``groups`` is read
    twice, so stage it first.
    """
    values = [c for c in groups.columns if c != key]
    heavy = groups.orderBy(F.desc(weight), key).limit(HEAVY)
    heavy = F.broadcast(heavy.select(F.col(key).alias("_heavy"), F.struct(*values).alias("_heavy_values")))
    light = groups.select(
        F.xxhash64(key).alias("_hash"), F.col(key).alias("_light"), F.struct(*values).alias("_light_values")
    )
    is_heavy = F.col("_heavy").isNotNull()
    joined = rows.join(heavy, F.col(key) == F.col("_heavy"), "left").withColumn(
        "_spread", F.when(is_heavy, F.xxhash64(spread_by)).otherwise(F.xxhash64(key))
    )
    found = (F.col("_spread") == F.col("_hash")) & (F.col(key) == F.col("_light")) & ~is_heavy
    joined = joined.join(light, found, "left")
    value = F.coalesce("_heavy_values", "_light_values")
    return joined.select(*rows.columns, *[value[c].alias(c) for c in values])
