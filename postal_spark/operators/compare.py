"""What changed between the unified tables of two releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import UNIFIED_COLUMNS


def _sides() -> list[Column]:
    return [F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new")]


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per CEP whose set of addresses differs between two unified tables.

    ``change`` is 'added', 'removed' or 'changed'.  For 'changed', ``changed_columns``
    lists by name the columns whose sets of values differ; it is empty if only their
    combination does.  Repeated rows and rows without a CEP do not count, NULL equals NULL.
    """
    rows = None
    for df, is_new in ((old, False), (new, True)):
        part = df.select(*UNIFIED_COLUMNS, F.lit(not is_new).alias("in_old"), F.lit(is_new).alias("in_new"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.filter("cep IS NOT NULL").groupBy(*UNIFIED_COLUMNS).agg(*_sides())
    ceps = rows.groupBy("cep").agg(*_sides(), F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"))
    ceps = ceps.filter("differs").withColumn(
        "change", F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    )

    # Values are compared one column at a time, so no list of addresses is ever built for a CEP.
    columns = [c for c in UNIFIED_COLUMNS if c != "cep"]
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns))
    changed = rows.join(ceps.filter("change = 'changed'").select("cep"), "cep", "left_semi")
    values = changed.select("cep", "in_old", "in_new", F.inline(values)).groupBy("cep", "column", "value").agg(*_sides())
    differing = values.filter("in_old <> in_new").groupBy("cep").agg(F.sort_array(F.collect_set("column")).alias("differing"))
    listed = F.when(F.col("change") == "changed", F.coalesce("differing", F.array().cast("array<string>")))
    return ceps.join(differing, "cep", "left").select("cep", "change", listed.alias("changed_columns"))
