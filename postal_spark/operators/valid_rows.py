"""Telling the rows of a release that can be published from those that break a constraint.

A row is valid if its own values pass every check, no other row shares one of its keys,
and every row it refers to is valid.  So a faulty row takes all rows below it along, to
any depth, and localities that are their own ancestors are never valid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_integer_text, parse_integer
from ..release import SourceTable
from ..schema import INT, TableSpec
from ..session import cut_lineage
from ..sources.lines import N_FIELDS
from .hierarchy import hierarchy_order

REASONS = "reasons"


def _present(reasons: list[Column]) -> Column:
    """The reasons that apply, as an array."""
    return F.filter(F.array(F.lit(None).cast("string"), *reasons), lambda r: r.isNotNull())


def _different_rows(table: SourceTable) -> DataFrame:
    """Typed rows, equal ones once, with the faults that only their text shows."""
    names = table.spec.column_names
    if table.staged is None:
        return table.rows().distinct().withColumn(REASONS, _present([]))
    numbers = [c.name for c in table.spec.columns if c.kind == INT]
    faults = [F.when(F.col(c).isNotNull() & ~is_integer_text(F.col(c)), f"{c} is not a number") for c in numbers]
    faults.append(F.when(F.col(N_FIELDS) < len(names), "too few fields"))
    typed = [(parse_integer(F.col(c)) if c in numbers else F.col(c)).alias(c) for c in names]
    rows = table.staged.select(*typed, _present(faults).alias(REASONS))
    # Few combinations of these faults exist, so the set stays small however often a row repeats.
    return rows.groupBy(*names).agg(F.array_distinct(F.flatten(F.collect_set(REASONS))).alias(REASONS))


def _own_faults(spec: TableSpec) -> list[Column]:
    faults = [F.when(F.col(c).isNull(), f"{c} is missing") for c in spec.required_columns]
    for c in spec.columns:
        if c.max_len:
            faults.append(F.when(F.char_length(c.name) > c.max_len, f"{c.name} is too long"))
        if c.domain:
            faults.append(F.when(~F.col(c.name).isin(*c.domain), f"{c.name} is not a known code"))
    return faults


def _with_reason(rows: DataFrame, fault: Column) -> DataFrame:
    return rows.withColumn(REASONS, F.when(fault.isNotNull(), F.array_append(REASONS, fault)).otherwise(F.col(REASONS)))


def mark_rows(table: SourceTable, valid: Mapping[str, DataFrame]) -> DataFrame:
    """The different rows of a table with ``reasons``, empty for a valid row.

    ``valid`` holds the valid rows of the tables that this one refers to; references to
    other tables are not checked.  The result is checkpointed, so it can be read often.
    """
    spec = table.spec
    rows = _different_rows(table)
    rows = cut_lineage(rows.withColumn(REASONS, F.concat(REASONS, _present(_own_faults(spec)))))
    for key in spec.keys:
        complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
        shared = rows.filter(complete).groupBy(*key).agg(F.count("*").alias("_n")).filter("_n > 1")
        rows = _with_reason(rows.join(shared, list(key), "left"), F.when(F.col("_n") > 1, f"{', '.join(key)} is not unique")).drop("_n")
    inner = [k for k in spec.foreign_keys if k.parent == spec.name]
    for key in spec.foreign_keys:
        if key in inner or key.parent not in valid:
            continue
        rows = _referring(rows, key.column, valid[key.parent].select(F.col(key.parent_column).alias("_parent")))
    for key in inner:
        rows = cut_lineage(rows)
        reached = hierarchy_order(rows.filter(F.size(REASONS) == 0)).select(F.col(key.parent_column).alias("_parent"))
        rows = _referring(rows, key.column, reached)
    return cut_lineage(rows.select(*spec.column_names, F.array_sort(REASONS).alias(REASONS)))


def _referring(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents, F.col(column) == F.col("_parent"), "left")
    lost = F.col(column).isNotNull() & F.col("_parent").isNull()
    return _with_reason(joined, F.when(lost, f"{column} refers to no valid row")).drop("_parent")
