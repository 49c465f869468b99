"""Readers of typed source tables: clean text, keep integer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean
from ..schema import INT, SPECS, TableSpec


def clean_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns: text cleaned (blank as NULL), integers as bigint.

    Rows are neither validated nor dropped; repeated rows stay repeated.
    """
    cols = []
    for c in spec.columns:
        if c.kind == INT:
            cols.append(F.col(c.name).cast("bigint").alias(c.name))
        else:
            cols.append(clean(F.col(c.name).cast("string")).alias(c.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and clean it with the table's spec."""
    return clean_table(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), SPECS[name])
