"""Reading published tables back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import UNIFIED, UNIFIED_COLUMNS


def read_published(spark: SparkSession, name: str = UNIFIED, database: str | None = None) -> DataFrame:
    """Every row of a published unified table, by its physical name."""
    qualified = f"{database}.{name}" if database else name
    return spark.table(qualified).select(*UNIFIED_COLUMNS)
