"""Addresses of all releases with their periods of validity.

The history has one row per address and unbroken period: the columns of the unified
table, ``valid_from`` and ``valid_to``, which is NULL while the address is in force.
A release adds one grouping of the rows still in force; closed periods pass unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import UNIFIED_COLUMNS
from .lookup import ADDRESS_COLUMNS, distinct_lookups, with_cep


def extend_history(history: DataFrame | None, unified: DataFrame, since: datetime) -> DataFrame:
    """The history with one more release, in force from ``since`` (with a time zone).

    Releases are added in the order of their dates.  Adding the last one again changes
    nothing; another one of the same date takes its place.  Equal addresses count once.
    """
    now = F.lit(since)
    rows = unified.select(*UNIFIED_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("held"))
    closed = None
    if history is not None:
        # A period that ended at this very date may go on after all.
        in_force = F.col("valid_to").isNull() | (F.col("valid_to") >= now)
        closed = history.filter(~in_force)
        rows = rows.unionByName(history.filter(in_force).select(*UNIFIED_COLUMNS, "valid_from", F.lit(False).alias("held")))
    periods = rows.groupBy(*UNIFIED_COLUMNS).agg(F.min("valid_from").alias("valid_from"), F.bool_or("held").alias("held"))
    periods = periods.select(
        *UNIFIED_COLUMNS, F.coalesce("valid_from", now).alias("valid_from"), F.when(~F.col("held"), now).alias("valid_to")
    ).filter("valid_to IS NULL OR valid_from < valid_to")
    return periods if closed is None else closed.unionByName(periods)


def lookup_as_of(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Each different lookup with the addresses in force when it was requested.

    One row per matching address; a lookup without any has found = false and NULLs.
    """
    asked = with_cep(distinct_lookups(lookups)).select("lookup_id", "requested_at", "cep")
    periods = history.withColumnRenamed("cep", "_cep")
    in_force = (F.col("requested_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("requested_at") < F.col("valid_to")))
    joined = asked.join(periods, (F.col("cep") == F.col("_cep")) & in_force, "left")
    return joined.select("lookup_id", "cep", F.col("_cep").isNotNull().alias("found"), "valid_from", "valid_to", *ADDRESS_COLUMNS)
