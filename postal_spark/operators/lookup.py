"""Postal code lookups against the unified table, and lookup-log reports.

Lookups are normalized with built-in string functions.  Reports that count
lookups per CEP first collapse repeated deliveries (copies share a
lookup_id) and pre-aggregate per CEP, so the most requested CEP becomes one
row per task before any shuffle; only then are they joined to the unified
CEPs.  The per-lookup batch resolution reads the log once and leaves a hot CEP to
adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cep import normalize_cep
from ..schema import UNIFIED_COLUMNS

ADDRESS_COLUMNS = [c for c in UNIFIED_COLUMNS if c != "cep"]


def with_cep(lookups: DataFrame) -> DataFrame:
    """Lookups with ``cep``, the normalized cep_text."""
    return lookups.withColumn("cep", normalize_cep(F.col("cep_text")))


def distinct_lookups(lookups: DataFrame) -> DataFrame:
    """One row per lookup_id (repeated deliveries are identical copies)."""
    return lookups.dropDuplicates(["lookup_id"])


def requested_ceps(lookups: DataFrame) -> DataFrame:
    """Distinct lookups with a usable normalized cep (not NULL, not '')."""
    q = with_cep(distinct_lookups(lookups))
    return q.filter(F.col("cep").isNotNull() & (F.col("cep") != F.lit("")))


def unified_cep_set(unified: DataFrame) -> DataFrame:
    return unified.select("cep").filter(F.col("cep").isNotNull()).distinct()


def lookup_cep(unified: DataFrame, cep: str) -> DataFrame:
    """The unified row for one typed CEP (at most one row), or no row."""
    key = normalize_cep(F.lit(cep).cast("string"))
    return unified.filter(F.col("cep") == key).limit(1)


def lookup_cep_json(unified: DataFrame, cep: str) -> DataFrame:
    """The lookup answer as one JSON object with all eight fields, NULLs kept."""
    hit = lookup_cep(unified, cep)
    obj = F.struct(*[F.col(c) for c in UNIFIED_COLUMNS])
    return hit.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def lookup_ceps_batch(lookups: DataFrame, unified: DataFrame) -> DataFrame:
    """Every lookup row with its address: one row per matching distinct unified row,
    or one row with found = false and NULL address on a miss."""
    q = with_cep(lookups).select("lookup_id", "requested_at", "cep")
    addresses = unified.distinct().withColumn("_hit", F.lit(True))
    joined = q.join(addresses, "cep", "left")
    return joined.select(
        "lookup_id",
        "requested_at",
        "cep",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        *ADDRESS_COLUMNS,
    )


def lookup_requested(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Each different CEP that was asked for, once, with its address in a stored table or found = false.

    ``stored`` has one row per CEP.  If it is bucketed by CEP, its rows are not moved.
    """
    asked = with_cep(lookups).select("cep").filter("cep <> ''").distinct()
    joined = asked.join(stored.select("cep", F.struct(*ADDRESS_COLUMNS).alias("_address")), "cep", "left")
    return joined.select("cep", F.col("_address").isNotNull().alias("found"), "_address.*")


def lookup_misses(lookups: DataFrame, unified: DataFrame) -> DataFrame:
    """Requested CEPs absent from the unified table, with counts and first/last request."""
    per_cep = requested_ceps(lookups).groupBy("cep").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return per_cep.join(unified_cep_set(unified), "cep", "left_anti")


def top_requested_ceps(lookups: DataFrame, unified: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested CEPs, exactly; ties by CEP in code-point order."""
    counts = requested_ceps(lookups).groupBy("cep").agg(F.count(F.lit(1)).alias("lookups"))
    top = counts.orderBy(F.desc("lookups"), F.asc("cep")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("lookups"), F.asc("cep")))
    )
    known = unified_cep_set(unified).withColumn("_hit", F.lit(True))
    return ranked.join(known, "cep", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "cep",
        "lookups",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
    )


def lookup_hits_by_state(lookups: DataFrame, unified: DataFrame) -> DataFrame:
    """Distinct lookups per UTC day and state of the address found (NULL state = miss)."""
    per_day_cep = (
        requested_ceps(lookups)
        .withColumn("day", F.to_date("requested_at"))
        .groupBy("day", "cep")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    states = unified.select("cep", "uf").filter(F.col("cep").isNotNull()).distinct()
    return (
        per_day_cep.join(states, "cep", "left")
        .groupBy("day", "uf")
        .agg(F.sum("_n").alias("lookups"))
    )


def unified_counts_by_state(unified: DataFrame) -> DataFrame:
    """Rows, distinct CEPs, rows without official code and repeated CEPs per state."""
    per_uf_cep = unified.groupBy("uf", "cep").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("municipio_cod_ibge").isNull()).alias("_no_code"),
    )
    per_cep = (
        per_uf_cep.filter(F.col("cep").isNotNull())
        .groupBy("cep")
        .agg(F.sum("_n").alias("_mult"))
    )
    return (
        per_uf_cep.join(per_cep, "cep", "left")
        .groupBy("uf")
        .agg(
            F.sum("_n").alias("rows"),
            F.count("cep").alias("ceps"),
            F.sum("_no_code").alias("without_ibge"),
            F.count_if(F.col("_mult") > 1).alias("repeated_ceps"),
        )
    )


def normalized_ceps(lookups: DataFrame) -> DataFrame:
    """lookup_id, cep_text and its normalized form, one row per lookup row."""
    return lookups.select("lookup_id", "cep_text", normalize_cep(F.col("cep_text")).alias("cep"))
