"""Lookup jobs over the unified table derived from a staged release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, lookup
from ..operators.address_match import assign_ceps, fit_street_index, looks_like_address
from ..operators.ranges import is_full_cep, locate_ceps
from ..operators.street_search import search_streets as find_streets
from ..operators.suggest import suggest_ceps
from ..operators.typed_addresses import assign_typed
from . import reading
from .sql_fragments import LOOKUPS_CTE, UNIFIED_CTE, normalized
from .unification import unified_ceps


def _lookups(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/cep_lookups.parquet")


def lookup_cep(spark: SparkSession, root: str, cep: str = " 01000-000 ") -> DataFrame:
    return lookup.lookup_cep(unified_ceps(spark, root), cep)


def lookup_cep_json(spark: SparkSession, root: str, cep: str = "01000000") -> DataFrame:
    return lookup.lookup_cep_json(unified_ceps(spark, root), cep)


def lookup_ceps_batch(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_ceps_batch(_lookups(spark, root), unified_ceps(spark, root))


def lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_misses(_lookups(spark, root), unified_ceps(spark, root))


def suggest_ceps_for_misses(spark: SparkSession, root: str) -> DataFrame:
    """Requested CEPs that no address has, with the existing codes their users probably meant."""
    return suggest_ceps(_lookups(spark, root), unified_ceps(spark, root))


def top_requested_ceps(spark: SparkSession, root: str) -> DataFrame:
    return lookup.top_requested_ceps(_lookups(spark, root), unified_ceps(spark, root))


def lookup_hits_by_state(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_hits_by_state(_lookups(spark, root), unified_ceps(spark, root))


def unified_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    return lookup.unified_counts_by_state(unified_ceps(spark, root))


def approx_distinct_requested_ceps(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_requested_ceps(_lookups(spark, root))


def approx_top_requested_ceps(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_requested_ceps(_lookups(spark, root))


def approx_lookup_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_lookup_delay_quantiles(_lookups(spark, root))


# Reference SQL (DuckDB, staged tables as views) stating what the jobs return.

LOOKUP_MISSES_SQL = (
    f"{UNIFIED_CTE}{LOOKUPS_CTE} SELECT cep, count(DISTINCT lookup_id) AS lookups, "
    "min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at FROM req "
    "WHERE cep NOT IN (SELECT cep FROM uni WHERE cep IS NOT NULL) GROUP BY cep"
)
TOP_REQUESTED_CEPS_SQL = (
    f"{UNIFIED_CTE}{LOOKUPS_CTE}, c AS (SELECT cep, count(DISTINCT lookup_id) AS lookups FROM req "
    "GROUP BY cep ORDER BY lookups DESC, cep LIMIT 20) "
    "SELECT CAST(row_number() OVER (ORDER BY lookups DESC, cep) AS INTEGER) AS rank, cep, lookups, "
    "cep IN (SELECT cep FROM uni WHERE cep IS NOT NULL) AS found FROM c"
)
LOOKUP_HITS_BY_STATE_SQL = (
    f"{UNIFIED_CTE}{LOOKUPS_CTE} SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS day, u.uf, "
    "count(DISTINCT r.lookup_id) AS lookups FROM req r "
    "LEFT JOIN (SELECT DISTINCT cep, uf FROM uni) u ON r.cep = u.cep GROUP BY 1, 2"
)
UNIFIED_COUNTS_BY_STATE_SQL = (
    f"{UNIFIED_CTE}, m AS (SELECT cep, count(*) AS n FROM uni WHERE cep IS NOT NULL GROUP BY cep) "
    "SELECT u.uf, count(*) AS rows, count(DISTINCT u.cep) AS ceps, "
    "count(*) FILTER (WHERE u.municipio_cod_ibge IS NULL) AS without_ibge, "
    "count(DISTINCT u.cep) FILTER (WHERE m.n > 1) AS repeated_ceps "
    "FROM uni u LEFT JOIN m ON u.cep = m.cep GROUP BY u.uf"
)
LOOKUP_CEPS_BATCH_SQL = (
    f"{UNIFIED_CTE}, d AS (SELECT DISTINCT * FROM uni), "
    f"q AS (SELECT lookup_id, requested_at, {normalized('cep_text')} AS cep FROM cep_lookups) "
    "SELECT q.lookup_id, q.requested_at, q.cep, d.cep IS NOT NULL AS found, d.logradouro, "
    "d.complemento, d.bairro, d.municipio, d.municipio_cod_ibge, d.uf, d.nome "
    "FROM q LEFT JOIN d ON q.cep = d.cep"
)


def cep_from_address_text(spark: SparkSession, root: str) -> DataFrame:
    """Lookups typed as addresses, with the CEP the street-name index assigns."""
    lk = _lookups(spark, root).dropDuplicates(["lookup_id"])
    typed = lk.filter(looks_like_address(F.col("cep_text"))).select("lookup_id", "cep_text")
    index = fit_street_index(unified_ceps(spark, root))
    return assign_ceps(typed, index).select("lookup_id", "cep_text", "assigned_cep", "candidates")


def is_held_out(address_id: Column) -> Column:
    """One typed address in four, kept from learning so that accuracy can be measured on it."""
    return F.crc32(address_id.cast("string")) % 4 == 0


def ceps_of_typed_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Delivery addresses typed as text, with the CEP that a matcher learned from confirmed ones assigns."""
    typed = spark.read.parquet(f"{root.rstrip('/')}/typed_addresses.parquet")
    assigned = assign_typed(typed, unified_ceps(spark, root), ~is_held_out(F.col("address_id")))
    return assigned.withColumn("held_out", is_held_out(F.col("address_id")))


def locate_missed_ceps(spark: SparkSession, root: str) -> DataFrame:
    """Requested CEPs that no address has, with the states, localities and neighbourhoods whose ranges hold them."""
    missed = lookup_misses(spark, root).select("cep", "lookups").filter(is_full_cep(F.col("cep")))
    sources = (
        (reading.read_state_ranges, "ufe_sg", "ufs", "ufe_cep_ini", "ufe_cep_fim"),
        (reading.read_locality_ranges, "loc_nu", "localities", "loc_cep_ini", "loc_cep_fim"),
        (reading.read_neighbourhood_ranges, "bai_nu", "neighbourhoods", "fcb_cep_ini", "fcb_cep_fim"),
    )
    ranges = None
    for read, owner, name, first, last in sources:
        part = read(spark, root).select(F.col(owner).alias(name), F.col(first).alias("first"), F.col(last).alias("last"))
        ranges = part if ranges is None else ranges.unionByName(part, allowMissingColumns=True)
    return locate_ceps(missed, ranges, "first", "last")


def search_streets(
    spark: SparkSession, root: str, uf: str = "SP", municipio: str = "monte alvorada paulista", term: str = "sao"
) -> DataFrame:
    """Streets of a municipality by part of their name, ignoring case and accents."""
    return find_streets(
        reading.read_streets(spark, root),
        reading.read_neighbourhoods(spark, root),
        reading.read_localities(spark, root),
        reading.read_locality_variants(spark, root),
        reading.read_street_variants(spark, root),
        uf,
        municipio,
        term,
    )
