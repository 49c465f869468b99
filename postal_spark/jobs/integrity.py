"""Integrity-check jobs over a staged release."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, release_check
from ..plans.quarantine import quarantine_release_lines
from ..schema import LINE_TABLES, TYPED_TABLES
from ..session import scratch_path
from ..sources.staged import read_staged_release
from .sql_fragments import (
    UNIFIED_CTE,
    all_sources_cte,
    domains_sql,
    foreign_key_sql,
    lengths_sql,
    not_null_sql,
    quarantine_sql,
    unified_faults_sql,
    unique_sql,
)
from .unification import unified_ceps


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(read_staged_release(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_keys(read_staged_release(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(read_staged_release(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_lengths(read_staged_release(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_domains(read_staged_release(spark, root))


def check_unified_ceps(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unified_ceps(unified_ceps(spark, root))


def check_release(spark: SparkSession, root: str) -> DataFrame:
    lines = spark.read.parquet(f"{root.rstrip('/')}/release_lines.parquet")
    return release_check.check_release(
        read_staged_release(spark, root, TYPED_TABLES), unified_ceps(spark, root), lines
    )


def quarantine_invalid_lines(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Load the eight raw files: accepted lines as typed tables, rejected lines
    (with every reason) into a quarantine table, which is returned."""
    release = read_staged_release(spark, root, LINE_TABLES)
    target = database or f"postal_{uuid.uuid4().hex[:10]}"
    if database is None:
        spark.sql(f"CREATE DATABASE `{target}` LOCATION '{scratch_path(spark, target)}'")
    return quarantine_release_lines(spark, release, target)


# Reference SQL (DuckDB, staged tables as views) stating what the jobs return.
_SOURCES = all_sources_cte()
_WITH_UNIFIED = _SOURCES + ", " + UNIFIED_CTE[len("WITH "):]

CHECK_UNIQUE_SQL = f"{_SOURCES} {unique_sql()}"
CHECK_FOREIGN_KEYS_SQL = f"{_SOURCES} {foreign_key_sql()}"
CHECK_NOT_NULL_SQL = f"{_SOURCES} {not_null_sql()}"
CHECK_LENGTHS_SQL = f"{_SOURCES} {lengths_sql()}"
CHECK_DOMAINS_SQL = f"{_SOURCES} {domains_sql()}"
CHECK_UNIFIED_CEPS_SQL = f"{UNIFIED_CTE} {unified_faults_sql()}"
QUARANTINE_INVALID_LINES_SQL = f"{_SOURCES} {quarantine_sql()}"
CHECK_RELEASE_SQL = (
    f"{_WITH_UNIFIED}, f AS ("
    f"SELECT table_name, 'unique' AS rule, key_columns AS column_name, n_rows FROM ({unique_sql()}) "
    f"UNION ALL SELECT table_name, 'foreign_key', column_name, n_rows FROM ({foreign_key_sql()}) "
    f"UNION ALL SELECT table_name, 'not_null', column_name, n_rows FROM ({not_null_sql()}) "
    f"UNION ALL SELECT table_name, 'length', column_name, n_rows FROM ({lengths_sql()}) "
    f"UNION ALL SELECT table_name, rule, column_name, n_rows FROM ({domains_sql()}) "
    f"UNION ALL SELECT 'cep_unificado', rule, column_name, n_rows FROM ({unified_faults_sql()})) "
    "SELECT table_name, rule, column_name, count(*) AS n_findings, sum(n_rows) AS n_rows FROM f "
    "GROUP BY table_name, rule, column_name"
)
