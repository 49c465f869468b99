"""Jobs of the locality tree and the unified address table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hierarchy, unify
from ..sources.staged import read_staged_release
from ..sources.tables import read_table
from .sql_fragments import (
    BOX_BRANCH,
    CEP_SOURCES_CTE,
    DISTRICT_BRANCH,
    LARGE_USER_BRANCH,
    LOCALITY_BRANCH,
    POSTAL_UNIT_BRANCH,
    STREET_BRANCH,
    UNIFIED_CTE,
    cleaned,
)

CEP_SOURCES = (
    "log_localidade",
    "log_bairro",
    "log_logradouro",
    "log_cpc",
    "log_grande_usuario",
    "log_unid_oper",
)


def cep_release(spark: SparkSession, root: str):
    return read_staged_release(spark, root, CEP_SOURCES)


def _loc(spark, root) -> DataFrame:
    return read_table(spark, root, "log_localidade")


def join_parent(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.join_parent(_loc(spark, root))


def effective_municipality(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.effective_municipality(_loc(spark, root))


def hierarchy_order(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.hierarchy_order(_loc(spark, root))


def locality_cycles(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.locality_cycles(_loc(spark, root))


def street_ceps(spark: SparkSession, root: str) -> DataFrame:
    r = cep_release(spark, root)
    return unify.street_ceps(r.df("log_logradouro"), r.df("log_bairro"), r.df("log_localidade"))


def locality_ceps(spark: SparkSession, root: str) -> DataFrame:
    return unify.locality_ceps(_loc(spark, root))


def district_ceps(spark: SparkSession, root: str) -> DataFrame:
    return unify.district_ceps(_loc(spark, root))


def community_box_ceps(spark: SparkSession, root: str) -> DataFrame:
    r = cep_release(spark, root)
    return unify.community_box_ceps(r.df("log_cpc"), r.df("log_localidade"))


def large_user_ceps(spark: SparkSession, root: str) -> DataFrame:
    r = cep_release(spark, root)
    return unify.large_user_ceps(r.df("log_grande_usuario"), r.df("log_bairro"), r.df("log_localidade"))


def postal_unit_ceps(spark: SparkSession, root: str) -> DataFrame:
    r = cep_release(spark, root)
    return unify.postal_unit_ceps(r.df("log_unid_oper"), r.df("log_bairro"), r.df("log_localidade"))


def unified_ceps(spark: SparkSession, root: str) -> DataFrame:
    return unify.unified_ceps(cep_release(spark, root))


def branch_counts(spark: SparkSession, root: str) -> DataFrame:
    return unify.branch_counts(cep_release(spark, root))


# Reference SQL (DuckDB, staged tables as views) stating what the jobs return.

STREET_CEPS_SQL = f"{CEP_SOURCES_CTE} {STREET_BRANCH}"
LOCALITY_CEPS_SQL = f"{CEP_SOURCES_CTE} {LOCALITY_BRANCH}"
DISTRICT_CEPS_SQL = f"{CEP_SOURCES_CTE} {DISTRICT_BRANCH}"
COMMUNITY_BOX_CEPS_SQL = f"{CEP_SOURCES_CTE} {BOX_BRANCH}"
LARGE_USER_CEPS_SQL = f"{CEP_SOURCES_CTE} {LARGE_USER_BRANCH}"
POSTAL_UNIT_CEPS_SQL = f"{CEP_SOURCES_CTE} {POSTAL_UNIT_BRANCH}"
UNIFIED_CEPS_SQL = f"{UNIFIED_CTE} SELECT * FROM uni"
EFFECTIVE_MUNICIPALITY_SQL = (
    f"{CEP_SOURCES_CTE} SELECT loc_nu, municipio, code AS municipio_cod_ibge FROM mun"
)
JOIN_PARENT_SQL = (
    f"{CEP_SOURCES_CTE} SELECT c.loc_nu, p.loc_nu AS parent_loc_nu, p.loc_no AS parent_loc_no, "
    "p.mun_nu AS parent_mun_nu FROM loc c JOIN loc p ON c.loc_nu_sub = p.loc_nu"
)
BRANCH_COUNTS_SQL = (
    f"{CEP_SOURCES_CTE} SELECT * FROM ("
    f"SELECT 'street' AS branch, count(*) AS rows FROM ({STREET_BRANCH}) "
    f"UNION ALL SELECT 'locality', count(*) FROM ({LOCALITY_BRANCH}) "
    f"UNION ALL SELECT 'district', count(*) FROM ({DISTRICT_BRANCH}) "
    f"UNION ALL SELECT 'community_box', count(*) FROM ({BOX_BRANCH}) "
    f"UNION ALL SELECT 'large_user', count(*) FROM ({LARGE_USER_BRANCH}) "
    f"UNION ALL SELECT 'postal_unit', count(*) FROM ({POSTAL_UNIT_BRANCH}))"
    " UNION ALL SELECT 'total', count(*) FROM ("
    + " UNION ALL ".join([STREET_BRANCH, LOCALITY_BRANCH, DISTRICT_BRANCH, BOX_BRANCH,
                          LARGE_USER_BRANCH, POSTAL_UNIT_BRANCH]) + ")"
)
HIERARCHY_ORDER_SQL = (
    f"WITH RECURSIVE loc AS ({cleaned('log_localidade')}), "
    "h(loc_nu, depth, root_loc_nu) AS (SELECT loc_nu, 0, loc_nu FROM loc WHERE loc_nu_sub IS NULL "
    "UNION ALL SELECT c.loc_nu, h.depth + 1, h.root_loc_nu FROM loc c JOIN h ON c.loc_nu_sub = h.loc_nu) "
    "SELECT loc_nu, CAST(depth AS INTEGER) AS depth, root_loc_nu FROM h"
)
LOCALITY_CYCLES_SQL = (
    f"WITH RECURSIVE loc AS ({cleaned('log_localidade')}), "
    "h(loc_nu) AS (SELECT loc_nu FROM loc WHERE loc_nu_sub IS NULL "
    "UNION ALL SELECT c.loc_nu FROM loc c JOIN h ON c.loc_nu_sub = h.loc_nu), "
    "stuck AS (SELECT loc_nu, loc_nu_sub FROM loc WHERE loc_nu NOT IN (SELECT loc_nu FROM h)), "
    "walk(start, cur, path) AS (SELECT loc_nu, loc_nu_sub, [loc_nu] FROM stuck "
    "UNION ALL SELECT w.start, s.loc_nu_sub, list_append(w.path, w.cur) FROM walk w "
    "JOIN stuck s ON s.loc_nu = w.cur WHERE NOT list_contains(w.path, w.cur)) "
    "SELECT start AS loc_nu, CASE WHEN bool_or(cur = start) THEN 'cycle' "
    "WHEN bool_or(cur NOT IN (SELECT loc_nu FROM loc)) THEN 'missing_parent' ELSE 'under_cycle' END AS reason "
    "FROM walk GROUP BY start"
)


def join_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Streets, large users and postal units with the names of their locality and
    neighbourhood (first neighbourhood for streets); rows without both are dropped."""
    r = cep_release(spark, root)
    loc = r.df("log_localidade").select(F.col("loc_nu").alias("_l"), F.col("loc_no").alias("localidade"))
    bai = r.df("log_bairro").select(F.col("bai_nu").alias("_b"), F.col("bai_no").alias("bairro"))
    parts = []
    for table, key, bai_col in (
        ("log_logradouro", "log_nu", "bai_nu_ini"),
        ("log_grande_usuario", "gru_nu", "bai_nu"),
        ("log_unid_oper", "uop_nu", "bai_nu"),
    ):
        rows = r.df(table).select(F.col(key).alias("id"), "loc_nu", F.col(bai_col).alias("bai_nu"))
        joined = rows.join(loc, F.col("loc_nu") == F.col("_l")).join(bai, F.col("bai_nu") == F.col("_b"))
        parts.append(joined.select(F.lit(table).alias("source"), "id", "loc_nu", "localidade", "bai_nu", "bairro"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def filter_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Localities and postal units with the branch of the unified table they are
    eligible for, or NULL with the rule that excludes them."""
    loc = _loc(spark, root)
    parent = loc.select(F.col("loc_nu").alias("_p"), F.col("mun_nu").alias("_p_mun"))
    with_parent = loc.join(parent, F.col("loc_nu_sub") == F.col("_p"), "left")
    loc_rows = with_parent.select(
        F.lit("log_localidade").alias("source"),
        F.col("loc_nu").alias("id"),
        F.when(F.col("cep").isNull(), F.lit(None))
        .when(F.col("loc_nu_sub").isNull() & F.col("mun_nu").isNotNull(), F.lit("locality"))
        .when(F.col("loc_nu_sub").isNotNull() & F.col("_p_mun").isNotNull(), F.lit("district"))
        .alias("branch"),
        F.when(F.col("cep").isNull(), F.lit("no_cep"))
        .when(F.col("loc_nu_sub").isNull() & F.col("mun_nu").isNull(), F.lit("no_official_code"))
        .when(F.col("loc_nu_sub").isNotNull() & F.col("_p").isNull(), F.lit("parent_missing"))
        .when(F.col("loc_nu_sub").isNotNull() & F.col("_p_mun").isNull(), F.lit("parent_without_code"))
        .alias("excluded_by"),
    )
    mun = hierarchy.effective_municipality(loc).select(
        F.col("loc_nu").alias("_m"), F.col("municipio_cod_ibge").alias("_code")
    )
    bai = read_table(spark, root, "log_bairro").select(F.col("bai_nu").alias("_b"))
    units = (
        read_table(spark, root, "log_unid_oper")
        .join(mun, F.col("loc_nu") == F.col("_m"), "left")
        .join(bai, F.col("bai_nu") == F.col("_b"), "left")
    )
    unit_rows = units.select(
        F.lit("log_unid_oper").alias("source"),
        F.col("uop_nu").alias("id"),
        F.when(F.col("_code").isNotNull() & F.col("_b").isNotNull(), F.lit("postal_unit")).alias("branch"),
        F.when(F.col("_m").isNull(), F.lit("locality_missing"))
        .when(F.col("_code").isNull(), F.lit("no_official_code"))
        .when(F.col("_b").isNull(), F.lit("neighbourhood_missing"))
        .alias("excluded_by"),
    )
    return loc_rows.unionByName(unit_rows)
JOIN_DIMENSIONS_SQL = f"{CEP_SOURCES_CTE} " + " UNION ALL ".join(
    f"SELECT '{t}' AS source, x.{k} AS id, x.loc_nu, l.loc_no AS localidade, x.{b} AS bai_nu, "
    f"n.bai_no AS bairro FROM {alias} x JOIN loc l ON x.loc_nu = l.loc_nu JOIN bai n ON x.{b} = n.bai_nu"
    for t, alias, k, b in (
        ("log_logradouro", "st", "log_nu", "bai_nu_ini"),
        ("log_grande_usuario", "gru", "gru_nu", "bai_nu"),
        ("log_unid_oper", "uop", "uop_nu", "bai_nu"),
    )
)
