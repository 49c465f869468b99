"""The unified address table: one row per CEP-bearing source row.

Six branches, each a projection of one source table joined to its
dimensions, are appended by column name.  Everything is declared as one
DataFrame plan, so Catalyst prunes columns down to the Parquet scans and the
adaptive planner picks broadcast or sort-merge joins from runtime sizes.  One
municipality may hold a large share of the rows: adaptive skew splitting
(``spark.sql.adaptive.skewJoin``) deals them to several tasks, so no count of hot keys
reads a table a second time.  The parent lookup shared by three branches is defined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.address import split_address, street_name
from ..release import Release
from ..schema import UNIFIED_COLUMNS
from .hierarchy import effective_municipality

BRANCHES = ("street", "locality", "district", "community_box", "large_user", "postal_unit")


def _null(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


def _unified(
    cep,
    logradouro=None,
    complemento=None,
    bairro=None,
    municipio=None,
    code=None,
    uf=None,
    nome=None,
) -> list[Column]:
    def s(c):
        return _null() if c is None else (F.col(c) if isinstance(c, str) else c)

    return [
        s(cep).alias("cep"),
        s(logradouro).alias("logradouro"),
        s(complemento).alias("complemento"),
        s(bairro).alias("bairro"),
        s(municipio).alias("municipio"),
        (_null("bigint") if code is None else F.col(code).cast("bigint")).alias(
            "municipio_cod_ibge"
        ),
        s(uf).alias("uf"),
        s(nome).alias("nome"),
    ]


def _neighbourhood_names(neighbourhoods: DataFrame) -> DataFrame:
    return neighbourhoods.select(F.col("bai_nu").alias("_b_nu"), F.col("bai_no").alias("_b_no"))


def _municipalities(localities: DataFrame) -> DataFrame:
    return effective_municipality(localities).select(
        F.col("loc_nu").alias("_m_nu"),
        F.col("municipio").alias("_m_no"),
        F.col("municipio_cod_ibge").alias("_m_code"),
    )


def street_ceps(streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame) -> DataFrame:
    """One row per street with a matching locality and first neighbourhood."""
    loc = localities.select(
        F.col("loc_nu").alias("_l_nu"), F.col("loc_no").alias("_l_no"), F.col("mun_nu").alias("_l_mun")
    )
    joined = streets.join(loc, F.col("loc_nu") == F.col("_l_nu")).join(
        _neighbourhood_names(neighbourhoods), F.col("bai_nu_ini") == F.col("_b_nu")
    )
    name = street_name(F.col("tlo_tx"), F.col("log_no"), F.col("log_sta_tlo"))
    return joined.select(
        *_unified("cep", logradouro=name, bairro="_b_no", municipio="_l_no", code="_l_mun", uf="ufe_sg")
    )


def locality_ceps(localities: DataFrame) -> DataFrame:
    """Top-level localities with their own CEP and an official code."""
    return localities.filter(
        F.col("cep").isNotNull() & F.col("loc_nu_sub").isNull() & F.col("mun_nu").isNotNull()
    ).select(*_unified("cep", municipio="loc_no", code="mun_nu", uf="ufe_sg"))


def district_ceps(localities: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Subordinate localities with a CEP, as a neighbourhood of a coded parent.

    Parents are looked up among the same localities unless given.
    """
    parent = (localities if parents is None else parents).filter(F.col("mun_nu").isNotNull()).select(
        F.col("loc_nu").alias("_p_nu"), F.col("loc_no").alias("_p_no"), F.col("mun_nu").alias("_p_mun")
    )
    return (
        localities.filter(F.col("cep").isNotNull() & F.col("loc_nu_sub").isNotNull())
        .join(parent, F.col("loc_nu_sub") == F.col("_p_nu"))
        .select(*_unified("cep", bairro="loc_no", municipio="_p_no", code="_p_mun", uf="ufe_sg"))
    )


def _with_split(df: DataFrame, address: str) -> DataFrame:
    street, complement = split_address(F.col(address))
    return df.withColumn("_street", street).withColumn("_complement", complement)


def community_box_ceps(boxes: DataFrame, localities: DataFrame, municipalities=None) -> DataFrame:
    """One row per community mailbox with a matching locality."""
    mun = municipalities if municipalities is not None else _municipalities(localities)
    joined = _with_split(boxes.join(mun, F.col("loc_nu") == F.col("_m_nu")), "cpc_endereco")
    return joined.select(
        *_unified(
            "cep", "_street", "_complement", None, "_m_no", "_m_code", "ufe_sg", "cpc_no"
        )
    )


def large_user_ceps(
    users: DataFrame, neighbourhoods: DataFrame, localities: DataFrame, municipalities=None
) -> DataFrame:
    """One row per large user with a matching neighbourhood and locality."""
    mun = municipalities if municipalities is not None else _municipalities(localities)
    joined = users.join(mun, F.col("loc_nu") == F.col("_m_nu")).join(
        _neighbourhood_names(neighbourhoods), F.col("bai_nu") == F.col("_b_nu")
    )
    joined = _with_split(joined, "gru_endereco")
    return joined.select(
        *_unified("cep", "_street", "_complement", "_b_no", "_m_no", "_m_code", "ufe_sg", "gru_no")
    )


def postal_unit_ceps(
    units: DataFrame, neighbourhoods: DataFrame, localities: DataFrame, municipalities=None
) -> DataFrame:
    """One row per postal unit whose effective municipality has an official code."""
    mun = municipalities if municipalities is not None else _municipalities(localities)
    joined = (
        units.join(mun, F.col("loc_nu") == F.col("_m_nu"))
        .filter(F.col("_m_code").isNotNull())
        .join(_neighbourhood_names(neighbourhoods), F.col("bai_nu") == F.col("_b_nu"))
    )
    joined = _with_split(joined, "uop_endereco")
    return joined.select(
        *_unified("cep", "_street", "_complement", "_b_no", "_m_no", "_m_code", "ufe_sg", "uop_no")
    )


def branches(release: Release) -> dict[str, DataFrame]:
    """The six branches of the unified table, keyed by branch name."""
    loc = release.df("log_localidade")
    bai = release.df("log_bairro")
    mun = _municipalities(loc)
    return {
        "street": street_ceps(release.df("log_logradouro"), bai, loc),
        "locality": locality_ceps(loc),
        "district": district_ceps(loc),
        "community_box": community_box_ceps(release.df("log_cpc"), loc, mun),
        "large_user": large_user_ceps(release.df("log_grande_usuario"), bai, loc, mun),
        "postal_unit": postal_unit_ceps(release.df("log_unid_oper"), bai, loc, mun),
    }


def unified_ceps(release: Release, with_branch: bool = False) -> DataFrame:
    """All six branches appended (a multiset: no deduplication, no precedence)."""
    out = None
    for name, df in branches(release).items():
        part = df.withColumn("branch", F.lit(name)) if with_branch else df
        out = part if out is None else out.unionByName(part)
    cols = UNIFIED_COLUMNS + (["branch"] if with_branch else [])
    return out.select(*cols)


def branch_counts(release: Release) -> DataFrame:
    """Rows each branch yields and their total, in one pass with no shuffle of rows."""
    tagged = unified_ceps(release, with_branch=True)
    sums = tagged.agg(
        *[F.count_if(F.col("branch") == F.lit(b)).alias(b) for b in BRANCHES],
        F.count(F.lit(1)).alias("total"),
    )
    pairs = ", ".join(f"'{b}', `{b}`" for b in (*BRANCHES, "total"))
    return sums.selectExpr(f"stack({len(BRANCHES) + 1}, {pairs}) AS (branch, rows)")
