"""Unified addresses brought up to date from the source rows that changed.

Each stored address carries ``sources``, the number of source rows that yield it.  Only
rows that a change can affect are derived, once from the tables before it and once
from those after it; the differences of their counts say which addresses come and go.
An address that another source row still yields therefore stays.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..release import Release
from ..schema import SPECS, UNIFIED_COLUMNS
from . import unify

#: Marks a changed row whose key the new release no longer has.
REMOVED = "removed"


def key_of(table: str) -> str:
    """The column that names a row of a source table."""
    return SPECS[table].keys[0][0]


def changed_keys(changes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The different keys of the changed rows of each table, as ``_key``."""
    return {name: rows.select(F.col(key_of(name)).alias("_key")).distinct() for name, rows in changes.items()}


def apply_changes(table: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """A source table after the changes: rows with a changed key go, those not removed come in their place."""
    key = key_of(table)
    kept = rows.join(changes.select(key).distinct(), key, "left_anti").select(*rows.columns)
    return kept.unionByName(changes.filter(~F.col(REMOVED)).select(*rows.columns))


def _with_any(rows: DataFrame, **keys: DataFrame | None) -> DataFrame:
    """Rows that hold, in one of the named columns, one of the keys given for it."""
    marked, hits = rows, [F.lit(None).cast("bigint")]
    for column, wanted in keys.items():
        if wanted is not None:
            hit = f"_{column}_hit"
            marked = marked.join(wanted.select(F.col("_key").alias(hit)), F.col(column) == F.col(hit), "left")
            hits.append(F.col(hit))
    return marked.filter(F.coalesce(*hits).isNotNull()).select(*rows.columns)


def affected_ceps(release: Release, keys: Mapping[str, DataFrame]) -> DataFrame:
    """Unified rows of the source rows that changes with these keys can affect.

    Those are the changed rows themselves and all that take a name or code from a changed
    neighbourhood, a changed locality or a locality with a changed parent.
    """
    loc, bai = release.df("log_localidade"), release.df("log_bairro")
    places, areas = keys.get("log_localidade"), keys.get("log_bairro")
    localities = _with_any(loc, loc_nu=places, loc_nu_sub=places)
    below = localities.select(F.col("loc_nu").alias("_key")).distinct()
    streets = _with_any(release.df("log_logradouro"), log_nu=keys.get("log_logradouro"), loc_nu=places, bai_nu_ini=areas)
    boxes = _with_any(release.df("log_cpc"), cpc_nu=keys.get("log_cpc"), loc_nu=below)
    users = _with_any(release.df("log_grande_usuario"), gru_nu=keys.get("log_grande_usuario"), loc_nu=below, bai_nu=areas)
    units = _with_any(release.df("log_unid_oper"), uop_nu=keys.get("log_unid_oper"), loc_nu=below, bai_nu=areas)
    out = unify.street_ceps(streets, bai, loc)
    for part in (
        unify.locality_ceps(localities),
        unify.district_ceps(localities, loc),
        unify.community_box_ceps(boxes, loc),
        unify.large_user_ceps(users, bai, loc),
        unify.postal_unit_ceps(units, bai, loc),
    ):
        out = out.unionByName(part)
    return out


def count_sources(unified: DataFrame, load_no: int) -> DataFrame:
    """Different addresses with the number of rows that yield each, first stored by load ``load_no``."""
    counted = unified.groupBy(*UNIFIED_COLUMNS).agg(F.count(F.lit(1)).alias("sources"))
    return counted.withColumn("load_no", F.lit(load_no))


def update_ceps(stored: DataFrame, before: DataFrame, after: DataFrame, load_no: int) -> DataFrame:
    """Stored addresses (as of ``count_sources``) less the rows of ``before`` plus those of ``after``.

    Addresses that were stored already keep their ``load_no``.
    """
    came = count_sources(after, load_no)
    went = count_sources(before, load_no).withColumn("sources", -F.col("sources"))
    rows = stored.withColumn("stored", F.lit(True)).unionByName(came.unionByName(went), allowMissingColumns=True)
    updated = rows.groupBy(*UNIFIED_COLUMNS).agg(
        F.sum("sources").alias("sources"), F.min(F.when(F.col("stored"), F.col("load_no"))).alias("load_no")
    )
    return updated.filter("sources > 0").withColumn("load_no", F.coalesce("load_no", F.lit(load_no)))
