"""Loading a faulty release: rows that break a constraint are set aside, the rest is published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import unify
from ..operators.valid_rows import REASONS, mark_rows
from ..release import Release, SourceTable
from ..schema import SOURCE_TABLES, SPECS, UNIFIED
from .load import TABLE_SETS, LoadResult, buckets_for, require_tables
from .naming import Naming, physical_names
from .publish import CatalogPublisher, new_release_id

QUARANTINE_TABLE = "registros_rejeitados"

log = logging.getLogger(__name__)


def load_valid_rows(
    spark: SparkSession,
    release: Release,
    publisher: CatalogPublisher,
    table_set: str = "unified-cep-only",
    naming: Naming = None,
    quarantine_table: str = QUARANTINE_TABLE,
) -> LoadResult:
    """Publish every valid row of ``release``, however many are not, in one switch.

    Equal rows are stored once.  Addresses are derived from valid source rows, and those
    that are incomplete, too long or share a CEP are set aside as well.  All rows set
    aside are appended to ``quarantine_table``: release, table, reasons and the row as JSON.
    """
    names, kept = TABLE_SETS[table_set]
    physical = physical_names(naming, names)
    require_tables(release, names)
    release_id = new_release_id()
    replaced = {n: publisher.visible_rows(physical[n]) for n in names}
    valid: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}
    aside = None

    with publisher.holding(release_id):
        # Source tables come after those they refer to, and the unified table last.
        for name in (*(s.name for s in SOURCE_TABLES if s.name in names), UNIFIED):
            if name == UNIFIED:
                table = SourceTable(UNIFIED, unify.unified_ceps(Release({n: SourceTable(n, df) for n, df in valid.items()})))
            else:
                table = release[name]
            columns = SPECS[name].column_names
            marked = mark_rows(table, valid)
            by = ("cep", buckets_for(sum(rows.values()))) if name == UNIFIED else ()
            rows[name] = publisher.write(release_id, physical[name], marked.filter(F.size(REASONS) == 0).select(*columns), *by)
            valid[name] = publisher.written(release_id, physical[name], columns)
            record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
            faulty = marked.filter(F.size(REASONS) > 0).select(F.lit(name).alias("table_name"), REASONS, record.alias("record"))
            aside = faulty if aside is None else aside.unionByName(faulty)

        target = f"`{publisher.database}`.`{quarantine_table}`"
        aside.select(F.lit(release_id).alias("release_id"), "*").write.mode("append").format("parquet").saveAsTable(target)
        found = spark.table(target).filter(F.col("release_id") == release_id).groupBy("table_name").count()
        set_aside = dict.fromkeys(rows, 0) | dict(found.collect())
        for name, n in rows.items():
            log.info("release %s: %s rows of %s kept, %s set aside", release_id, n, name, set_aside[name])
        publisher.switch(release_id, physical, keep=kept)
    publisher.free_unused()
    return LoadResult(release_id, True, {n: rows[n] for n in names}, physical, replaced, set_aside=set_aside)
