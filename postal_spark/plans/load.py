"""Full load of a release: read, clean, unify, check, write, publish atomically.

The new release is written beside the published one, the integrity checks
gate the switch, and the switch is one pointer update.  Rows are counted
while they are written.  The unified table is checked from its written copy,
so it is derived once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import checks, unify
from ..operators.release_check import release_findings
from ..release import Release, SourceTable
from ..sources.lines import type_staged
from ..schema import CEP_TABLES, SOURCE_TABLES, SPECS, UNIFIED, file_name_of
from .naming import Naming, physical_names
from .publish import CatalogPublisher, new_release_id


_EVERY_TABLE = (*(t.name for t in SOURCE_TABLES), UNIFIED)

#: What each option loads, and what of it stays published.
TABLE_SETS = {
    "unified-cep-only": (CEP_TABLES, (UNIFIED,)),
    "cep-tables": (CEP_TABLES, CEP_TABLES),
    "all": (_EVERY_TABLE, _EVERY_TABLE),
}

STAGES = ("resolve", "write", "check", "switch", "done")

log = logging.getLogger(__name__)


#: Rows of the unified table that one bucket holds, about.
BUCKET_ROWS = 500_000


def buckets_for(rows: int) -> int:
    return min(4096, max(8, -(-rows // BUCKET_ROWS)))


@dataclass
class LoadResult:
    release_id: str
    published: bool
    rows: dict[str, int]  # logical name -> rows read (or derived)
    physical: dict[str, str]
    replaced: dict[str, int] = field(default_factory=dict)  # rows visible before
    branches: dict[str, int] = field(default_factory=dict)  # unified rows per branch
    set_aside: dict[str, int] = field(default_factory=dict)  # faulty rows left out

    def as_rows(self) -> list[tuple[str, int, bool]]:
        return [(self.physical[n], self.rows[n], self.published) for n in self.rows]


def load_release(
    spark: SparkSession,
    release: Release,
    publisher: CatalogPublisher,
    table_set: str = "unified-cep-only",
    naming: Naming = None,
    on_stage: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load ``release`` and publish it if no integrity check finds anything.

    ``on_stage`` is called with each stage name as it starts (for progress
    reporting).  On any finding nothing visible changes, and what was written is
    dropped.  Storage that no reader needs any more is freed at the end.
    """

    def stage(name: str) -> None:
        if on_stage is not None:
            on_stage(name)

    stage("resolve")
    names, kept = TABLE_SETS[table_set]
    physical = physical_names(naming, names)
    require_tables(release, names)
    release_id = new_release_id()
    with publisher.holding(release_id):
        result = _load(release, publisher, release_id, names, kept, physical, stage)
        if not result.published:
            publisher.discard(release_id)
    publisher.free_unused()
    stage("done")
    return result


def require_tables(release: Release, names: Iterable[str]) -> None:
    missing = [n for n in names if n != UNIFIED and n not in release]
    if missing:
        raise KeyError(f"release lacks tables: {', '.join(missing)}")


def _load(
    release: Release,
    publisher: CatalogPublisher,
    release_id: str,
    names: Iterable[str],
    kept: Iterable[str],
    physical: dict[str, str],
    stage: Callable[[str], None],
) -> LoadResult:
    """Write, check and switch, with the storage of ``release_id`` held by the caller."""
    replaced = {n: publisher.visible_rows(physical[n]) for n in names}
    stage("write")
    rows, raw_faults, written = {}, [], {}
    for name in names:
        if name == UNIFIED:
            continue
        source = release[name]
        if source.staged is not None:
            # Rules that need the raw text (integers holding other text, short
            # lines) are counted while the typed rows are written.
            obs = Observation(f"raw_{name}_{uuid.uuid4().hex[:6]}")
            staged = source.staged.observe(obs, *checks.raw_rule_counts(source.spec))
            to_write = type_staged(staged, source.spec, [])
            raw_faults.append(obs)
        else:
            to_write = source.rows()
        rows[name] = publisher.write(release_id, physical[name], to_write)
        written[name] = SourceTable(
            name, publisher.written(release_id, physical[name], SPECS[name].column_names)
        )
    # The unified table is derived from the written copies, so sources are read once.
    tagged = unify.unified_ceps(Release(written), with_branch=True)
    obs = Observation(f"branches_{uuid.uuid4().hex[:6]}")
    counted = tagged.observe(
        obs, *[F.count_if(F.col("branch") == F.lit(b)).alias(b) for b in unify.BRANCHES]
    ).drop("branch")
    rows[UNIFIED] = publisher.write(release_id, physical[UNIFIED], counted, "cep", buckets_for(sum(rows.values())))
    branch_rows = {b: int(obs.get[b]) for b in unify.BRANCHES}
    for name, n in rows.items():
        log.info("release %s: %s rows into %s", release_id, n, physical[name])
    for b, n in branch_rows.items():
        log.info("release %s: unified branch %s gave %s rows", release_id, b, n)

    stage("check")
    raw_clean = all(int(v) == 0 for o in raw_faults for v in o.get.values())
    written_unified = publisher.written(release_id, physical[UNIFIED], SPECS[UNIFIED].column_names)
    gate = Release(written | {UNIFIED: SourceTable(UNIFIED, written_unified)})
    for name in (n for n, count in rows.items() if count == 0):
        log.warning("release %s: table %s is empty", release_id, name)
    clean = raw_clean and release_findings(gate).isEmpty()

    if clean:
        stage("switch")
        publisher.switch(release_id, physical, keep=kept)
    ordered = {n: rows[n] for n in names}
    return LoadResult(release_id, clean, ordered, physical, replaced, branch_rows)


def table_counts(
    release: Release,
    publisher: CatalogPublisher | None = None,
    naming: Naming = None,
    lines: DataFrame | None = None,
) -> list[tuple[str, int, int]]:
    """(table, rows read, rows replaced) for the sixteen source tables.

    Rows read count every row or raw line, blank and repeated ones included;
    rows replaced are those the published release holds for the same table.  ``lines``
    (file_name, line) may hold the raw lines of tables that ``release`` lacks; they are
    read once.
    """
    physical = physical_names(naming, [t.name for t in SOURCE_TABLES])
    parts = [table.typed.select(F.lit(name).alias("table_name")) for name, table in release.items()]
    if lines is None:
        require_tables(release, [t.name for t in SOURCE_TABLES])
    else:
        table_of = F.lower(F.regexp_replace("file_name", r"\.TXT$", "")).alias("table_name")
        files = [file_name_of(t.name) for t in SOURCE_TABLES if t.name not in release]
        parts.append(lines.filter(F.col("file_name").isin(files)).select(table_of))
    tagged = reduce(DataFrame.unionByName, parts)
    # One job counts all tables; an empty table has no group.
    read = {name: n for name, n in tagged.groupBy("table_name").count().collect()}
    out = []
    for spec in SOURCE_TABLES:
        replaced = publisher.visible_rows(physical[spec.name]) if publisher is not None else 0
        out.append((spec.name, read.get(spec.name, 0), int(replaced)))
    return out


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    database: str,
    naming: Naming = None,
) -> list[tuple[str, str, int]]:
    """Store tables under their physical names in ``database``, replacing their rows.

    Missing tables are created; other tables of the database are not touched.
    Names are validated before anything is written.  Returns (logical,
    physical, rows stored) read back after the write.
    """
    physical = physical_names(naming, list(tables))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for logical, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{physical[logical]}`")
    return [
        (logical, physical[logical], spark.table(f"`{database}`.`{physical[logical]}`").count())
        for logical in tables
    ]


def refresh(
    publisher: CatalogPublisher,
    tables: dict[str, DataFrame],
    naming: Naming = None,
    on_stage: Callable[[str], None] | None = None,
) -> str:
    """Write ``tables`` (logical name -> rows) as a new release and switch to it at once.

    The new partitions are written beside the published ones; if anything
    fails before the switch, readers keep seeing the previous release.
    Returns the new release id.
    """
    physical = physical_names(naming, list(tables))
    release_id = new_release_id()
    with publisher.holding(release_id):
        if on_stage:
            on_stage("write")
        for logical, df in tables.items():
            rows = df.select(*SPECS[logical].column_names)
            publisher.write(release_id, physical[logical], rows, "cep" if logical == UNIFIED else None)
        if on_stage:
            on_stage("switch")
        publisher.switch(release_id, physical)
    publisher.free_unused()
    return release_id


def load_release_jdbc(
    spark: SparkSession,
    release: Release,
    publisher,
    table_set: str = "unified-cep-only",
    naming: Naming = None,
) -> LoadResult:
    """Load a release into a SQL database: gate on the checks, then one transaction.

    Target tables are created if missing (outside the transaction); the rows
    of every table of the set are replaced together, and for the default set
    the source tables are dropped after the commit.  On a finding or a
    rejected row the database keeps its previous rows.
    """
    names, kept = TABLE_SETS[table_set]
    physical = physical_names(naming, names)
    publisher.create_missing(physical)
    unified = unify.unified_ceps(release)
    gate = Release(
        {n: release[n] for n in names if n != UNIFIED} | {UNIFIED: SourceTable(UNIFIED, unified)}
    )
    committed = False
    if release_findings(gate).isEmpty():
        tables = {n: (unified if n == UNIFIED else release.df(n)) for n in names}
        drop = [n for n in names if n not in kept]
        committed = publisher.replace(tables, physical, drop_after=drop)
    counts = publisher.row_counts([physical[n] for n in names])
    rows = {n: counts[physical[n]] for n in names}
    return LoadResult("jdbc", committed, rows, physical)
