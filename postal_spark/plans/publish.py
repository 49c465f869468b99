"""Atomic publishing of releases to Spark catalog tables.

Every table of a release is a storage table of its own, ``<name>__release_<id>``.
Readers use a view ``<name>``, which shows the release that the view
``current_release`` names for this table.  Publishing writes all storage tables first,
then lets each view show either the old or the new one, whichever is named; one
``CREATE OR REPLACE VIEW`` of the map then switches every table at once, including which
tables are published at all.  A reader sees one release or the other, never a mix, and
a failed or stopped load stays invisible.

Storage is freed once nobody needs it.  A load and a registered reader (``reading``) each
hold their release by a small view that names it.  Readers of the plain views
have ``keep_for`` to finish after a switch.  One load at a time may run on a database.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

POINTER = "current_release"
STORED = "__release_"
HELD = "release_in_use_"
#: A hold older than this belongs to a load or reader that was killed.
LONGEST_HOLD = timedelta(days=2)


def new_release_id() -> str:
    """Sortable, unique id of one load attempt."""
    return time.strftime("%Y%m%dt%H%M%S", time.gmtime()) + "_" + uuid.uuid4().hex[:8]


def _in_name(release_id: str) -> str:
    return re.sub(r"\W", "_", release_id).lower()


class CatalogPublisher:
    """Publishes tables of a release into one database of the session catalog."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None, keep_for: timedelta = timedelta(hours=1)
    ):
        self.spark = spark
        self.database = database
        self.keep_for = keep_for
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    def _q(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def storage(self, release_id: str, physical: str) -> str:
        return self._q(physical + STORED + _in_name(release_id))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _names(self) -> list[str]:
        """All tables and views of the database."""
        return [r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()]

    def _current(self) -> dict[str, str]:
        """Published release of each published table, by physical name."""
        if not self.exists(POINTER):
            return {}
        return {r["table_name"]: r["release_id"] for r in self.spark.table(self._q(POINTER)).collect()}

    def current_release(self) -> str | None:
        return next(iter(self._current().values()), None)

    def published_tables(self) -> list[str]:
        """Physical names of the tables currently published by this publisher."""
        return sorted(self._current())

    def present_tables(self) -> dict[str, int]:
        """Tables of the database with the rows readers see: published, unrelated, or left in storage only (0 rows)."""
        own = [n for n in self._names() if n != POINTER and not n.startswith(HELD)]
        names = {n.rsplit(STORED, 1)[0] for n in own}
        return {n: self.spark.table(self._q(n)).count() if n in own else 0 for n in sorted(names)}

    def visible_rows(self, physical: str) -> int:
        """Rows readers see now in a published table (0 when not published)."""
        if physical not in self._current():
            return 0
        return self.spark.table(self._q(physical)).count()

    def write(self, release_id: str, physical: str, df: DataFrame, by: str | None = None, buckets: int = 8) -> int:
        """Store one table of a release; returns rows written, counted on the way.

        With ``by`` the table is bucketed and sorted by that column, so a search for
        one value opens one bucket and a join on it does not move the stored rows.
        The table is not visible until the map names this release.
        """
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = (writer.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by) if by else writer.write).format("parquet")
        writer.saveAsTable(self.storage(release_id, physical))
        return int(obs.get["rows"])

    def written(self, release_id: str, physical: str, columns: list[str]) -> DataFrame:
        """Rows of one table of a (possibly unpublished) release, read back."""
        return self.spark.table(self.storage(release_id, physical)).select(*columns)

    def _define_view(self, physical: str, releases: Iterable[str]) -> None:
        """Let readers of ``physical`` see whichever of these releases the map names."""
        named = f"(SELECT max(release_id) FROM {self._q(POINTER)} WHERE table_name = '{physical}')"
        columns = None
        parts = []
        for release_id in releases:
            storage = self.storage(release_id, physical)
            columns = columns or ", ".join(f"`{c}`" for c in self.spark.table(storage).columns)
            parts.append(f"SELECT {columns} FROM {storage} WHERE '{release_id}' = {named}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._q(physical)} AS {' UNION ALL '.join(parts)}")

    def switch(
        self,
        release_id: str,
        tables: Mapping[str, str],
        keep: Iterable[str] | None = None,
    ) -> None:
        """Make ``release_id`` the visible release of the given tables, at once.

        ``tables`` maps logical to physical names of the release.  Views of the
        tables to keep are defined first; they show nothing new until the map of
        published tables is replaced, in one statement.  Only then are views that
        lost their place in the map dropped.
        """
        kept = [tables[n] for n in (keep if keep is not None else tables)]
        before = self._current()
        if not self.exists(POINTER):
            self._point({})
        for physical in kept:
            self._define_view(physical, [release_id, *([before[physical]] if physical in before else [])])
        self._point(dict.fromkeys(kept, release_id))
        for physical in before.keys() - set(kept):
            self.spark.sql(f"DROP VIEW IF EXISTS {self._q(physical)}")

    def _point(self, releases: Mapping[str, str]) -> None:
        now = int(time.time())
        rows = ", ".join(f"('{name}', '{release}', {now})" for name, release in releases.items())
        chosen = f"VALUES {rows}" if rows else "SELECT '', '', 0 WHERE false"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._q(POINTER)} (table_name, release_id, since) AS {chosen}"
        )

    @contextmanager
    def holding(self, release_id: str) -> Iterator[None]:
        """Keep the storage of a release while the block runs, in any session."""
        name = f"{HELD}{int(time.time())}_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"CREATE VIEW {self._q(name)} AS SELECT '{release_id}' AS release_id")
        try:
            yield
        finally:
            self.spark.sql(f"DROP VIEW IF EXISTS {self._q(name)}")

    @contextmanager
    def reading(self, physical: str) -> Iterator[DataFrame]:
        """The published rows of a table, from one release that stays stored while the block runs."""
        while True:
            release_id = self._current()[physical]
            with self.holding(release_id):
                # Held before it was replaced, so no clean-up can have missed it.
                if self._current().get(physical) == release_id:
                    yield self.spark.table(self.storage(release_id, physical))
                    return

    def _held(self) -> set[str]:
        oldest = time.time() - LONGEST_HOLD.total_seconds()
        held = [n for n in self._names() if n.startswith(HELD) and int(n[len(HELD) :].split("_")[0]) > oldest]
        return {_in_name(self.spark.table(self._q(n)).first()[0]) for n in held}

    def discard(self, release_id: str) -> None:
        """Drop the storage of a release that was never published."""
        for name in self._names():
            if name.endswith(STORED + _in_name(release_id)):
                self.spark.sql(f"DROP TABLE IF EXISTS {self._q(name)}")

    def free_unused(self) -> list[str]:
        """Drop the storage of all releases that are neither published nor held; returns the names dropped.

        Until ``keep_for`` has passed since the last switch, nothing is dropped.  Only
        storage tables of this class are touched, from earlier sessions too.
        """
        current = self._current()
        if current:
            since = self.spark.table(self._q(POINTER)).agg(F.max("since")).first()[0]
            if time.time() - since < self.keep_for.total_seconds():
                return []
        held = self._held()
        stored = [(n, *n.rsplit(STORED, 1)) for n in self._names() if STORED in n]
        live = {(physical.lower(), _in_name(release)) for physical, release in current.items()}
        unused = [n for n, physical, release in stored if (physical, release) not in live and release not in held]
        if unused:
            for physical, release_id in current.items():
                self._define_view(physical, [release_id])  # no longer names the release before it
        for name in unused:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._q(name)}")
        return unused
