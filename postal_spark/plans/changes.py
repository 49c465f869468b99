"""A store of source tables and addresses that is kept up to date by changes.

It holds the six tables that yield addresses, and the unified table with two more columns:
``sources``, the rows that yield an address, and ``load_no``, the load that first stored it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import unify
from ..operators.changes import affected_ceps, apply_changes, changed_keys, count_sources, update_ceps
from ..release import Release, SourceTable
from ..schema import CEP_TABLES, SPECS, UNIFIED
from .publish import CatalogPublisher
from .stored import publishing

SOURCES = tuple(n for n in CEP_TABLES if n != UNIFIED)


def _stored_release(publisher: CatalogPublisher, release_id: str) -> Release:
    return Release({n: SourceTable(n, publisher.written(release_id, n, SPECS[n].column_names)) for n in SOURCES})


def store_release(publisher: CatalogPublisher, release: Release) -> None:
    """Fill the store with a whole release, as load 1."""
    with publishing(publisher, CEP_TABLES) as release_id:
        for name in SOURCES:
            publisher.write(release_id, name, release.df(name))
        unified = unify.unified_ceps(_stored_release(publisher, release_id))
        publisher.write(release_id, UNIFIED, count_sources(unified, 1), "cep")


def refresh_from_changes(publisher: CatalogPublisher, changes: Mapping[str, DataFrame]) -> None:
    """Bring the store up to date from the rows that a new release adds, alters or removes.

    ``changes`` has, for each table with any, its rows and a boolean column ``removed``; of a
    removed row only the key counts.  Readers see the whole update at once.  The same changes
    may come again, after a restart for example: they alter nothing then.
    """
    current = publisher.current_release()
    stored = publisher.spark.table(publisher.storage(current, UNIFIED))
    load_no = (stored.agg(F.max("load_no")).first()[0] or 0) + 1
    before, keys = _stored_release(publisher, current), changed_keys(changes)
    with publishing(publisher, CEP_TABLES) as release_id:
        for name in SOURCES:
            rows = before.df(name)
            publisher.write(release_id, name, apply_changes(name, rows, changes[name]) if name in changes else rows)
        after = _stored_release(publisher, release_id)
        updated = update_ceps(stored, affected_ceps(before, keys), affected_ceps(after, keys), load_no)
        publisher.write(release_id, UNIFIED, updated, "cep")
