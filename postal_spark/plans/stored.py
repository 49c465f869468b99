"""Tables that one update replaces together in the store of published tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from .publish import CatalogPublisher, new_release_id


@contextmanager
def publishing(publisher: CatalogPublisher, names: Iterable[str]) -> Iterator[str]:
    """The id of a new release of these tables, to be written in the block.

    Readers see all of them at once when the block ends, and nothing if it fails.
    """
    release_id = new_release_id()
    with publisher.holding(release_id):
        yield release_id
        publisher.switch(release_id, {n: n for n in names})
    publisher.free_unused()
