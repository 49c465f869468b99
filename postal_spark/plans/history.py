"""The stored history of addresses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ..operators.history import extend_history
from .publish import CatalogPublisher
from .stored import publishing

HISTORY = "cep_historico"


def add_release_to_history(publisher: CatalogPublisher, unified: DataFrame, since: datetime) -> None:
    """Store the history with one more release, bucketed by CEP; readers see the old or the new one."""
    stored = publisher.current_release()
    history = publisher.spark.table(publisher.storage(stored, HISTORY)) if stored else None
    with publishing(publisher, [HISTORY]) as release_id:
        publisher.write(release_id, HISTORY, extend_history(history, unified, since), "cep")
