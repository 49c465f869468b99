"""Labels of the one-letter locality codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import LOCALITY_TYPE_LABELS, SITUATION_LABELS


def _label(c: Column, labels: dict[str, str]) -> Column:
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.try_element_at(mapping, c)


def situation_label(c: Column) -> Column:
    """Named value of loc_in_sit; NULL for any other code."""
    return _label(c, SITUATION_LABELS)


def locality_type_label(c: Column) -> Column:
    """Named value of loc_in_tipo_loc; NULL for any other code."""
    return _label(c, LOCALITY_TYPE_LABELS)
