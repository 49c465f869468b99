"""Normalization of postal codes typed by users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws


def normalize_cep(c: Column) -> Column:
    """Remove every '-' (U+002D only), then strip white space at both ends.

    Nothing else is changed: lost leading zeros are not padded, dots, inner
    spaces and full-width digits stay, and the length is not checked.  NULL
    stays NULL; text of only white space and hyphens becomes ''.
    """
    return strip_ws(F.translate(c, "-", ""))

