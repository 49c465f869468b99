"""Address expressions used by the unified table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws


def street_name(type_col: Column, name_col: Column, flag_col: Column) -> Column:
    """Display name of a street: 'type name' when the flag is exactly 'S'.

    With the flag 'S' a NULL type or name gives NULL (plain concatenation);
    any other flag, NULL, empty or lower-case 's' included, gives the bare name.
    """
    return F.when(flag_col == F.lit("S"), F.concat(type_col, F.lit(" "), name_col)).otherwise(
        name_col
    )


def split_address(address: Column) -> tuple[Column, Column]:
    """Split a free-text address at its first comma into (street, complement).

    Both parts are stripped of white space.  No comma gives a NULL complement,
    a trailing comma gives ''; a NULL address gives two NULLs.
    """
    parts = F.split(address, ",", 2)
    return strip_ws(F.get(parts, 0)), strip_ws(F.get(parts, 1))
