"""Column expressions for raw release text: decoding, splitting and cleaning.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, i.e. what Unicode treats as
# white space plus the four ASCII separators U+001C-U+001F.  Cleaning strips
# these from both ends of a field.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

FIELD_SEPARATOR = "@"
LINE_CHARSET = "ISO-8859-1"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove white space from both ends; inner white space is kept."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean(c: Column) -> Column:
    """Strip white space at both ends and turn an empty result into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def decode_latin1(c: Column) -> Column:
    """Decode Latin-1 bytes into a string; every byte maps to one character."""
    return F.decode(c, LINE_CHARSET)


def drop_trailing_cr(c: Column) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a decoded line at every '@', keeping empty and trailing fields."""
    return F.split(line, FIELD_SEPARATOR, -1)


def clean_fields(fields: Column) -> Column:
    """Clean every element of a field array."""
    return F.transform(fields, clean)


def field(fields: Column, i: int) -> Column:
    """Field i (0-based) of an array, NULL when the line is shorter."""
    return F.get(fields, i)


def is_integer_text(c: Column) -> Column:
    """True for an optional sign followed by ASCII digits."""
    return c.rlike(INTEGER_PATTERN)


def parse_integer(c: Column) -> Column:
    """A cleaned field as a 64-bit integer, NULL unless it is sign plus digits."""
    return F.when(is_integer_text(c), c.try_cast("bigint"))
