"""Parsing of raw release lines into cleaned fields and typed rows.

A line is Latin-1 text with fields separated by '@' and no quoting.  Parsing
is a projection over the line column (decode, split, clean, bind by
position), so it runs where the lines are, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (
    clean,
    clean_fields,
    decode_latin1,
    drop_trailing_cr,
    field,
    parse_integer,
    split_fields,
)
from ..schema import INT, SPECS, TableSpec, file_name_of

N_FIELDS = "_n_fields"


def line_text(line_bytes: Column) -> Column:
    """Decoded text of a raw line, one trailing CR dropped."""
    return drop_trailing_cr(decode_latin1(line_bytes))


def cleaned_field_list(line_bytes: Column) -> Column:
    """All fields of a raw line, cleaned; a blank line gives [NULL]."""
    return clean_fields(split_fields(decode_latin1(line_bytes)))


def stage_fields(df: DataFrame, fields: Column, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Bind raw (uncleaned) fields to the spec's columns as cleaned text.

    Adds ``_n_fields``, the number of fields on the line.  Missing fields are
    NULL and extra fields are dropped.
    """
    with_fields = df.select(*keep, fields.alias("_fields"))
    cols = [clean(field(F.col("_fields"), i)).alias(c.name) for i, c in enumerate(spec.columns)]
    return with_fields.select(*keep, F.size("_fields").alias(N_FIELDS), *cols)


def type_staged(staged: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Typed rows from staged text: integer columns parsed, text kept."""
    cols = [
        (parse_integer(F.col(c.name)) if c.kind == INT else F.col(c.name)).alias(c.name)
        for c in spec.columns
    ]
    return staged.select(*keep, *cols)


def stage_release_lines(lines: DataFrame, name: str) -> DataFrame:
    """Staged rows of one file of a ``release_lines`` table (file_name, line_pos, line)."""
    spec = SPECS[name]
    own = lines.filter(F.col("file_name") == F.lit(file_name_of(name)))
    return stage_fields(own, split_fields(line_text(F.col("line"))), spec, ["line_pos"])


def read_line_table(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(typed, staged) rows of one file stored in ``<root>/release_lines.parquet``."""
    lines = spark.read.parquet(f"{root.rstrip('/')}/release_lines.parquet")
    staged = stage_release_lines(lines, name)
    return type_staged(staged, SPECS[name], ["line_pos"]), staged
