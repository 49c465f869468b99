"""Setting aside raw release lines that cannot be loaded as valid rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_integer_text, parse_integer
from ..release import SourceTable
from ..schema import INT, STR
from ..sources.lines import N_FIELDS

REASONS = ("bad_code", "missing_required", "not_integer", "short_row", "too_long")


def _any(conds):
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def line_reasons(table: SourceTable) -> DataFrame:
    """Staged lines of one file with ``reasons``, the sorted distinct rejection reasons.

    short_row: fewer fields than columns; not_integer: an integer field holding
    other text; bad_code: a code outside its set; missing_required: a key or
    required column NULL once typed; too_long: text over its limit.
    """
    spec = table.spec
    staged = table.staged
    required = set(spec.required_columns)

    def typed(c):
        return parse_integer(F.col(c.name)) if c.kind == INT else F.col(c.name)

    conds = {
        "short_row": F.col(N_FIELDS) < F.lit(len(spec.columns)),
        "not_integer": _any(
            F.col(c.name).isNotNull() & ~is_integer_text(F.col(c.name))
            for c in spec.columns
            if c.kind == INT
        ),
        "bad_code": _any(
            F.col(c.name).isNotNull() & ~F.col(c.name).isin(*c.domain)
            for c in spec.columns
            if c.domain
        ),
        "missing_required": _any(typed(c).isNull() for c in spec.columns if c.name in required),
        "too_long": _any(
            F.char_length(F.col(c.name)) > F.lit(c.max_len)
            for c in spec.columns
            if c.kind == STR and c.max_len
        ),
    }
    reasons = F.filter(
        F.array(*[F.when(conds[r], F.lit(r)) for r in REASONS]), lambda x: x.isNotNull()
    )
    return staged.withColumn("reasons", reasons)


def split_lines(
    table: SourceTable, file_name: str, marked: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with reasons) of one raw file.

    ``marked`` may pass in the already materialized output of ``line_reasons``.
    """
    spec = table.spec
    marked = marked if marked is not None else line_reasons(table)
    rejected = marked.filter(F.size("reasons") > 0).select(
        F.lit(file_name).alias("file_name"), "line_pos", "reasons"
    )
    accepted = marked.filter(F.size("reasons") == 0).select(
        "line_pos",
        *[
            (parse_integer(F.col(c.name)) if c.kind == INT else F.col(c.name)).alias(c.name)
            for c in spec.columns
        ],
    )
    return accepted, rejected
