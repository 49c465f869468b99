"""Existing postal codes that users probably meant when a lookup found nothing.

A code matches a typed one by forms of eight characters, in which ``_`` stands for any
digit.  Each existing code has nine forms and each typed one at most seventeen, so a
single join on equal forms finds all codes one slip away, and no code is compared with all others.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import requested_ceps, unified_cep_set


@cache
def _other_digits() -> tuple[str, str]:
    """The decimal digits of every script but ASCII, and the ASCII digits they stand for."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)


def ascii_digits(c: Column) -> Column:
    """The decimal digits of a text in order, as ASCII; all else is dropped."""
    return F.regexp_replace(F.translate(c, *_other_digits()), "[^0-9]", "")


def _at_each_place(text: Column, places: int, middle, skip: int) -> Column:
    """For each place i from 1: the text before i, ``middle(i)``, then the text from i + ``skip`` on."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(places)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), middle(i), F.substring(text, i + skip, F.length(text))),
    )


def _any_digit(_: Column) -> Column:
    return F.lit("_")


def _typed_forms(digits: Column) -> Column:
    """Forms of the codes that the digits may stand for, with the kind of match."""

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(digits, i + 1, F.lit(1)), F.substring(digits, i, F.lit(1)))

    def tagged(forms: Column, kind: str) -> Column:
        return F.transform(forms, lambda form: F.struct(form.alias("form"), F.lit(kind).alias("kind")))

    one_wrong, two_swapped = _at_each_place(digits, 8, _any_digit, 1), _at_each_place(digits, 7, swapped, 2)
    one_left_out, one_added = _at_each_place(digits, 8, _any_digit, 0), _at_each_place(digits, 9, lambda _: F.lit(""), 1)
    return (
        F.when(F.length(digits) == 8, F.concat(tagged(F.array(digits), "spelling"), tagged(F.concat(one_wrong, two_swapped), "slip")))
        .when(F.length(digits) == 7, F.concat(tagged(F.array(F.concat(F.lit("0"), digits)), "spelling"), tagged(one_left_out, "slip")))
        .when(F.length(digits) == 9, tagged(one_added, "slip"))
    )


def suggest_ceps(lookups: DataFrame, unified: DataFrame) -> DataFrame:
    """Each requested CEP without an address, how often it was asked for, and ``suggestions``.

    ``kind`` is 'spelling' if its digits, or seven digits after a 0, are an existing code, which
    is then the only suggestion.  It is 'slip' for codes from which one wrong, missing or added
    digit or two swapped neighbours lead to the digits; the most requested comes first.
    Text with a letter gets no suggestions: an empty list and a NULL kind.
    """
    asked = requested_ceps(lookups).groupBy("cep").agg(F.count(F.lit(1)).alias("lookups"))
    known = unified_cep_set(unified)
    digits = F.when(~F.col("cep").rlike(r"\p{L}"), ascii_digits(F.col("cep")))
    typed = asked.join(known, "cep", "left_anti").select("cep", "lookups", F.inline_outer(_typed_forms(digits)))

    existing = known.filter(F.col("cep").rlike(r"\A[0-9]{8}\z")).join(asked, "cep", "left")
    forms = F.concat(F.array("cep"), _at_each_place(F.col("cep"), 8, _any_digit, 1))
    # Sorted by falling number of lookups, then by code.
    existing = existing.select(
        F.struct((-F.coalesce("lookups", F.lit(0))).alias("order"), F.col("cep").alias("code")).alias("found"),
        F.explode(forms).alias("form"),
    )

    matched = typed.join(existing, "form", "left").groupBy("cep", "lookups").agg(
        F.max(F.when(F.col("kind") == "spelling", F.col("found.code"))).alias("spelt"),
        F.sort_array(F.collect_set("found"))["code"].alias("slips"),
    )
    spelt = F.col("spelt").isNotNull()
    return matched.select(
        "cep",
        "lookups",
        F.when(spelt, "spelling").when(F.size("slips") > 0, "slip").alias("kind"),
        F.when(spelt, F.array("spelt")).otherwise(F.col("slips")).alias("suggestions"),
    )
