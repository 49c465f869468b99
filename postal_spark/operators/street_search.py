"""Streets by state, municipality and part of their name, other names included."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.address import street_name
from ..functions.text import WHITESPACE, strip_ws

# Latin letters that are a plain letter with marks, and those plain letters.
_MARKED = [chr(c) for c in range(0xC0, 0x250) if unicodedata.normalize("NFD", chr(c)) != chr(c)]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _MARKED]


def fold(c: Column) -> Column:
    """Text for comparing names: lower case, without accents, each run of white space as one space."""
    plain = F.regexp_replace(F.translate(c, "".join(_MARKED), "".join(_PLAIN)), r"\p{M}+", "")
    return F.lower(F.regexp_replace(strip_ws(plain), f"[{WHITESPACE}]+", " "))


def search_streets(
    streets: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
    locality_names: DataFrame,
    street_names: DataFrame,
    uf: str,
    municipality: str,
    term: str,
) -> DataFrame:
    """Streets of a municipality whose name, or another name of theirs, contains ``term``.

    ``locality_names`` and ``street_names`` hold the other names of localities and
    streets.  Repeated rows of a street count once.  Columns: log_nu, cep, logradouro,
    bairro (NULL if the street's first neighbourhood is unknown) and other_names, the
    other names that contain the term.
    """
    named = localities.select("loc_nu", F.col("loc_no").alias("name")).unionByName(
        locality_names.select("loc_nu", F.col("val_tx").alias("name"))
    )
    places = named.filter(fold(F.col("name")) == fold(F.lit(municipality))).select("loc_nu")
    local = streets.filter(F.col("ufe_sg") == uf).join(places, "loc_nu", "left_semi").dropDuplicates(["log_nu"])

    full = F.concat(F.coalesce(F.concat("tlo_tx", F.lit(" ")), F.lit("")), "vlo_tx")
    others = street_names.select("log_nu", full.alias("other")).filter(F.contains(fold(F.col("other")), fold(F.lit(term))))
    others = others.groupBy("log_nu").agg(F.sort_array(F.collect_set("other")).alias("other_names"))

    logradouro = street_name(F.col("tlo_tx"), F.col("log_no"), F.col("log_sta_tlo")).alias("logradouro")
    found = local.join(others, "log_nu", "left").select("log_nu", "cep", logradouro, "bai_nu_ini", "other_names")
    found = found.filter(F.contains(fold(F.col("logradouro")), fold(F.lit(term))) | F.col("other_names").isNotNull())
    bairro = neighbourhoods.select(F.col("bai_nu").alias("bai_nu_ini"), F.col("bai_no").alias("bairro"))
    return found.join(bairro, "bai_nu_ini", "left").select(
        "log_nu", "cep", "logradouro", "bairro", F.coalesce("other_names", F.array().cast("array<string>")).alias("other_names")
    )
