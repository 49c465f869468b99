"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters in
order.  A document's own list is compared with each profile by the out-of-place
distance (Cavnar and Trenkle, 1994): the sum of differences in rank, with the length
of a profile for n-grams that it lacks.  The nearest profile wins.

Case is ignored.  Letters count; everything else separates words, and a separator is
part of the n-grams at a word's edges.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from postal_spark.llm import flat

PROFILE = 300
UNKNOWN = "und"
_GAP = 1  # code of a separator; no letter has it
_END = 0  # code between texts

_KIND = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@cache
def _letters() -> np.ndarray:
    """2 for code points that are letters, 1 for marks, which belong to the letter before them, else 0."""
    return np.array(["ML".find(unicodedata.category(chr(c))[0]) + 1 for c in range(sys.maxunicode + 1)], np.int8)


def _in_words(points: np.ndarray) -> np.ndarray:
    """Which characters are letters or marks that follow one, directly or after other marks."""
    kind = _letters()[points]
    place = np.arange(len(points))
    last_letter, last_other = (np.maximum.accumulate(np.where(kind == k, place, -1)) for k in (2, 0))
    return last_letter > last_other


def ngram_counts(column: pa.Array, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, code (21 bits a character) and count of every n-gram of one to three characters.

    ``group`` numbers each row, for example by language.  Results are ordered by group.
    """
    texts = ((t or "").replace("\0", " ") for t in column.to_pylist())
    points = np.frombuffer(("\0 " + " \0 ".join(texts).lower() + " \0").encode("utf-32-le"), np.uint32)
    chars = np.where(_in_words(points), points, np.uint32(_GAP))
    chars[points == 0] = _END
    again = (chars[1:] == _GAP) & (chars[:-1] == _GAP)
    chars = chars[np.concatenate([[True], ~again])]
    of = group[np.minimum(np.cumsum(chars == _END) - 1, len(group) - 1)]

    # Number the characters that occur, so that a group and three of them fit one sortable integer.
    alphabet = np.unique(np.concatenate([chars, [_END, _GAP]])).astype(np.int64)
    bits = int(len(alphabet)).bit_length()
    if 3 * bits + int(group.max()).bit_length() > 63 and len(column) > 1:
        half = len(column) // 2
        parts = [ngram_counts(column.slice(a, n), group[a : a + n]) for a, n in ((0, half), (half, len(column) - half))]
        of, code, n = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((code, of))
        first = np.flatnonzero(np.concatenate([[True], (np.diff(of[order]) != 0) | (np.diff(code[order]) != 0)])) if len(of) else order
        return of[order][first], code[order][first], np.add.reduceat(n[order], first) if len(of) else n
    _local()[alphabet] = np.arange(len(alphabet))
    chars = _local()[chars]
    keys = []
    code = of.astype(np.int64)
    useful = np.ones(len(chars), bool)
    for k in range(3):
        n = len(chars) - k
        code = (code[:n] << bits) | chars[k:]
        useful = useful[:n] & (chars[k:] != 0)
        keys.append((code << ((2 - k) * bits))[useful & (chars[:n] != 1) if k == 0 else useful])
    key = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(key)))
    key = key[first]
    full = np.zeros(len(key), np.int64)
    for k in range(3):
        char = alphabet[(key >> ((2 - k) * bits)) & ((1 << bits) - 1)]
        full = np.where(char == _END, full, (full << 21) | char)
    lone = full != (_GAP << 21 | _GAP)  # the two edges of a text without letters
    return (key >> (3 * bits))[lone], full[lone], count[lone]


@cache
def _local() -> np.ndarray:
    """Scratch table from code points to their number in a slice."""
    return np.zeros(sys.maxunicode + 1, np.int64)


def _most_frequent(row: np.ndarray, code: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Order by row, then falling count, then code."""
    by_code = np.argsort(code, kind="stable")
    row, n = row[by_code], n[by_code]
    place_bits, count_bits = int(len(row)).bit_length(), int(n.max(initial=0)).bit_length()
    if place_bits + count_bits + int(row.max(initial=0)).bit_length() > 63:
        return by_code[np.lexsort((-n, row))]
    key = (row << (count_bits + place_bits)) | ((((1 << count_bits) - 1) - n) << place_bits) | np.arange(len(row))
    return by_code[np.sort(key) & ((1 << place_bits) - 1)]


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", size: int = PROFILE) -> dict[str, list[int]]:
    """The most frequent n-grams of each language over all its documents, most frequent first.

    Documents without a language are left out.  Each task adds up its own texts first.
    """

    def count(batches):
        for part in flat.slices(batches, "text"):
            langs = part.column(0).dictionary_encode()
            lang, code, n = ngram_counts(part.column(1), langs.indices.to_numpy().astype(np.int64))
            names = langs.dictionary.take(pa.array(lang))
            yield pa.RecordBatch.from_arrays([names, pa.array(code), pa.array(n)], names=["lang", "code", "n"])

    known = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    totals = known.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    profiles: dict[str, list[int]] = {}
    for r in totals.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


def identify(
    docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text", keep: list[str] | None = None, size: int = PROFILE
) -> DataFrame:
    """Add struct ``language``: ``lang`` of the nearest profile and ``score``, 1 less the share of the largest distance.

    Whole texts are compared.  NULL, texts without a letter, and all texts if there
    are no profiles give ``und`` with score 0.  Of equally near languages the first by
    name wins.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([c for p in profiles.values() for c in p] or [0], np.int64))
    ranks = np.full((len(known), max(1, len(langs))), -1, np.int32)
    for j, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def compute(column: pa.Array) -> pa.Array:
        row, code, n = ngram_counts(column, np.arange(len(column)))
        order = _most_frequent(row, code, n)
        row, code = row[order], code[order]
        first = np.searchsorted(row, np.arange(len(column) + 1))
        rank = np.arange(len(row)) - first[row]
        top = rank < size
        row, code, rank = row[top], code[top], rank[top]
        at = np.minimum(np.searchsorted(known, code), len(known) - 1)
        theirs = np.where((known[at] == code)[:, None], ranks[at], -1)
        away = np.where(theirs < 0, size, np.abs(theirs - rank[:, None]))
        total = np.stack([np.bincount(row, away[:, j], len(column)) for j in range(away.shape[1])], 1)
        length = np.bincount(row, minlength=len(column))
        best = total.argmin(axis=1)
        found = (length > 0) & bool(langs)
        score = np.where(found, 1 - total.min(axis=1) / np.maximum(1, length * size), 0.0)
        names = [langs[b] if f else UNKNOWN for b, f in zip(best, found)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=_KIND.names)

    return flat.with_text_column(docs, text_col, "language", _KIND, compute, keep)
