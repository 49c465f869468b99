"""Ranked search for the documents that share rare terms with given items, without an index.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower
case.  The terms of a block of items form one Aho-Corasick automaton.  Each term is guarded
by a space on both sides, and texts are scanned with every other character turned into a
space, so only whole terms match.  One pass over the texts gives the number of terms of each
document and how often each item term occurs in it; scores follow from these counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat
from postal_spark.llm.scale import stage

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP = 50
#: Terms of the items that are searched in one pass; an item is never divided.
BLOCK_TERMS = 200_000
#: Scores that a task holds at once, and matches that it reads at once.
CELLS = 1 << 21
MATCHES = 1 << 20

_FOLDED = np.full(256, 32, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLDED[_low : _high + 1] = np.arange(_low, _high + 1)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item`` and ``term``, once each; rows with the same item id are one item."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(TERM), F.lit(0))
    return items.select(F.col(item_col).alias("item"), F.explode(terms).alias("term")).distinct()


def _blocks(terms: DataFrame, limit: int) -> Iterator[list[tuple[object, list[str]]]]:
    """Items with their terms, in blocks of about ``limit`` terms."""
    block: list[tuple[object, list[str]]] = []
    size = 0
    for item, term in terms.sort("item", "term").toLocalIterator():
        if not block or block[-1][0] != item:
            if size >= limit:
                yield block
                block, size = [], 0
            block.append((item, []))
        block[-1][1].append(term)
        size += 1
    if block:
        yield block


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", i)
    automaton.make_automaton()
    return automaton


_COUNTS = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())),
        T.StructField("times", T.ArrayType(T.LongType())),
    ]
)


def _count(column: pa.Array, terms: tuple[str, ...]) -> pa.Array:
    """Number of terms of each text, and how often each of ``terms`` occurs in it."""
    data, offsets = flat.text_bytes(column)
    data = _FOLDED[data]
    words = np.diff(flat.spans(data != 32, offsets)[2])
    # A space before, between and after the texts guards the terms at their ends.
    rows = len(column)
    guarded = np.full(len(data) + rows + 1, 32, np.uint8)
    guarded[np.arange(len(data)) + np.repeat(np.arange(1, rows + 1), np.diff(offsets))] = data
    ends = offsets[1:] + np.arange(1, rows + 1)  # the space after each text
    found = iter(_automaton(terms).iter(guarded.tobytes().decode("latin-1")))
    keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while True:
        matches = np.fromiter(chain.from_iterable(islice(found, MATCHES)), np.int64).reshape(-1, 2)
        if not len(matches):
            break
        some = np.searchsorted(ends, matches[:, 0]) * len(terms) + matches[:, 1]
        keys, which = np.unique(np.concatenate([keys, some]), return_inverse=True)
        times = np.bincount(which, np.concatenate([times, np.ones(len(some), np.int64)]), len(keys)).astype(np.int64)
    cuts = pa.array(np.searchsorted(keys, np.arange(rows + 1) * len(terms)), pa.int32())
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in ((keys % len(terms)).astype(np.int32), times)]
    return pa.StructArray.from_arrays([pa.array(words.astype(np.int64)), *lists], names=_COUNTS.names)


class _Best:
    """The highest-scoring documents of each item among those seen so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)  # scores below it cannot enter the list
        self.rows = [np.zeros(0, np.int64)] * 4  # item, negative score, whether the id is missing, id

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.least)
        new = (item, -scores[doc, item], missing[doc], ids[doc])
        rows = [np.concatenate(x) for x in zip(self.rows, new)]
        order = np.lexsort(rows[::-1])
        rows = [x[order] for x in rows]
        first = np.searchsorted(rows[0], np.arange(len(self.least)))
        place = np.arange(len(order)) - first[rows[0]]
        last = place == self.top - 1
        self.least[rows[0][last]] = -rows[1][last]
        self.rows = [x[place < self.top] for x in rows]


def _rank(counted: DataFrame, block: list[tuple[object, list[str]]], number: dict[str, int], top: int) -> DataFrame:
    """``place`` of the item in its block, ``id`` and ``score`` of the best documents of every task."""
    size = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    documents, words = size
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(t, 0) + 1))) for t in range(len(number))])
    pairs = np.array([(number[term], place) for place, (_, terms) in enumerate(block) for term in terms])
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    first = np.searchsorted(pairs[:, 0], np.arange(len(number) + 1))  # the items of each term
    of_item, items = pairs[:, 1], len(block)

    def run(batches):
        best = _Best(items, top)
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, CELLS // items)):
                part = batch.slice(at, max(1, CELLS // items))
                lengths = np.array([100 - 50 + 50 * n * documents // max(words, 1) for n in part.column(1).to_pylist()], np.int64)
                doc = np.repeat(np.arange(part.num_rows), np.diff(part.column(2).offsets.to_numpy()))
                term, times = (part.column(k).flatten().to_numpy() for k in (2, 3))
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * lengths[doc]))
                scores = np.zeros(part.num_rows * items, np.int64)
                shared = np.diff(first)[term]
                for some in np.array_split(np.arange(len(term)), 1 + int(shared.sum()) // CELLS):
                    each = np.repeat(some, shared[some])
                    step = np.arange(len(each)) - np.repeat(np.cumsum(shared[some]) - shared[some], shared[some])
                    np.add.at(scores, doc[each] * items + of_item[first[term[each]] + step], value[each])
                ids = part.column(0)
                best.add(scores.reshape(-1, items), ids.is_null().to_numpy(False).astype(np.int64), ids.fill_null(0).to_numpy())
        place, score, missing, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(ids, mask=missing > 0), pa.array(-score)], names=["place", "id", "score"])

    return counted.select("id", "n", "terms", "times").mapInArrow(run, "place bigint, id bigint, score bigint")


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    top: int = TOP,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``top`` documents of each item: the item's id, ``rank``, the document's id and ``score``.

    A term counts more the fewer documents hold it, the more often it occurs in the document
    and the shorter the document is.  Documents that share no term with an item are never
    listed, so an item without terms has no rows.  Equal scores rank by document id, a missing
    id last; repeated documents are ranked each by itself.  Document ids are integers.

    Texts are read once for each block of items, and only a block's terms are sent to tasks.
    """
    spark = docs.sparkSession
    kind = items.schema[item_col].dataType
    result = None
    for block in _blocks(item_terms(items, item_col, text_col), block_terms):
        terms = tuple(sorted({t for _, terms in block for t in terms}))
        number = {t: i for i, t in enumerate(terms)}
        source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        counted = flat.with_text_column(source, "text", "counts", _COUNTS, lambda texts, terms=terms: _count(texts, terms), ["id"])
        counted = stage(counted.select("id", "counts.*"), "term-counts")
        best = _rank(counted, block, number, top)
        order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        names = spark.createDataFrame([(p, i) for p, (i, _) in enumerate(block)], T.StructType([T.StructField("place", T.LongType()), T.StructField("item", kind)]))
        found = best.join(F.broadcast(names), "place")
        result = found if result is None else result.unionByName(found)
    if result is None:
        schema = T.StructType([T.StructField("item", kind), *(T.StructField(c, T.LongType()) for c in ("rank", "id", "score"))])
        result = spark.createDataFrame([], schema)
    return result.select(
        F.col("item").alias(item_col), F.col("rank").cast("int"), F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "score"
    )
