"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when any string of ``WIDTH`` bytes that covers it also starts anywhere
else, in another document or in the same one.  All strings are judged on the input.

Comparing every such string with all others would shuffle eight bytes or more for
each byte of text.  Instead each string is filed under its anchor, the 32-byte
substring with the smallest hash in it.  Equal strings have equal anchors at equal
places, and neighbouring strings mostly share one, so a run of about 85 strings
becomes one short row:

1. An anchor that occurs once in the corpus rules its whole run out.
2. Runs whose full content is the same wherever their anchor occurs are repeated as a whole.
3. Only for the remaining runs is text gathered by anchor and compared string by string.
   For the most frequent anchors the strings are counted by hash, combined on the map
   side, so no task ever holds all runs of a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat
from postal_spark.llm.scale import settle, spread_join, stage

WIDTH = 200
ANCHOR = 32
#: Runs of one anchor that a task compares on their text; beyond it strings are counted by hash.
GATHERED = 20_000
CHUNK_BYTES = 4_000_000

_PLACE_BITS = np.uint64(31)
_PLACE = np.uint64((1 << 31) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    if covered < width:
        values = np.minimum(values[: len(values) - (width - covered)], values[width - covered :])
    return values


def _runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor: row, start in the row, number of strings, anchor and content hash."""
    hasher = flat.SpanHasher(data)
    grams = hasher.rolling(ANCHOR)
    n = len(data) - WIDTH + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "anchor", "content")}
    # High bits: the hash; low bits: the place, so the leftmost of equal hashes wins everywhere alike.
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    places = (_sliding_min(ranked, WIDTH - ANCHOR + 1) & _PLACE).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int32)
    cuts = offsets[1:-1]
    np.add.at(crossing, np.maximum(cuts - WIDTH + 1, 0), 1)
    np.add.at(crossing, cuts, -1)
    whole = np.cumsum(crossing)[:n] == 0
    change = np.ones(n + 1, bool)
    change[1:n] = (places[1:] != places[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    row = np.searchsorted(offsets, starts, "right") - 1
    return {
        "row": row,
        "start": starts - offsets[row],
        "n": ends - starts,
        "anchor": grams[places[starts]].view(np.int64),
        "content": hasher(starts, ends + WIDTH - 1).view(np.int64),
    }


_RUN = "doc bigint, start int, n int, anchor bigint, content bigint"


def _find_runs(texts: DataFrame) -> DataFrame:
    def run(batches):
        for part in flat.slices(batches, "text"):
            found = _runs(*flat.text_bytes(part.column(1)))
            doc = part.column(0).take(pa.array(found["row"]))
            numbers = [pa.array(found[k].astype(np.int32)) for k in ("start", "n")]
            hashes = [pa.array(found[k].astype(np.int64)) for k in ("anchor", "content")]
            yield pa.RecordBatch.from_arrays([doc, *numbers, *hashes], names=["doc", "start", "n", "anchor", "content"])

    return texts.mapInArrow(run, _RUN)


def _gather(texts: DataFrame, unclear: DataFrame) -> DataFrame:
    """The text of unclear runs, or for frequent anchors one row per string with its hash.

    Of runs with one content in a slice only the first carries text: the others are
    repeated anyway, and one copy is enough to compare with.
    """
    lists = unclear.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "anchor", "content", "frequent")).alias("runs"))
    joined = texts.join(lists.hint("shuffle_hash"), "doc").select("doc", "runs", "text")

    def run(batches):
        for part in flat.slices(batches, "text"):
            data, offsets = flat.text_bytes(part.column(2))
            lists = part.column(1)
            runs = lists.flatten()
            start, n, anchor, content, frequent = (x.to_numpy(zero_copy_only=False) for x in runs.flatten())
            row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            begin = offsets[row] + start
            pair = flat.mix(anchor.view(np.uint64) ^ flat.mix(content.view(np.uint64)))
            first = np.zeros(len(pair), bool)
            first[np.unique(pair, return_index=True)[1]] = True
            doc = part.column(0).to_numpy(zero_copy_only=False)[row]

            rare = np.flatnonzero(~frequent)
            bodies = [data[b : b + k + WIDTH - 1].tobytes() if f else None for b, k, f in zip(begin[rare], n[rare], first[rare])]
            yield _rows(doc[rare], start[rare], n[rare], anchor[rare], content[rare], bodies)

            often = np.flatnonzero(frequent)
            if len(often):
                each = np.repeat(often, n[often])
                step = np.arange(len(each)) - np.repeat(np.cumsum(n[often]) - n[often], n[often])
                at = begin[each] + step
                hashes = flat.SpanHasher(data)(at, at + WIDTH).view(np.int64)
                yield _rows(doc[each], start[each] + step, np.zeros(len(each)), anchor[each], hashes, None)

    return joined.mapInArrow(run, f"{_RUN}, body binary")


def _rows(doc, start, n, anchor, content, bodies) -> pa.RecordBatch:
    bodies = pa.nulls(len(doc), pa.binary()) if bodies is None else pa.array(bodies, pa.binary())
    values = [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(content), bodies]
    return pa.RecordBatch.from_arrays(values, names=["doc", "start", "n", "anchor", "content", "body"])


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by anchor into chunks that never split an anchor."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchor = batch.column(3).to_numpy()
        if size >= CHUNK_BYTES and len(anchor):
            last = waiting[-1].column(3)[-1].as_py()
            cut = int(np.searchsorted(anchor != last, True))
            if cut < len(anchor):
                yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
                waiting, size, batch = [], 0, batch.slice(cut)
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the runs' strings that occur twice or more among the runs of their anchor."""
    for table in _whole_anchors(batches):
        doc, start, n, anchor, content = (table[k].to_numpy() for k in ("doc", "start", "n", "anchor", "content"))
        pair = flat.mix(anchor.view(np.uint64) ^ flat.mix(content.view(np.uint64)))
        _, which, counts = np.unique(pair, return_inverse=True, return_counts=True)
        whole = counts[which] > 1
        spans = [(doc[whole], start[whole], start[whole] + n[whole] + WIDTH - 1)]

        bodied = table["body"].is_valid().to_numpy()
        rows = np.flatnonzero(bodied)
        data, offsets = flat.text_bytes(table["body"].filter(pa.array(bodied)))
        if len(rows):
            each = np.repeat(np.arange(len(rows)), n[rows])
            step = np.arange(len(each)) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows])
            at = offsets[each] + step
            strings = flat.mix(flat.SpanHasher(data)(at, at + WIDTH) ^ anchor.view(np.uint64)[rows][each])
            ordered = np.sort(strings)
            twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            if len(twice):
                hit = twice[np.minimum(np.searchsorted(twice, strings), len(twice) - 1)] == strings
                hit &= ~whole[rows][each]
                first, last, _ = flat.spans(hit, np.concatenate([[0], np.cumsum(n[rows])]))
                of = rows[each[first]]
                spans.append((doc[of], start[of] + step[first], start[of] + step[last - 1] + WIDTH))
        doc, begin, end = (np.concatenate(x) for x in zip(*spans))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], names=["doc", "begin", "end"]
        )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (doc, begin, end) that cover exactly the repeated bytes of ``texts`` (doc, text); they may overlap."""
    runs = stage(_find_runs(texts), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    anchors = stage(anchors.filter("times > 1").selectExpr("anchor", "times", "low = high AS same"), "anchors")
    known = spread_join(runs, anchors, "anchor", "times", F.col("start")).filter("times is not null")
    known = stage(known.withColumn("frequent", F.col("times") > GATHERED), "repeated-runs")

    gathered = stage(_gather(texts, known.filter("not same")), "gathered")
    compared = (
        gathered.filter("n > 0").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "doc bigint, begin int, end int")
    )
    strings = gathered.filter("n = 0").select("doc", "start", F.struct("anchor", "content").alias("string"))
    twice = stage(strings.groupBy("string").agg(F.count("*").alias("times")).filter("times > 1"), "strings")
    counted = spread_join(strings, twice, "string", "times", F.xxhash64("doc", "start")).filter("times is not null")
    same = known.filter("same").select("doc", F.col("start").alias("begin"), F.expr(f"start + n + {WIDTH - 1}").alias("end"))
    return same.unionByName(compared).unionByName(
        counted.select("doc", F.col("start").alias("begin"), F.expr(f"start + {WIDTH}").alias("end"))
    )


_KIND = T.StructType(
    [*(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("rest", T.BinaryType())]
)


def _cut(whole_characters: bool):
    def compute(column: pa.Array, lists: pa.Array) -> pa.Array:
        data, offsets = flat.text_bytes(column)
        begin, end = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
        row = np.repeat(np.arange(len(column)), np.diff(lists.offsets.to_numpy()) if len(lists) else 0)
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, offsets[row] + begin, 1)
        np.add.at(depth, offsets[row] + end, -1)
        removed = np.cumsum(depth)[:-1] > 0
        _, _, first = flat.spans(removed, offsets)
        measured = [np.diff(offsets), flat.row_sums(removed, offsets), np.diff(first)]
        if whole_characters and len(data):
            starts = np.flatnonzero(data & 0xC0 != 0x80)
            removed = np.repeat(np.logical_or.reduceat(removed, starts), np.diff(np.append(starts, len(data))))
        kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - flat.row_sums(removed, offsets))]).astype(np.int32)
        rest = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(kept), pa.py_buffer(data[~removed])])
        return pa.StructArray.from_arrays([*(pa.array(m.astype(np.int64)) for m in measured), rest], names=_KIND.names)

    return compute


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None, whole_characters: bool = False
) -> DataFrame:
    """Add struct ``repeats`` to the columns ``keep`` (all by default) of every row.

    Its fields are ``n_bytes`` of the text, ``n_removed`` bytes, ``n_spans`` (maximal
    removed runs) and ``rest``, the remaining bytes.  With ``whole_characters`` a
    character that lost some of its bytes leaves ``rest`` entirely, so it is valid
    text.  NULL counts as empty.  Rows that repeat a document count as its repetition.
    """
    key: Column = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    spans = settle(lambda: repeated_spans(texts), "repeated-spans").groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    kept = [c for c in (docs.columns if keep is None else keep) if c != "repeats"]
    keyed = docs.withColumn("_doc", key).join(spans.withColumnRenamed("doc", "_doc").hint("shuffle_hash"), "_doc", "left")
    none = F.array().cast("array<struct<begin:int,end:int>>")
    keyed = keyed.withColumn("_spans", F.coalesce("_spans", none))
    return flat.with_text_column(keyed, text_col, "repeats", _KIND, _cut(whole_characters), kept, ("_spans",))
