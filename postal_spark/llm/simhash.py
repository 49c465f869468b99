"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

1. A fingerprint has 64 bits.  Each is the majority of that bit over the hashes of the
   text's 3-word shingles, repeats included.  Equal fingerprints are one from here on.
2. Fingerprints that differ in at most three bits share at least ``MATCHES`` of their
   eight bytes.  A posting list per single byte would hold 1/256 of the corpus, so lists
   are kept for sets of four positions: 14 sets are enough for any five equal bytes to
   contain one.
3. Within a list, the bytes that two fingerprints share are counted, pairs below
   ``MATCHES`` are dropped and the others verified bit by bit.  A list gives one link less
   than it has fingerprints at most, however many of them are alike.
4. A list of more than ``LISTED`` fingerprints is split by another quarter of the bits that
   are still free: up to three bits cannot differ in all four quarters, so no pair is lost.
   After three splits at most 14 bits are free, which bounds every list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat
from postal_spark.llm.components import components
from postal_spark.llm.scale import settle, spread_join, stage

SHINGLE = 3
DISTANCE = 3
MATCHES = 8 - DISTANCE
#: Longest posting list that is compared as it is; longer ones are split first.
LISTED = 4096
SPLITS = 3
HASHED = 1 << 18

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_LOW_BITS = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many hashes of each row have each of the 64 bits set; no row is empty."""
    # Eight counters of eight bits share a word, so sums run over 255 hashes at most.
    sizes = np.diff(first)
    parts = -(-sizes // 255)
    begin = np.concatenate([[0], np.cumsum(parts)])[:-1]
    cuts = np.repeat(first[:-1], parts) + 255 * (np.arange(parts.sum()) - np.repeat(begin, parts))
    counts = np.zeros((len(sizes), 64), np.int64)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _LOW_BITS, cuts)
        counts[:, k::8] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), begin)
    return counts


def fingerprints_of(column: pa.Array) -> pa.Array:
    """The fingerprint of each text as a signed 64-bit integer; 0 without words."""
    data, offsets = flat.text_bytes(column)
    data = _lower[data]
    solid = ~flat.WHITE[data]
    starts, ends, first = flat.spans(solid, offsets)
    result = np.zeros(len(column), np.uint64)
    if len(starts):
        # One space after each word, so that a shingle is one span of bytes.
        kept = solid.copy()
        kept[1:] |= solid[:-1]
        place = np.cumsum(kept)
        data = np.where(solid, data, np.uint8(32))[kept]
        starts, ends = place[starts] - 1, place[ends - 1]
        words = np.diff(first)
        shingles = np.maximum(words - SHINGLE + 1, np.minimum(words, 1))
        row = flat.row_of(first)
        begin = np.flatnonzero(np.arange(len(starts)) - first[row] < shingles[row])
        end = np.minimum(begin + SHINGLE, first[row[begin] + 1]) - 1
        blocks = range(0, len(begin), HASHED)
        hashes = np.concatenate([flat.hash_spans(data, starts[begin[k : k + HASHED]], ends[end[k : k + HASHED]]) for k in blocks])
        filled = np.flatnonzero(words)
        counts = _bit_counts(hashes, np.concatenate([[0], np.cumsum(shingles[filled])]))
        bits = np.packbits(2 * counts > shingles[filled][:, None], axis=1, bitorder="little")
        result[filled] = bits.view("<u8")[:, 0]
    return pa.array(result.view(np.int64))


def _position_sets() -> list[int]:
    """Bit masks of 14 sets of four bytes, one of which avoids any three bytes."""
    sets = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
    return [sum(0xFF << 8 * i for i in s) for s in sets]


def _finer(mask: int) -> list[int]:
    """The mask with each quarter of its free bits added."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * k // 4 for k in range(5)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _linked(listed: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one list which verified pairs connect."""
    links = []
    apart = listed
    while len(apart) > 1:
        reached, apart = [apart[0]], apart[1:]
        while reached and len(apart):
            one = reached.pop()
            differing = apart ^ one
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= MATCHES
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= DISTANCE
            if near.any():
                links += [(int(one), int(x)) for x in apart[near]]
                reached += list(apart[near])
                apart = apart[~near]
    return links


def _compare(batches):
    for batch in batches:
        links = []
        for listed in batch.column(0):
            links += _linked(np.unique(listed.values.to_numpy()))
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def links(prints: DataFrame, listed: int = LISTED) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``DISTANCE`` bits of each other, by steps.

    ``prints`` has one column ``print`` of different signed 64-bit fingerprints.
    """
    spark = prints.sparkSession
    masks = _position_sets()
    filed = prints.select("print", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    found = []
    for split in range(SPLITS + 1):
        filed = filed.withColumn("posting", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))))
        sizes = stage(filed.groupBy("posting").agg(F.count("*").alias("n")).filter("n > 1"), "posting-sizes")
        shared = stage(spread_join(filed, sizes, "posting", "n", F.col("print")).filter("n is not null"), "postings")
        short = shared if split == SPLITS else shared.filter(F.col("n") <= listed)
        lists = short.groupBy("posting").agg(F.collect_list("print").alias("prints")).select("prints")
        found.append(stage(lists.mapInArrow(_compare, "a bigint, b bigint"), "links"))
        long = shared.filter(F.col("n") > listed)
        if split == SPLITS or long.isEmpty():
            break
        finer = [(_signed(m), _signed(f)) for m in masks for f in _finer(m)]
        masks = [f for m in masks for f in _finer(m)]
        step = F.broadcast(spark.createDataFrame(finer, "mask bigint, finer bigint"))  # at most 896 rows
        filed = long.join(step, "mask").select("print", F.col("finer").alias("mask"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fingerprint`` (signed 64-bit integer) and ``component_id`` of every row of ``docs``, with its id.

    ``component_id`` is the smallest id among the documents reached over links, NULL only
    if none of them has an id.  A text that is NULL or has no words has fingerprint 0 and
    is linked like any other; repeated rows each keep their row.
    """
    hashed = flat.with_text_column(docs.select(id_col, text_col), text_col, "_print", T.LongType(), fingerprints_of, [id_col])
    rows = stage(hashed.select(F.col(id_col).alias("id"), F.col("_print").alias("print")), "fingerprints")
    groups = stage(rows.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("size")), "fingerprint-groups")
    roots = settle(lambda: components(links(groups.select("print"))), "classes")
    rooted = groups.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = stage(rooted, "rooted")
    owners = stage(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")), "owners")
    owned = stage(spread_join(rooted, owners, "root", "n", F.col("print")).select("print", "size", "component_id"), "groups")
    found = spread_join(rows, owned, "print", "size", F.col("id"))
    return found.select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
