"""Near-duplicate documents by b-bit MinHash, with links confirmed on full shingle sets.

1. Each document becomes a set of 5-word shingles, 512 minima of it, and from these
   32 band keys and a packed signature that keeps only the low 4 bits per minimum.
2. Documents with the same set are one node from here on.
3. Nodes that share a band key are candidates.  Their similarity is estimated by
   counting equal 4-bit groups, less those that agree by chance, and pairs that may
   reach the limit are confirmed on their full sets.
4. Every node is first compared with one hub: the node, among those it shares a bucket
   with, whose buckets hold the most members.  Near copies mostly end up in one component this way.
5. Only hubs whose buckets still hold several components go on.  Members outside the
   hub's component meet all others of its buckets, in blocks of bounded size that confirm
   likely pairs at once and return one link for each component a member joins.  So no
   link between components is missed, and unlinked pairs never leave a task.

At a similarity of 0.75, two documents share no band with probability 5e-6, and the estimate
misses them with about the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat
from postal_spark.llm.components import components
from postal_spark.llm.scale import ROW, number_rows, settle, spread_join, stage

SHINGLE = 5
PERCENT = 75
MINIMA = 512
BAND = 4
BANDS = 32
BITS = 4
#: Lowest estimate that is confirmed: the limit less 4.5 standard deviations of the estimate.
ESTIMATE = PERCENT / 100 - 0.092
#: Members that one task compares with as many others, and their shingles, about.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 21

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_random = np.random.Generator(np.random.PCG64(23))
_FLIPS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SALTS = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = flat.text_bytes(column)
    data = _lower[data]
    starts, ends, first = flat.spans(~flat.WHITE[data], offsets)
    words = flat.hash_spans(data, starts, ends)
    hashes, at = flat.windows(words, first, SHINGLE)
    cuts = np.searchsorted(at, first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    for row in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE)):
        part = words[first[row] : first[row + 1]]
        sets[row] = flat.windows(part, np.array([0, len(part)]), len(part))[0] + np.uint64(len(part))
    return sets


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([shingles.sum(), flat.mix(shingles).sum()], np.uint64).tobytes() if len(shingles) else b""


def _minima(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 256):  # small enough for the processor's cache
        np.minimum(lowest, ((x[None, k : k + 256] ^ _FLIPS) * _FACTORS).min(axis=1), out=lowest)
    return lowest


_KIND = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("set_id", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("low_bits", T.BinaryType()),
    ]
)


def _lists(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, matrix.size + 1, width), pa.int32()), pa.array(matrix.ravel().view(np.int64))
    )


def _signatures(column: pa.Array) -> pa.Array:
    sets = shingle_sets(column)
    minima = np.stack([_minima(s) for s in sets])
    grouped = minima[:, : BANDS * BAND].reshape(len(sets), BANDS, BAND).astype(np.uint64)
    bands = np.broadcast_to(_BAND_SALTS, grouped.shape[:2]).copy()
    for k in range(BAND):
        bands = flat.mix(bands + grouped[:, :, k])
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8)
    packed = low[:, ::2] | low[:, 1::2] << np.uint8(BITS)
    columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.binary())]
    columns += [_lists(bands), pa.array([p.tobytes() for p in packed], pa.binary())]
    return pa.StructArray.from_arrays(columns, names=_KIND.names)


def _words(signatures: pa.Array) -> np.ndarray:
    """Packed signatures as one row of 64-bit words each."""
    return flat.text_bytes(signatures)[0].view(np.uint64).reshape(len(signatures), -1)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for minima whose low bits agree by chance."""
    x = a ^ b
    x = x | x >> np.uint64(1)
    x = (x | x >> np.uint64(2)) & np.uint64(0x1111111111111111)
    differing = np.bitwise_count(x).sum(axis=-1, dtype=np.int64)
    chance = 1 / (1 << BITS)
    return (1 - differing / (x.shape[-1] * 64 // BITS) - chance) / (1 - chance)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the limit."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").filter(_similar("set_a", "set_b")).select("a", "b")


def _full_sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The shingle set of each node, computed again from one document that has it."""
    wanted = nodes.select("row_key").distinct().hint("shuffle_hash")
    texts = docs.select(id_col, text_col).withColumn("row_key", _row_key(id_col, text_col)).join(wanted, "row_key", "left_semi")
    kind = T.StructType([T.StructField("set_id", T.BinaryType()), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def compute(column: pa.Array) -> pa.Array:
        sets = shingle_sets(column)
        ends = np.cumsum([0, *(len(s) for s in sets)])
        values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
        shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([pa.array([_set_id(s) for s in sets], pa.binary()), shingles], names=kind.names)

    found = flat.with_text_column(texts, text_col, "full", kind, compute, keep=[]).select("full.*")
    return nodes.select("node", "set_id").join(found, "set_id").select("node", "shingles").dropDuplicates(["node"])


def _likely(pairs: DataFrame, signature: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures may reach the limit."""
    for side in "ab":
        pairs = pairs.join(signature.toDF(side, f"bits_{side}"), side)

    def run(batches):
        for batch in batches:
            alike = estimated_similarity(_words(batch.column(2)), _words(batch.column(3))) >= ESTIMATE
            yield batch.select([0, 1]).filter(pa.array(alike))

    return pairs.select("a", "b", "bits_a", "bits_b").mapInArrow(run, "a bigint, b bigint")


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Confirmed links between the two blocks of one hub, one at most from a member to each other component."""
    node, root, place = (table[c].to_numpy() for c in ("node", "root", "place"))
    words = _words(table["low_bits"])
    lists = table["shingles"].combine_chunks()
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    rows = np.flatnonzero(place == 1)
    part = words.shape[1] // 4
    links = []
    for i in np.flatnonzero(place == 0):
        some = rows[root[rows] != root[i]]
        # A quarter of the signature rules most pairs out.
        some = some[estimated_similarity(words[i, :part], words[some, :part]) >= PERCENT / 100 - 0.19]
        estimate = estimated_similarity(words[i], words[some])
        joined = set()
        one = values[ends[i] : ends[i + 1]]
        for k in np.argsort(-estimate, kind="stable"):
            if estimate[k] < ESTIMATE:
                break
            j = some[k]
            if root[j] not in joined:
                other = values[ends[j] : ends[j + 1]]
                shared = len(one) + len(other) - len(np.union1d(one, other))
                if (100 + PERCENT) * shared >= PERCENT * (len(one) + len(other)):
                    joined.add(root[j])
                    links.append((node[i], node[j]))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Node and root of every node that has a confirmed link."""
    spread = nodes.select("node", F.explode("bands").alias("band"))
    buckets = stage(spread.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "buckets")
    members = stage(spread_join(spread, buckets, "band", "n", F.col("node")).filter("n is not null"), "members")
    signature = nodes.select("node", "low_bits")

    # The hub of a bucket is its member with the most neighbours over all its own buckets.
    known = members.groupBy("node").agg(F.sum("n").alias("known"))
    ranked = members.join(known, "node").select("band", "node", F.struct("known", (-F.col("node")).alias("first")).alias("rank"))
    hubs = stage(ranked.groupBy("band").agg(F.max("rank").alias("hub"), F.count("*").alias("n")), "hubs")
    placed = stage(spread_join(members.select("band", "node"), hubs, "band", "n", F.col("node")), "placed")
    nearest = placed.groupBy("node").agg((-F.max("hub")["first"]).alias("hub")).filter("hub <> node")
    tried = stage(_likely(_ordered(nearest, "node", "hub"), signature), "candidates")

    involved = members.select("node").distinct()
    sets = stage(_full_sets(docs, nodes.join(involved, "node", "left_semi"), id_col, text_col), "shingle-sets")
    roots = stage(components(_confirmed(tried, sets)), "components")
    return _joined(_rest_links(placed, roots, sets.join(signature, "node")), roots)


def _rest_links(placed: DataFrame, roots: DataFrame, full: DataFrame) -> DataFrame:
    """Confirmed links between different components that share a bucket.

    Buckets with the same hub are compared together.  Members outside the hub's component
    meet all members; both sides are dealt to blocks, and a task compares two blocks.
    """
    of_hub = roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    near = placed.select((-F.col("hub.first")).alias("hub"), "node").distinct()
    near = near.join(roots, "node", "left").join(of_hub, "hub", "left").withColumn("root", F.coalesce("root", "node"))
    near = near.select("hub", "node", "root", (F.col("root") != F.coalesce("hub_root", "hub")).alias("outside"))
    near = stage(near.join(full.select("node", F.size("shingles").alias("size")), "node"), "near-hubs")
    hubs = near.groupBy("hub").agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.max("outside").alias("mixed"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("total") / BLOCK_SHINGLES))
    hubs = stage(hubs.filter("mixed").select("hub", "n", blocks.alias("blocks")), "mixed-hubs")
    mixed = spread_join(near.drop("size"), hubs, "hub", "n", F.col("node")).filter("n is not null").join(full, "node")

    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    meet = F.transform(others, lambda k: F.struct(own.alias("i"), k.alias("j"), F.lit(0).alias("place")))
    met = F.transform(others, lambda k: F.struct(k.alias("i"), own.alias("j"), F.lit(1).alias("place")))
    both = F.when(F.col("outside"), F.concat(meet, met)).otherwise(met)
    dealt = mixed.select("hub", "node", "root", "low_bits", "shingles", F.explode(both).alias("block")).select("*", "block.*").drop("block")
    return dealt.groupBy("hub", "i", "j").applyInArrow(_compare_blocks, "a bigint, b bigint")


def _similar(one: str, other: str) -> Column:
    """Whether two full sets reach the limit: shared over union, written with a single intersection."""
    shared = F.size(F.array_intersect(one, other))
    return (100 + PERCENT) * shared >= PERCENT * (F.size(one) + F.size(other))


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def _joined(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Components after more links between the nodes of known components."""
    links = stage(links, "links")
    if links.isEmpty():
        return roots
    return components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with the near-duplicate class of every row.

    Columns: the id, the row number if ``docs`` has one, ``n_shingles``,
    ``component_id`` (smallest id of the class, NULL ids last) and ``kept``, true for
    one row of each class.  A document without words is a class of its own.
    """
    passed = [id_col, ROW] if ROW in docs.columns else [id_col]
    keyed = docs.select(*passed, text_col, _row_key(id_col, text_col).alias("_row_key"))
    signed = flat.with_text_column(keyed, text_col, "_signature", _KIND, _signatures, [*passed, "_row_key"])
    rows = signed if ROW in passed else signed.withColumn(ROW, F.monotonically_increasing_id())
    rows = stage(rows.select(F.col(id_col).alias("_id"), ROW, F.col("_row_key").alias("row_key"), "_signature.*"), "signatures")

    one = F.min_by(F.struct("row_key", "bands", "low_bits"), ROW).alias("one")
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), ROW)).alias("first")
    nodes = stage(
        rows.filter("n > 0").groupBy("set_id")
        .agg(F.min(ROW).alias("node"), F.count("*").alias("size"), first, one)
        .select("set_id", "node", "size", "first", "one.*"),
        "shingle-groups",
    )
    linked = settle(lambda: _links(docs, nodes, id_col, text_col), "classes")
    rooted = nodes.select("node", "set_id", "size", "first").join(linked, "node", "left")
    rooted = stage(rooted.withColumn("root", F.coalesce("root", "node")), "rooted")
    owners = stage(rooted.groupBy("root").agg(F.min("first").alias("owner"), F.count("*").alias("n")), "owners")
    groups = stage(spread_join(rooted, owners, "root", "n", F.col("node")).select("set_id", "size", "owner"), "groups")
    found = spread_join(rows.select("_id", ROW, "n", "set_id"), groups, "set_id", "size", F.col(ROW))
    return found.select(
        F.col("_id").alias(id_col),
        *([ROW] if ROW in passed else []),
        F.col("n").alias("n_shingles"),
        F.when(F.col("owner").isNull(), F.col("_id")).otherwise(F.col("owner.id")).alias("component_id"),
        F.coalesce(F.col(f"owner.{ROW}") == F.col(ROW), F.lit(True)).alias("kept"),
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each class is kept, with all their columns."""
    numbered = number_rows(docs, "documents")
    dropped = classes(numbered, id_col, text_col).filter(~F.col("kept")).select(ROW)
    return numbered.join(dropped, ROW, "left_anti").select(*docs.columns)
