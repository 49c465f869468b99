from collections import Counter

from pyspark.sql import functions as F

from postal_spark.llm.sharding import assign_shards, jump_shard


def _jump(key, shards):
    key, at, after = key % (1 << 64), -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_shards_follow_the_published_function(spark):
    keys = [0, 1, 2, 10, -1, -(2**63), 2**63 - 1, *range(1000, 1400), *(k * 7919**4 for k in range(200))]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for n in (1, 2, 24, 25):
        got = {r[0]: r[1] for r in df.select("k", jump_shard(F.col("k"), n)).collect()}
        assert got == {k: _jump(k, n) for k in keys}


def test_growth_moves_rows_only_into_the_new_shard(spark):
    df = spark.range(5000).withColumn("slot", F.lit("old"))
    now = {r["id"]: r for r in assign_shards(df, "id", 24, rows_per_block=20).collect()}
    grown = {r["id"]: r["shard"] for r in assign_shards(df, "id", 25).collect()}
    assert {k: r["grown_shard"] for k, r in now.items()} == grown
    moved = [k for k, r in now.items() if r["shard"] != grown[k]]
    assert moved and all(grown[k] == 24 for k in moved) and len(moved) < 2 * 5000 / 25
    by_shard = {}
    for r in now.values():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values()) and len(by_shard) == 24


def test_null_and_repeated_keys_get_slots_of_their_own(spark):
    rows = [(None, "a"), (None, None), (1, "a"), (1, "a"), (1, "b")]
    got = assign_shards(spark.createDataFrame(rows, "k string, shard string"), "k", 3, ["k"]).collect()
    assert len({(r["shard"], r["slot"]) for r in got}) == 5
    assert max(Counter(r["k"] for r in got).values()) == 3
    assert len({r["shard"] for r in got if r["k"] is None}) == 1
    assert assign_shards(spark.createDataFrame([], "k string"), "k", 3).collect() == []
