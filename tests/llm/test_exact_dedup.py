import hashlib
import re
import uuid

from postal_spark.llm.exact_dedup import DigestIndex
from postal_spark.session import scratch_path

SCHEMA = "doc_id bigint, text string, keep_id string"


def _index(spark):
    return DigestIndex(spark, scratch_path(spark, "index"), f"index_{uuid.uuid4().hex[:8]}", buckets=4)


def _expected(rows):
    def norm(t):
        return re.sub(r"[\x20\x09-\x0D]+", " ", t or "")

    groups = {}
    for i, t, _ in rows:
        groups.setdefault(norm(t), []).append(i)
    out = []
    for i, t, _ in rows:
        ids = groups[norm(t)]
        keep = min((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), hashlib.sha256(norm(t).encode()).hexdigest()))
    return sorted(out, key=str)


def test_decisions_match_brute_force(spark):
    rows = [(5, "a  b", "x"), (2, "a\tb", "x"), (9, "a b ", None), (7, None, "x"), (8, "", "x"), (None, "a b", "x"),
            (3, "é b", "x"), (4, "é b", "x"), (10, "long " * 50_000, "x"), (11, "long\n" * 50_000, "x")]
    got = _index(spark).add(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r[0], r[1], r[2], r[4]) for r in got), key=str) == _expected(rows)
    assert {r["doc_id"] for r in got if r["kept"]} == {2, 9, 7, 3, 4, 10}


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "same", "x")] * 3 + [(None, "no id", "x")] * 2, SCHEMA)
    assert sorted(r["kept"] for r in _index(spark).add(docs).collect()) == [False, False, False, True, True]
    kept = _index(spark).keep_new(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "same", "x"), (None, "no id", "x")]


def test_later_batches_lose_to_the_index_and_reruns_agree(spark):
    index = _index(spark)
    first = spark.createDataFrame([(5, "a", "x"), (6, "b", "x")], SCHEMA)
    once = sorted(map(tuple, index.add(first).collect()))
    assert sorted(map(tuple, index.add(first).collect())) == once
    later = index.add(spark.createDataFrame([(1, "a", "x"), (2, "c", "x")], SCHEMA)).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later} == {(1, 5, False), (2, 2, True)}
    assert spark.table(index.name).count() == 3


def test_empty_table(spark):
    assert _index(spark).add(spark.createDataFrame([], SCHEMA)).collect() == []
