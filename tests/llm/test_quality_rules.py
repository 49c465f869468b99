import re
from collections import Counter

import numpy as np

from postal_spark.llm import quality_rules as rules

SCHEMA = "doc_id bigint, text string, quality string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


TEXTS = [None, "", " \n\t", "a", "a b c a b c", "x x x x", "é|ü* ß\nline two\nline two\nline two \n\nline two", "日本 語 " * 30,
         "one two three\n" * 40, "tail without newline", "w" * 100_000, " ".join(map(str, range(3000))) + "\x0b0 1 2", "a b c"]


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(2)
    got = {r["doc_id"]: r["quality"] for r in rules.judge(docs, np.zeros(rules.BUCKETS)).collect()}
    for i, text in enumerate(TEXTS):
        want = _measures(text)
        assert tuple(got[i][m] for m in rules.MEASURES) == want, text
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert (got[i]["base_failed"], got[i]["kept"]) == (failed, not failed)


def test_counts_and_score_match_brute_force(spark):
    rows = [(1, "abcde fgh", None), (2, "abcd", None), (3, None, None), (4, "abc", None), (5, "ñandú abcd", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    grams = Counter()
    for _, text, _ in rows:
        data = (text or "").encode()
        grams.update(data[i : i + 4] for i in range(len(data) - 3))
    bucket = lambda g: int(rules._buckets(np.frombuffer(g, np.uint8))[0])
    want = Counter()
    for g, n in grams.items():
        want[bucket(g)] += n
    counts = rules.count_ngrams(docs)
    assert {int(i): int(counts[i]) for i in np.flatnonzero(counts)} == dict(want)
    table = np.random.default_rng(1).normal(size=rules.BUCKETS)
    judged = rules.judge(docs, table, keep=["doc_id"]).collect()
    for r in judged:
        data = (dict((i, t) for i, t, _ in rows)[r["doc_id"]] or "").encode()
        values = [table[bucket(data[i : i + 4])] for i in range(len(data) - 3)]
        assert abs(r["quality"]["score"] - (np.mean(values) if values else 0)) < 1e-9


def test_texts_unlike_the_trusted_ones_go(spark):
    # Made-up prose and made-up junk of the same length.
    rng = np.random.default_rng(3)
    prose = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "seven", "green", "quiet", "bridge", "song"], 80))
    junk = lambda: " ".join("".join(rng.choice(list("QXZ#%&|"), 6)) for _ in range(80))
    rows = [(i, prose(), "x") for i in range(60)] + [(100 + i, junk(), "x") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    ratio = rules.fit(docs, spark.range(0, 30))
    kept = {r["doc_id"] for r in rules.judge(docs, ratio).filter("quality.kept").collect()}
    assert kept == set(range(60))
    assert not rules.fit(docs, spark.range(0)).any()
    assert rules.judge(spark.createDataFrame([], SCHEMA), ratio).collect() == []
