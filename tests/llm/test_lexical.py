import math
import random
import re
from collections import Counter

from postal_spark.llm import lexical

DOCS = "doc_id bigint, text string, n string, terms string"


def _terms(text):
    return re.findall(lexical.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, top):
    counts = [(i, Counter(_terms(t))) for i, t, *_ in docs]
    n = [c.total() for _, c in counts]
    documents, words = sum(k > 0 for k in n), sum(n)
    by_item = {}
    for item, text in items:
        by_item.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in by_item.items():
        scored = []
        for (doc, tf), size in zip(counts, n):
            m = 100 - 50 + 50 * size * documents // max(words, 1)
            score = 0
            for t in terms & tf.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                score += weight * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank + 1, d, -s) for rank, (s, _, _, d) in enumerate(sorted(scored)[:top])]
    return rows


def _tables():
    rng = random.Random(8)
    words = ["ab", "a", "b", "ba", "É", "é", "x9", "9", "日本", "Ab", "zebra", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "_", "'"]) for _ in range(n))
    docs = [(i * 3 % 211, text(rng.randint(0, 60)), "a", None) for i in range(200)]
    docs += [(500, None, "a", None), (501, "", "a", None), (502, " .,", "a", None), (503, "a " * 50_000, "a", None), (None, docs[3][1], None, None)]
    docs += [docs[5], (504, docs[5][1], "a", None)]
    items = [(k, text(12)) for k in range(9)] + [(3, text(5)), (20, None), (21, "?!"), (22, "nowhere"), (None, "zebra")]
    return docs, items


def test_ranks_match_a_direct_count(spark):
    docs, items = _tables()
    frames = spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, "item_id int, text string")
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    for top, block in ((50, lexical.BLOCK_TERMS), (7, 10)):
        got = lexical.search(*frames, top=top, block_terms=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert order(got.collect()) == order(_expected(docs, items, top))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id int, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical.search(docs.limit(0), items).collect() == [] == lexical.search(docs, items.limit(0)).collect()
