import random

import numpy as np

from postal_spark.llm import quality_model as qm

SCHEMA = "doc_id bigint, text string, score string"


def _docs(n, seed):
    """Made-up prose and made-up junk: shouting, tables, or one word over and over."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ta", "ri", "mon", "el", "sup", "o"], k=rng.randint(1, 4)))
    for i in range(n):
        words, good = [word() for _ in range(rng.randint(20, 200))], rng.random() < 0.7
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + " |" for w in words], [words[0]] * len(words)])
        yield i, " ".join(words), int(good)


def test_held_out_accuracy(spark):
    rows = list(_docs(900, 1))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(5000, None)], "doc_id bigint, quality int")
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (7000, "", None)], SCHEMA)
    measured = qm.measure_texts(docs)
    model = qm.fit_on_labels(measured, labels, "doc_id", "quality")
    got = {r["doc_id"]: r["score"] for r in qm.score(measured, model).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    held_out = [(got[i] >= 0.7) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert np.mean(held_out) > 0.97


def test_pairs_catch_what_single_measures_cannot():
    x = np.random.default_rng(0).random((4000, 5))
    good = (x[:, 1] > 0.5) ^ (x[:, 3] > 0.5)
    model = qm.fit(x[:3000], good[:3000])
    assert (1, 3) in [p[:2] for p in model.pairs]
    assert np.mean((model.score(x[3000:]) > 0.5) == good[3000:]) > 0.9


def test_score_is_the_sum_of_table_entries():
    x = np.random.default_rng(1).random((300, 4))
    model = qm.fit(x, x[:, 2] > 0.4)
    total = model.start + sum(t[np.searchsorted(c, x[7, k], "right")] for k, (t, c) in enumerate(zip(model.tables, model.cuts)))
    total += sum(t[np.searchsorted(a, x[7, i], "right"), np.searchsorted(b, x[7, j], "right")] for i, j, a, b, t in model.pairs)
    assert abs(model.score(x)[7] - 1 / (1 + np.exp(-total))) < 1e-12


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], SCHEMA)
    measured = qm.measure_texts(docs)
    model = qm.fit_on_labels(measured, spark.createDataFrame([], "doc_id bigint, quality int"), "doc_id", "quality")
    assert qm.score(measured, model).first()["score"] == 0.5
    assert qm.score(qm.measure_texts(docs.limit(0)), model).collect() == []
