import math
import random

import numpy as np
import pytest

from postal_spark.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def _expected(vectors):
    """Sums of squared deviations in whole numbers, and the covariance matrix, straight from their definitions."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[n * c - s for c, s in zip(row, sums)] for row in x], object)
    return deviations, (centred.T @ centred / n**3).astype(float), np.array(centred / n, float)


def test_components_match_the_direct_covariance(spark):
    rng = random.Random(4)
    vectors = [[rng.gauss(1, 0.2 * (k + 1)) for k in range(11)] for _ in range(300)]
    rows = [(i, v, "own") for i, v in enumerate(vectors)]
    odd = [(900, None, "a"), (901, [1.0] * 10 + [None], "a"), (902, [float("nan")] * 11, "a"), (903, [float("inf")] + [0.0] * 10, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    model = whitening.fit(df)
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(df, model, keep=["vec_id"]).collect()}
    deviations, covariance, centred = _expected(vectors)
    assert sorted(got) == list(range(300)) and [got[i]["deviation"] for i in range(300)] == deviations
    values, axes = np.linalg.eigh(covariance)
    for k in range(whitening.COMPONENTS):
        direct = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        found = np.array([got[i]["components"][k] for i in range(300)])
        assert min(abs(found - direct).max(), abs(found + direct).max()) < 1e-8
        assert model.explained[k] == pytest.approx(values[-1 - k] / np.trace(covariance))
    assert whitening.identity_error(whitening.whiten(df, model), model) < 1e-10


def test_odd_tables(spark):
    fit = lambda rows: (lambda df: (whitening.fit(df), df))(spark.createDataFrame(rows, SCHEMA))
    model, df = fit([])
    assert model.n == 0 and whitening.whiten(df, model).collect() == [] and whitening.identity_error(df, model) is None
    # Equal vectors have no variance; a short one counts as ending in zeros.
    model, df = fit([(1, [0.5, 0.0], "a"), (1, [0.5], "a")])
    assert [tuple(r["whitened"]) for r in whitening.whiten(df, model).collect()] == [(0, [None, None])] * 2
    # One huge entry: the sums stay exact, and a deviation beyond 64 bits is NULL.
    model, df = fit([(1, [3e30, 1.0], "a"), (2, [0.0, 2.0], "a"), (3, [0.0, 4.0], "a")])
    got = [r["whitened"] for r in whitening.whiten(df, model).collect()]
    assert [r["deviation"] for r in got] == [None] * 3
    assert [round(abs(r["components"][0]), 6) for r in got] == [round(2**0.5, 6), *[round(0.5**0.5, 6)] * 2]
