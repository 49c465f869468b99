"""Whitening of embeddings with exact covariances from sums of squares alone.

The covariance of two dimensions follows from three variances, by polarisation:
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.  So tasks only add up squares, of every
dimension and of every sum of two dimensions:

1. Entries become whole numbers, floor(1024 * entry), and their means are found exactly.
2. Each task centres its vectors on the rounded means and adds up the squares, in whole
   numbers.  What it returns depends on the number of dimensions, not on the rows.
3. The covariance matrix, exact until its last division, goes to the eigensolver.

Vectors that are NULL or hold a NULL, NaN or infinite entry are left out.  A shorter
vector counts as ending in zeros.  Entries beyond 2**38 count as 2**38.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS = 1024
LIMIT = 1 << 48
ROWS = 1024
#: Centred entries below this leave room to add up the squares of ROWS pair sums in 64 bits.
SMALL = 1 << 25
COMPONENTS = 8


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: component k of a vector is its centred entries times ``axes[:, k]``."""

    n: int
    centre: np.ndarray  # rounded means
    rest: np.ndarray  # sum of the entries less n times the centre
    axes: np.ndarray  # eigenvectors over the root of their eigenvalues; NaN without variance
    explained: list[float]


def _entries(batches: Iterator[pa.RecordBatch], column: int, dims: int | None = None):
    """Runs of up to ROWS rows: the usable ones, and their entries as whole numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = part.column(column)
            sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            usable = vectors.is_valid().to_numpy(zero_copy_only=False)
            usable[row[~np.isfinite(values)]] = False
            table = np.zeros((len(sizes), dims or int(sizes.max(initial=0))), np.int64)
            fine = usable[row]
            table[row[fine], place[fine]] = np.floor(np.clip(values[fine] * STEPS, -LIMIT, LIMIT))
            yield part.filter(pa.array(usable)), table[usable]


def _totals(vectors: DataFrame, schema: str, run, *keys: str) -> list:
    return vectors.mapInArrow(run, schema).groupBy(*keys).agg(F.sum("total").alias("total")).collect()


def _decimals(values: list[int]) -> pa.Array:
    return pa.array(values, pa.decimal128(38, 0))


def fit(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Means, covariances and the first components over all usable vectors of ``df``.

    Only sums reach the driver: one number for each pair of dimensions.
    """
    vectors = df.select(vector_col)

    def add(batches):
        n, total = 0, np.zeros(0, object)
        for _, table in _entries(batches, 0):
            n += len(table)
            total = np.concatenate([total, np.zeros(max(0, table.shape[1] - len(total)), object)])
            total[: table.shape[1]] += table.sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), _decimals([n, *total])], names=["a", "total"])

    sums = {r["a"]: int(r["total"]) for r in _totals(vectors, "a int, total decimal(38,0)", add, "a")}
    n, dims = sums.pop(-1, 0), len(sums)
    totals = [sums[a] for a in range(dims)]
    centre = [s // n for s in totals] if n else totals
    rest = [s - n * c for s, c in zip(totals, centre)]
    first, second = (np.array(x, np.int64) for x in (range(dims), centre))
    pairs = [(a, a) for a in range(dims)] + list(combinations(range(dims), 2))

    def square(batches):
        total = np.zeros((dims, dims), object)
        for _, table in _entries(batches, 0, dims):
            table = table - second
            small = (np.abs(table) < SMALL).all(axis=1)
            for part in (table[small], table[~small].astype(object)):
                if len(part):
                    for a in first:
                        total[a, a] += int((part[:, a] ** 2).sum())
                        total[a, a + 1 :] += ((part[:, a : a + 1] + part[:, a + 1 :]) ** 2).sum(axis=0).astype(object)
        ends = (pa.array([p[k] for p in pairs], pa.int32()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([*ends, _decimals([total[p] for p in pairs])], names=["a", "b", "total"])

    squares = {(r["a"], r["b"]): int(r["total"]) for r in _totals(vectors, "a int, b int, total decimal(38,0)", square, "a", "b")} if n else {}
    covariance = np.zeros((dims, dims))
    variance = [n * squares[a, a] - rest[a] ** 2 for a in range(dims)] if n else []  # times n squared
    for a, b in pairs if n else []:
        both = variance[a] * 4 if a == b else n * squares[a, b] - (rest[a] + rest[b]) ** 2
        covariance[a, b] = covariance[b, a] = (both - variance[a] - variance[b]) // 2 / n**2

    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = values > trace * dims * np.finfo(float).eps
    scale = np.sqrt(np.where(varied, values, np.nan))
    explained = [float(v / trace) if ok else 0.0 for v, ok in zip(values, varied)]
    return Whitening(n, second, np.array(rest, np.int64), axes / scale, explained)


_KIND = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("components", T.ArrayType(T.DoubleType()))])


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The usable rows of ``df`` with the column ``whitened``, a struct.

    ``components`` holds the whitened components, NULL for one without variance.
    ``deviation`` is the sum of (n * entry - sum of the entries)**2 over all dimensions,
    exact, or NULL if a 64-bit integer cannot hold it.
    ``keep`` names the columns to pass on (all by default).
    """
    kept = [c for c in (df.columns if keep is None else keep) if c != "whitened"]
    source = df.select(*kept, F.col(vector_col).alias("_vector_"))
    schema = T.StructType([*(source.schema[c] for c in kept), T.StructField("whitened", _KIND)])
    n, dims, width = model.n, len(model.centre), model.axes.shape[1]

    def run(batches):
        for part, table in _entries(batches, len(kept), dims):
            table = table - model.centre
            centred = table - model.rest / max(n, 1)
            # Whole-number arithmetic wraps around, so a sum that fits is right whatever its terms were.
            exact = ((np.int64(n) * table - model.rest) ** 2).sum(axis=1)
            size = (centred**2).sum(axis=1) * float(n) ** 2
            for i in np.flatnonzero((size > 9.2e18) & (size < 9.3e18)):
                size[i] = sum((n * int(x) - int(r)) ** 2 for x, r in zip(table[i], model.rest)) / 2**63 * 9.25e18
            values = pa.array((centred @ model.axes).ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * width, pa.int32()), values)
            found = pa.StructArray.from_arrays([pa.array(exact, mask=size >= 9.25e18), lists], names=_KIND.names)
            yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], found], names=[*kept, "whitened"])

    return source.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, model: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened components and the identity matrix."""
    used = [k for k, share in enumerate(model.explained) if share > 0]
    if not used:
        return None
    value = [F.col("whitened.components")[k] for k in range(len(model.explained))]
    pairs = [(a, b) for a in used for b in used if a <= b]
    # The components are centred already: the means were taken off before the projection.
    errors = [F.abs(F.avg(value[a] * value[b]) - float(a == b)) for a, b in pairs]
    return max(whitened.agg(*(e.alias(f"e{i}") for i, e in enumerate(errors))).first())
