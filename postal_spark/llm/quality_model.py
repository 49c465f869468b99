"""Quality scores by a generalised additive model with pairwise interactions.

Every measure of a text is cut into bins, and the model holds one lookup table per
measure and one per chosen pair of measures.  A score is the logistic function of the
sum of the table entries, so each decision can be read off the tables.  The tables are
learned by boosting: shallow trees on one measure after the other, round by round,
each correcting what all tables together still get wrong; then trees on the pairs
that explain most of the rest.

Measures are taken from whole texts in one pass.  The model is fitted on the driver on
at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat, quality_rules

TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 150
PAIRS = 6
PAIR_BINS = 8
RATE = 0.1
#: Added to the curvature of a leaf, so that few rows do not give extreme values.
DAMPING = 2.0

_CLASSES = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "stop": list(b".?;:,"),
    "shout": list(b"!"),
    "bar": list(b"|"),
    "symbol": list(b"#*$%&<>@^~=+_\\/{}[]"),
    "beyond_ascii": [*range(128, 256)],
    "newline": [10],
}
MEASURES = [
    "words", "word_length", "rule_symbols", "repeated_lines", "repeated_words", *_CLASSES, "short_words", "long_words", "distinct_words",
]


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MEASURES per text: logarithm of the word count, then shares of words or bytes."""
    n_words, chars, symbols, lines, repeated = quality_rules.measure(data, offsets)
    starts, ends, first = flat.spans(~flat.WHITE[data], offsets)
    words, n_bytes = np.maximum(1, n_words), np.maximum(1, np.diff(offsets))
    shares = []
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[members] = True
        shares.append(flat.row_sums(table[data], offsets) / n_bytes)
    sizes = ends - starts
    row = flat.row_of(first)
    keys = flat.mix(flat.hash_spans(data, starts, ends) + row.astype(np.uint64))
    _, one = np.unique(keys, return_index=True)
    distinct = np.bincount(row[one], minlength=len(n_words))
    columns = [np.log1p(n_words), chars / words, symbols / n_bytes, lines / words, repeated / words, *shares,
               flat.row_sums(sizes <= 3, first) / words, flat.row_sums(sizes >= 15, first) / words, distinct / words]
    return np.stack(columns, axis=1)


def measure_texts(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``measures``, an array in the order of MEASURES; NULL counts as empty."""

    def compute(column: pa.Array) -> pa.Array:
        values = measures(*flat.text_bytes(column))
        ends = np.arange(0, values.size + 1, values.shape[1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))

    return flat.with_text_column(docs, text_col, "measures", T.ArrayType(T.DoubleType()), compute, keep)


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    #: Two measures, their cuts, and a table of PAIR_BINS rows and columns at most.
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class: table entries added up, then the logistic function."""
        total = np.full(len(x), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[k], x[:, k], "right")]
        for i, j, cuts_i, cuts_j, table in self.pairs:
            total += table[np.searchsorted(cuts_i, x[:, i], "right"), np.searchsorted(cuts_j, x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="higher"))


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """Gain of the best split of neighbouring bins in two, and the first bin on its right."""
    if len(slope) < 2:
        return 0.0, 0
    left, left_curve = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    right, right_curve = slope.sum() - left, curve.sum() - left_curve
    gain = left**2 / (left_curve + DAMPING) + right**2 / (right_curve + DAMPING) - slope.sum() ** 2 / (curve.sum() + DAMPING)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value per bin of a tree of the given depth."""
    gain, at = _best_cut(slope, curve) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), slope.sum() / (curve.sum() + DAMPING))
    return np.concatenate([_tree(slope[:at], curve[:at], depth - 1), _tree(slope[at:], curve[at:], depth - 1)])


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both measures once: its gain, and its value per pair of bins."""
    best = (0.0, np.zeros(slope.shape))
    for at in range(1, len(slope)):
        values, gain = np.zeros(slope.shape), 0.0
        for part in (slice(0, at), slice(at, None)):
            s, c = slope[part].sum(axis=0), curve[part].sum(axis=0)
            values[part] = _tree(s, c, 1)
            gain += _best_cut(s, c)[0]
        if gain > best[0]:
            best = (gain, values)
    return best


def fit(x: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn the tables from measures and labels (1 good, 0 bad).  Without both classes all scores are equal."""
    good = np.asarray(good, float)
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    if not len(good) or good.min() == good.max():
        return AdditiveModel([np.zeros(0)] * len(MEASURES), start, [np.zeros(1)] * len(MEASURES))
    columns = range(x.shape[1])
    cuts = [_cuts(x[:, k], BINS) for k in columns]
    binned = [np.searchsorted(cuts[k], x[:, k], "right") for k in columns]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(len(x), start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in columns:
            slope, curve = (np.bincount(binned[k], v, len(tables[k])) for v in slopes())
            step = RATE * _tree(slope, curve)
            tables[k] += step
            total += step[binned[k]]

    coarse = [_cuts(x[:, k], PAIR_BINS) for k in columns]
    rough = [np.searchsorted(coarse[k], x[:, k], "right") for k in columns]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell = rough[i] * shape[1] + rough[j]
        return cell, *(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in slopes())

    gains = {(i, j): _pair_tree(*grid(i, j)[1:])[0] for i, j in combinations(columns, 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen}
    for _ in range(ROUNDS // 3):
        for i, j in chosen:
            cell, slope, curve = grid(i, j)
            step = RATE * _pair_tree(slope, curve)[1]
            pairs[i, j] += step
            total += step.ravel()[cell]
    return AdditiveModel(cuts, start, tables, [(i, j, coarse[i], coarse[j], t) for (i, j), t in pairs.items()])


def fit_on_labels(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on documents of ``measured`` that ``labels`` marks 1 or 0, ``rows`` of them at most."""
    marked = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    known = measured.select(id_col, "measures").join(marked, F.col(id_col) == F.col("_id"))
    # Of many labels only a share by hash, about twice as many as needed, leaves the tasks.
    share = min(1.0, 2 * rows / max(1, marked.count()))
    known = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(rows).select("measures", "_label").toPandas()
    x = np.stack(sample["measures"]) if len(sample) else np.zeros((0, len(MEASURES)))
    return fit(x, sample["_label"].to_numpy(float))


def score(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace ``measures`` by ``score``, the probability that a text is good."""
    kept = [c for c in measured.columns if c not in ("measures", "score")]
    schema = T.StructType([*(measured.schema[c] for c in kept), T.StructField("score", T.DoubleType())])

    def run(batches):
        for batch in batches:
            values = batch.column(len(kept)).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(values))], names=[*kept, "score"])

    return measured.select(*kept, "measures").mapInArrow(run, schema)
