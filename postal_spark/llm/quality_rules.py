"""Quality rules: fixed rules on words and lines, then a log-likelihood ratio against a trusted corpus.

The ratio compares two multinomials over hashed byte n-grams: one counted over the
trusted documents, one over the whole raw corpus.  A document's score is the mean
log ratio of its n-grams, so long and short texts are on one scale, and a document
stays when its score reaches a fixed threshold.  Both models count every document;
each task adds up its own buckets first, so what is shuffled and collected depends
on the number of buckets and not on the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat

NGRAM = 4
BUCKETS = 1 << 16
#: Mean log ratio (natural logarithm) that a document must reach.
THRESHOLD = -0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_KIND = T.StructType([*(T.StructField(m, T.LongType()) for m in MEASURES), T.StructField("score", T.DoubleType())])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _within_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return flat.mix(hashes + rows.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five measures of every row, in the order of MEASURES."""
    white = flat.WHITE[data]
    starts, ends, first = flat.spans(~white, offsets)

    keys, at = flat.windows(flat.hash_spans(data, starts, ends), first, 3)
    at = at[_repeated(_within_row(keys, flat.row_of(first)[at]))]
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[at + k] = True

    line_starts, line_ends, first_line = flat.spans(data != ord("\n"), offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    rows = flat.row_of(first_line)[has_word]
    lines = _within_row(flat.hash_spans(data, line_starts[has_word], line_ends[has_word]), rows)
    _, earliest = np.unique(lines, return_index=True)
    n_rows = len(offsets) - 1
    duplicates = np.bincount(rows, minlength=n_rows) - np.bincount(rows[earliest], minlength=n_rows)

    return [
        np.diff(first),
        flat.row_sums(~white & (data & 0xC0 != 0x80), offsets),
        flat.row_sums(_SYMBOLS[data], offsets),
        duplicates,
        flat.row_sums(repeated, first),
    ]


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte (the last ones of the array have none)."""
    n = max(0, len(data) - NGRAM + 1)
    code = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        code = (code << np.uint32(8)) | data[k : k + n]
    return (code * np.uint32(2654435769)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _inside(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which n-grams lie within one row."""
    inside = np.ones(n, bool)
    for k in range(1, NGRAM):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return inside


def count_ngrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Occurrences of each n-gram bucket over all of ``docs``."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for part in flat.slices(batches, "text"):
            data, offsets = flat.text_bytes(part.column(0))
            codes = _buckets(data)
            total += np.bincount(codes[_inside(offsets, len(codes))], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # BUCKETS rows at most
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def log_ratio(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of trusted over raw probability per bucket, one added to each count; 0 without trusted text."""
    if not trusted.sum():
        return np.zeros(len(raw))
    return np.log((trusted + 1) / (trusted + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def fit(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The log ratio table: documents whose id is in ``trusted_ids`` (one column) against all documents."""
    wanted = trusted_ids.toDF("_trusted").hint("shuffle_hash")
    trusted = docs.select(id_col, text_col).join(wanted, F.col(id_col) == F.col("_trusted"), "left_semi")
    return log_ratio(count_ngrams(trusted, text_col), count_ngrams(docs, text_col))


def judge(
    docs: DataFrame, ratio: np.ndarray, text_col: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add struct ``quality``: the measures, ``score``, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail the fixed rules.  ``keep`` names the
    columns to pass on.
    """
    table = np.asarray(ratio, np.float64)

    def compute(column: pa.Array) -> pa.Array:
        data, offsets = flat.text_bytes(column)
        codes = _buckets(data)
        inside = np.zeros(len(data), bool)
        inside[: len(codes)] = _inside(offsets, len(codes))
        total = np.zeros(len(data) + 1)
        np.cumsum(np.where(inside, np.pad(table[codes], (0, len(data) - len(codes))), 0.0), out=total[1:])
        score = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(1, flat.row_sums(inside, offsets))
        values = [pa.array(v.astype(np.int64)) for v in measure(data, offsets)]
        return pa.StructArray.from_arrays([*values, pa.array(score)], names=_KIND.names)

    measured = flat.with_text_column(docs, text_col, "_measured_", _KIND, compute, keep)
    m = F.col("_measured_")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    quality = F.struct(
        *(m[c].alias(c) for c in _KIND.names),
        failed.alias("base_failed"),
        (~failed & (m["score"] >= threshold)).alias("kept"),
    )
    return measured.withColumn("quality", quality).drop("_measured_")
