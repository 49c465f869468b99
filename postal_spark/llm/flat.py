"""Whole columns of text as flat numpy arrays.

A slice of rows becomes one byte array plus row offsets, so words, lines and
their hashes come from a handful of array passes instead of a Python loop per
row.  Slices hold about ``SLICE_BYTES`` of text each (one row at least), which
bounds a task's memory however many rows an Arrow batch has; a text longer
than that is a slice of its own and is always processed whole.

Words are maximal runs of bytes other than space and 0x09-0x0D.  Those bytes
never occur inside a multi-byte UTF-8 character, so byte positions are safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2_000_000

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_SEED = 42
# The five primes that define XXH64.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and its row offsets; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        group = (np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) - 1) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES * 5 // 4)
        for name, factor in (("_powers", _BASE), ("_inverses", _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table)
    return _powers, _inverses


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 with seed 42 of many short byte spans at once; spans of 32 bytes or more go one by one."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = ends - starts
    x = np.uint64(_SEED) + _P5 + size.astype(np.uint64)
    for k in range(3):
        on = np.flatnonzero(size >= 8 * k + 8)
        y = x[on] ^ _turn(words[starts[on] + 8 * k] * _P2, 31) * _P1
        x[on] = _turn(y, 27) * _P1 + _P4
    at = starts + (size & ~7)
    on = np.flatnonzero(size & 4)
    x[on] = _turn(x[on] ^ (words[at[on]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    at += size & 4
    for k in range(3):
        on = np.flatnonzero((size & 3) > k)
        x[on] = _turn(x[on] ^ padded[at[on] + k].astype(np.uint64) * _P5, 11) * _P1
    x = (x ^ (x >> np.uint64(33))) * _P2
    x = (x ^ (x >> np.uint64(29))) * _P3
    x ^= x >> np.uint64(32)
    for i in np.flatnonzero(size >= 32):
        x[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], _SEED)
    return x


class SpanHasher:
    """64-bit hashes of overlapping byte spans of one array, from prefix sums of a polynomial.

    For spans under 1,000 bytes: longer ones exist that differ but have equal hashes.
    """

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        span = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix(span + (ends - starts).astype(np.uint64))

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` bytes; empty if there are fewer."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverses[:n] + np.uint64(width))


def spans(keep: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that do not cross rows: starts, ends, and each row's first run."""
    n = len(keep)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    edge = np.ones(n + 1, bool)  # a run ends before i, or starts at i
    edge[1:n] = ~keep[: n - 1]
    starts = np.flatnonzero(keep & (edge[:n] | first[:n]))
    after = np.ones(n, bool)
    after[: n - 1] = ~keep[1:]
    ends = np.flatnonzero(keep & (after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def row_of(first: np.ndarray) -> np.ndarray:
    """Row number of every element, from each row's first element."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values per row; empty rows give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring elements within a row, and where each window starts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k : k + n]
    row = row_of(first)
    at = np.flatnonzero(row[:n] == row[width - 1 :])
    return mix(total[at]), at


def with_text_column(df, text_col: str, name: str, kind, compute, keep: list[str] | None = None, uses: tuple[str, ...] = ()):
    """Add column ``name`` of Spark type ``kind``, computed by ``compute`` from slices of whole texts.

    ``compute`` takes an Arrow string array, and one array for each column in ``uses``,
    and returns an Arrow array of that type.
    ``keep`` names the columns to pass on (all by default); a column called ``name``
    is replaced.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    kept = [c for c in (df.columns if keep is None else keep) if c != name]
    used = [F.col(c).alias(f"_used_{i}_") for i, c in enumerate(uses)]
    source = df.select(*kept, F.col(text_col).alias("_text_"), *used)
    n = len(kept)
    schema = T.StructType([*(source.schema[c] for c in kept), T.StructField(name, kind)])

    def run(batches):
        for part in slices(batches, "_text_"):
            yield pa.RecordBatch.from_arrays([*part.columns[:n], compute(*part.columns[n:])], names=[*kept, name])

    return source.mapInArrow(run, schema)
