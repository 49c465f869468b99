"""Token sequences of fixed length, filled by hierarchical best-fit packing.

Documents are encoded and cut into pieces that fit a sequence.  Groups of pieces are
packed on their own, longest piece first, each into the fullest sequence that still
has room.  Nearly full sequences are final.  The emptiest ones of each group go on as
items of a next round, where neighbouring groups are packed together, and so on up a
tree until one group is left.  A group passes on a fixed number of sequences at most:
best fit leaves a single one that is under half full, so more could not be merged.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postal_spark.llm import flat
from postal_spark.llm.scale import ROW, number_rows, stage

LENGTH = 2048
END_ID = 0
#: Pieces packed together in the first round, and groups joined in each later round.
GROUP_ITEMS = 100_000
FAN = 16
#: A sequence with less free room is final at once.
SLACK = 16

# The split of byte-level BPE with 50,257 ids, with possessive repeats so that long runs need no backtracking.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# That pattern still backtracks over white space before a word, and fails beyond a million characters of it.
_LONG_RUN = 100_000
_WHITE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoding(tokenizer: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary and added tokens of a byte-level BPE file whose ids are in merge order."""
    content = json.loads(tokenizer)
    added = {token["content"]: token["id"] for token in content.get("added_tokens") or []}
    model = {token: i for token, i in content["model"]["vocab"].items() if token not in added}
    to_byte = _byte_of_character()
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in model.items() if set(token) <= to_byte.keys()}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text with white space of any length; an added token in it gets its own id.

    The last white-space character before a word is split off anyway, so a text can be
    cut there: the run then ends its part, where it matches without backtracking.
    """
    cuts = [0]
    if len(text) > _LONG_RUN:
        added = tuple(encoding.special_tokens_set)
        runs = (m.span() for m in _WHITE_RUN.finditer(text))
        # Before an added token, as at the end of the text, white space stays whole.
        cuts += [b - 1 for a, b in runs if b - a > _LONG_RUN and b < len(text) and not text.startswith(added, b)]
    parts = [encoding.encode_to_numpy(text[a:b], allowed_special="all", disallowed_special=()) for a, b in zip(cuts, [*cuts[1:], None])]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def token_pieces(
    docs: DataFrame, tokenizer: str, keep: list[str], text_col: str = "text", length: int = LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Encode whole texts and cut those that are too long: one row per piece.

    ``tokenizer`` is the content of a byte-level BPE file (JSON).  ``end_id`` follows
    every document; a NULL or empty text is that id alone.  Of a longer document all
    pieces but the first have ``length`` tokens.  Columns: ``keep``, ``piece``,
    ``start`` and ``length`` in tokens, and ``ids`` as little-endian 32-bit integers.
    """
    keep = [c for c in keep if c not in ("piece", "start", "length", "ids")]
    source = docs.select(*keep, F.col(text_col).alias("_text_"))
    names = [*keep, "piece", "start", "length", "ids"]
    schema = docs.select(*keep, *(F.lit(0).alias(c) for c in names[len(keep) : -1]), F.lit(b"").alias("ids")).schema

    def run(batches):
        encoding = _encoding(tokenizer)
        for part in flat.slices(batches, "_text_"):
            end = np.array([end_id], "<u4")
            texts = [_encode(encoding, t) if t else end[:0] for t in part.columns[-1].to_pylist()]
            sizes = np.array([len(t) + 1 for t in texts])
            pieces = -(-sizes // length)
            row = np.repeat(np.arange(len(texts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # Pieces are aligned to the document's end, so only the first can be short.
            ends = sizes[row] - (pieces[row] - 1 - number) * length
            starts = np.where(number == 0, 0, ends - length)
            ids = np.concatenate([x for t in texts for x in (t, end)]).astype("<u4")
            cuts = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32) * 4
            binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])
            numbers = [pa.array(x.astype(np.int32)) for x in (number, starts, ends - starts)]
            kept = [c.take(pa.array(row)) for c in part.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, *numbers, binary], names=names)

    return source.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in the bin of each item, longest items first, each in the fullest bin with room."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms, count = 0, 0  # bit r of rooms: a bin with free room r exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + size
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        bins[i], places[i] = number, capacity - room
        open_bins[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins, places


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """One round: items (group, item, length) get the first item of their bin as its name, and a place in it."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        item, lengths = table["item"].to_numpy(), table["length"].to_numpy()
        bins, places = best_fit(lengths, capacity)
        names = np.zeros(bins.max() + 1, np.int64)
        names[bins[places == 0]] = item[places == 0]
        filled = np.bincount(bins, lengths).astype(np.int64)
        passed = np.argsort(filled, kind="stable")[: FAN + 1]
        is_open = np.zeros(len(filled), bool)
        is_open[passed] = filled[passed] <= capacity - SLACK
        values = {"group": table["group"], "item": item, "bin": names[bins], "place": places, "filled": filled[bins], "open": is_open[bins]}
        return pa.table(values)

    schema = "group bigint, item bigint, bin bigint, place bigint, filled bigint, open boolean"
    return items.groupBy("group").applyInArrow(pack, schema)


def pack(pieces: DataFrame, capacity: int = LENGTH, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Add ``sequence_id`` (any unique number) and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without a gap.  Existing columns of
    these names are replaced.
    """
    numbered = number_rows(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-numbered.count() // group_items))
    items = numbered.select(
        F.pmod(F.xxhash64(ROW), F.lit(groups)).alias("group"), F.col(ROW).alias("item"), F.col("length").cast("bigint").alias("length")
    )
    packed = stage(_pack_groups(items, capacity), "packed")
    # Where each sequence that was passed on ends up: its name, the sequence it is part of, and its place there.
    moved = None
    level = packed
    while groups > 1:
        groups = -(-groups // FAN)
        waiting = level.filter("open").select(
            F.floor(F.col("group") / FAN).cast("bigint").alias("group"), F.col("bin").alias("item"), F.col("filled").alias("length")
        )
        level = stage(_pack_groups(waiting.distinct(), capacity), "packed")
        step = level.select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("place").alias("shift"))
        if moved is not None:
            later = step.select(F.col("bin").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
            step = moved.join(later, "into", "left").select(
                "bin", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
        moved = stage(step, "moved")
    placed = packed.select(F.col("item").alias(ROW), "bin", "place")
    if moved is None:
        placed = placed.select(ROW, F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
    else:
        placed = placed.join(moved, "bin", "left").select(
            ROW,
            F.coalesce("into", "bin").alias("sequence_id"),
            (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return numbered.join(placed, ROW).drop(ROW)
