"""SentencePiece encoding and decoding with vectorised merge rounds.

A slice of texts is split into words, and each distinct word is encoded once.  All
their characters lie in one flat array of symbols.  In every round each word finds
its best pair of neighbours (smallest rank, leftmost of equals) and merges it, all
words at once; then the array is compacted, and words without a pair are done.

This gives exactly what the library gives for byte-pair models whose pieces have the
word mark only in front, since no merge then crosses a word's start.  Other models
are refused.  One very long word would need as many rounds as it has merges, so those
words use a heap of pairs instead, with the same result.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postal_spark.llm import flat

MARK = "▁"  # stands for a space
LONG_WORD = 400
_NONE = np.int64(1 << 40)

_KIND = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])


class PieceModel:
    """The vocabulary of a byte-pair model: pair ranks, ids of characters and bytes, and the text of each piece."""

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = p.get_piece_size()
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) for i in range(n)]
        pieces = {p.id_to_piece(i): i for i in range(n) if not special[i]}
        if any(MARK in piece.lstrip(MARK) for piece in pieces) or any(p.is_unused(i) for i in range(n)):
            raise ValueError("the model has pieces that reach over a word's start, or unused pieces")
        if p.encode_as_pieces("a  b ") != p.encode_as_pieces("a  b ", add_bos=False) or p.normalize("a  b ") != f"{MARK}a{MARK}{MARK}b{MARK}":
            raise ValueError("the model changes texts before it encodes them")
        self.begin, self.end = p.bos_id(), p.eos_id()
        self.bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        # Characters that only occur inside longer pieces get numbers after the vocabulary.
        inner = sorted({c for piece in pieces for c in piece} - pieces.keys())
        symbols = pieces | {c: n + i for i, c in enumerate(inner)}
        self.size = n
        self.character = {ord(c): i for c, i in symbols.items() if len(c) == 1}
        order = sorted(pieces, key=lambda piece: (-p.get_score(pieces[piece]), pieces[piece]))
        rank = {piece: r for r, piece in enumerate(order)}
        pairs = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                if piece[:k] in symbols and piece[k:] in symbols:
                    pairs[symbols[piece[:k]] << 20 | symbols[piece[k:]]] = (rank[piece], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k][0] << 20 | pairs[k][1] for k in self.keys.tolist()], np.int64)
        texts = [b"" if p.is_control(i) else bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i)
                 else " ⁇ ".encode() if p.is_unknown(i) else p.id_to_piece(i).replace(MARK, " ").encode() for i in range(n)]
        self.texts = texts

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair in one number, ``_NONE``'s top value if it is no piece."""
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)


@lru_cache(maxsize=2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def merge_rounds(symbols: np.ndarray, word: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of words (numbered in order) until no pair is left; returns symbols and their words."""
    place = np.arange(len(symbols))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    pair = np.full(len(symbols), _NONE)
    pair[:-1] = np.where(word[1:] == word[:-1], model.pair(symbols[:-1], symbols[1:]), _NONE)
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(first, len(symbols)))
        best = np.minimum.reduceat(pair, first)
        going = np.repeat(best < _NONE, sizes)
        if not going.all():
            done.append((place[~going], symbols[~going], word[~going]))
            place, symbols, word, pair = place[going], symbols[going], word[going], pair[going]
            sizes, best = sizes[best < _NONE], best[best < _NONE]
            continue_first = np.cumsum(sizes) - sizes
        else:
            continue_first = first
        if not len(symbols):
            break
        hits = np.flatnonzero(pair == np.repeat(best, sizes))
        at = hits[np.searchsorted(hits, continue_first)]  # the leftmost one of each word
        symbols[at] = best & ((1 << 20) - 1)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        place, symbols, word, pair = place[stays], symbols[stays], word[stays], pair[stays]
        at -= np.arange(len(at))
        for left in (at, at[at > 0] - 1):  # pairs on both sides of the new symbol
            right = np.minimum(left + 1, len(symbols) - 1)
            together = (word[left] == word[right]) & (left < right)
            pair[left] = np.where(together, model.pair(symbols[left], symbols[right]), _NONE)
    if not done:
        return symbols, word
    place, symbols, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(place)
    return symbols[order], word[order]


def merge_long_word(symbols: list[int], model: PieceModel) -> list[int]:
    """The same merges for one word, with a heap of pairs and linked neighbours."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap: list[tuple[int, int, int, int, int]] = []

    def offer(i: int) -> None:
        j = after[i]
        if j < n and (found := model.pairs.get(symbols[i] << 20 | symbols[j])):
            heapq.heappush(heap, (found[0], i, symbols[i], symbols[j], found[1]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, left, right, merged = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        symbols[i], symbols[j] = merged, -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [s for s in symbols if s >= 0]


def _encode_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and where each word's ids start."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(w) for w in words])
    distinct, which = np.unique(points, return_inverse=True)
    # A character without a number of its own is kept as one past all numbers plus its code point.
    symbols = np.array([model.character.get(c, (1 << 19) + c % (1 << 19)) for c in distinct.tolist()], np.int64)[which]
    unknown = np.array([model.character.get(c, model.size) >= model.size for c in distinct.tolist()], bool)
    word = np.repeat(np.arange(len(words)), sizes)
    long = np.flatnonzero(sizes > LONG_WORD)
    in_long = np.isin(word, long) if len(long) else np.zeros(len(word), bool)
    ids, of = merge_rounds(symbols[~in_long], word[~in_long], model)
    if len(long):
        parts = [merge_long_word(symbols[word == w].tolist(), model) for w in long.tolist()]
        ids = np.concatenate([ids, *parts]).astype(np.int64)
        of = np.concatenate([of, np.repeat(long, [len(p) for p in parts])])
        order = np.argsort(of, kind="stable")
        ids, of = ids[order], of[order]
    if unknown.any():  # unknown characters become the bytes of their UTF-8 form
        missing = points[unknown[which]].tolist()
        spelled = [model.bytes[list(chr(c).encode())] for c in missing]
        lone = np.flatnonzero(ids >= model.size)
        repeats = np.ones(len(ids), np.int64)
        repeats[lone] = [len(s) for s in spelled]
        ids, of = np.repeat(ids, repeats), np.repeat(of, repeats)
        ids[ids >= model.size] = np.concatenate(spelled)
    return ids, np.searchsorted(of, np.arange(len(words) + 1))


def _encode(column: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text with begin and end ids, and where each text's ids start."""
    texts = [f"{MARK}{t.replace(' ', MARK)}" if t else "" for t in column.to_pylist()]
    data, offsets = flat.text_bytes(pa.array(texts, pa.string()))
    # A word starts at each mark that does not follow another one.
    n = len(data)
    mark = np.zeros(n + 3, bool)
    if n > 2:
        mark[: n - 2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    begins = mark[:n].copy()
    begins[3:] &= ~mark[: max(0, n - 3)]
    starts_row = np.zeros(n + 1, bool)
    starts_row[offsets] = True
    starts = np.flatnonzero(begins | starts_row[:n])
    ends = np.append(starts[1:], n)
    hashes = flat.hash_spans(data, starts, ends)
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    ids, first = np.zeros(0, np.int64), np.zeros(1, np.int64)
    if len(one):
        ids, first = _encode_words([raw[a:b].decode() for a, b in zip(starts[one].tolist(), ends[one].tolist())], model)
    sizes = np.diff(first)[which] if len(one) else np.zeros(0, np.int64)
    begin_of = np.repeat(first[which] - (np.cumsum(sizes) - sizes), sizes) if len(one) else sizes
    tokens = ids[begin_of + np.arange(len(begin_of))] if len(one) else ids
    word_cuts = np.searchsorted(starts, offsets)
    cuts = np.concatenate([[0], np.cumsum(sizes)])[word_cuts]
    rows = len(column)
    out = np.full(len(tokens) + 2 * rows, model.begin, "<u4")
    shift = np.arange(rows) * 2
    out[cuts[1:] + shift + 1] = model.end
    out[np.arange(len(tokens)) + np.repeat(shift + 1, np.diff(cuts))] = tokens
    return out, cuts + np.arange(rows + 1) * 2


def encode(docs: DataFrame, model: bytes, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add struct ``pieces``: ``ids`` as little-endian 32-bit integers with begin and end ids, and ``n_tokens``.

    ``model`` is the content of a model file.  NULL counts as the empty text, which is
    the begin and end ids alone.
    """

    def compute(column: pa.Array) -> pa.Array:
        ids, cuts = _encode(column, _model(model))
        binary = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids)])
        return pa.StructArray.from_arrays([binary, pa.array(np.diff(cuts))], names=_KIND.names)

    return flat.with_text_column(docs, text_col, "pieces", _KIND, compute, keep)


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of a binary column of ids; control ids have no text.

    The space that encoding puts before a text is taken off.  NULL gives an empty text.
    """

    def compute(column: pa.Array) -> pa.Array:
        texts = _model(model).texts
        out = []
        for ids in column.to_pylist():
            text = b"".join(map(texts.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
            out.append(text.removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return flat.with_text_column(encoded, ids_col, "decoded", T.StringType(), compute, keep)
