import os

import numpy as np
import pytest
import tokenizers

from postal_spark.llm import packing

SCHEMA = "doc_id bigint, text string, piece string"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


TEXTS = [None, "", " ", "Hello  world\n\n\n  it's  ", "a   b  \n\tc\r\n d", "naïve 日本語 😀 x́ 1234567 $$--", "we'll they've I'D 's",
         "\x1c\x1f\x85 a", " " * 30_000 + "x", "z" * 20_000, "word and more " * 3000, "!?" * 9000, "<|endoftext|> tail",
         "a  <|endoftext|><|endoftext|>\n\n b <|endoftext|", "<|endoftext|>"]


def test_pieces_hold_the_ids_of_the_reference_library(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(2)
    rows = packing.token_pieces(docs, tokenizer, ["doc_id"], length=100).collect()
    library = tokenizers.Tokenizer.from_str(tokenizer)
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in mine]).tolist() == want, text
        assert [r["piece"] for r in mine] == list(range(len(mine)))
        assert [r["start"] for r in mine] == np.cumsum([0, *(r["length"] for r in mine)])[:-1].tolist()
        assert all(r["length"] == 100 for r in mine[1:]) and 0 < mine[0]["length"] <= 100
        assert all(4 * r["length"] == len(r["ids"]) for r in mine)


def test_white_space_of_any_length(spark, tokenizer):
    texts = [" " * 2_000_000 + "word", "a" + "\n" * 2_000_000 + "b" + " \u3000" * 1_000_000 + "\x1c", "c" + "\n" * 2_000_001,
             "\n" * 2_000_000 + "<|endoftext|>" + "\n" * 2_000_000 + "d"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = packing.token_pieces(docs, tokenizer, ["doc_id"]).orderBy("doc_id", "piece").collect()
    library = tokenizers.Tokenizer.from_str(tokenizer)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r["ids"] for r in rows if r["doc_id"] == i), "<u4")
        assert np.array_equal(ids, [*library.encode(text, add_special_tokens=False).ids, 0])


def test_sequences_are_whole_and_few(spark):
    rng = np.random.default_rng(2)
    lengths = [int(x) for x in np.concatenate([rng.integers(1, 2049, 1500), np.full(300, 2048), rng.integers(1, 100, 1200), np.full(50, 1100)])]
    items = spark.createDataFrame([(i, x, "old") for i, x in enumerate(lengths)], "doc_id bigint, length int, offset string")
    for group_items in (10_000, 40):
        got = packing.pack(items, group_items=group_items).collect()
        assert sorted((r["doc_id"], r["length"]) for r in got) == list(enumerate(lengths))
        sequences = {}
        for r in got:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        for parts in sequences.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= 2048
        assert len(sequences) <= 1.03 * -(-sum(lengths) // 2048) + (25 if group_items == 40 else 1)


def test_items_that_cannot_share_and_empty_tables(spark):
    items = spark.createDataFrame([(1500,)] * 30, "length int")
    assert packing.pack(items, group_items=4).select("sequence_id").distinct().count() == 30
    assert packing.pack(spark.createDataFrame([], "length int")).collect() == []
