import os
import random

import numpy as np
import pytest
import sentencepiece

from postal_spark.llm import pieces

SCHEMA = "doc_id bigint, text string, ids string"


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _texts():
    rng = random.Random(8)
    letters = "eeetttaoinshrdlu  \n\t.,éßñ日本語🙂▁́Ж0123"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(150)]
    texts += [None, "", " ", "   ", " lead", "trail ", "a  b   c", "<s> </s> <unk> <0x41>", "▁▁x", "🙂🙂🙂", "\x00a\x00", "\x85 "]
    texts += ["the" * 5000, "".join(rng.choices("abcdefgh", k=4000)), " " * 3000, "hello world " * 2000, "🙂" * 500 + "é"]
    return texts


def test_ids_and_texts_equal_the_library(spark, model):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(2)
    encoded = pieces.encode(docs, model).select("doc_id", "pieces.*")
    got = {r["doc_id"]: r for r in pieces.decode(encoded, model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want, text
        assert got[i]["n_tokens"] == len(want) and got[i]["decoded"] == library.decode(want), text
    assert pieces.encode(docs.limit(0), model).collect() == []


def test_rounds_and_heap_agree(model):
    m = pieces.PieceModel(model)
    rng = random.Random(1)
    for _ in range(200):
        word = [m.character[ord(c)] for c in rng.choices("abcdeinost", k=rng.randint(1, 60))]
        rounds, _ = pieces.merge_rounds(np.array(word), np.zeros(len(word), np.int64), m)
        assert rounds.tolist() == pieces.merge_long_word(word, m)
