import random
from collections import Counter

import pytest

from postal_spark.llm import repeats

SCHEMA = "doc_id bigint, text string, repeats string"


def _expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + 200] for d in data for p in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for p in range(len(d) - 199):
            if seen[d[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        spans = sum(1 for i in range(len(d)) if gone[i] and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _texts():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé fghij", k=n))
    passage, line = text(900), text(230)
    texts = [text(300) + passage[:k] + text(250) for k in (150, 190, 195, 200, 205, 400, 900)]
    texts += [text(50) + line + text(60) + line[5:] + text(30) for _ in range(12)]
    texts += [passage, passage, text(199), text(200), "", None, "a" * 5000, "ab" * 90 + "c", "xyz " * 200, text(20_000)]
    base = text(3000)
    for k in range(6):  # near copies with a few characters changed
        at = rng.randrange(3000)
        texts.append(base[:at] + "#" + base[at + 1 :])
    return texts


@pytest.mark.parametrize("gathered", [repeats.GATHERED, 5])
def test_removed_bytes_match_brute_force(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 3000)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r["repeats"] for r in repeats.remove_repeats(docs).collect()}
    for i, want in enumerate(_expected(texts)):
        r = got[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["rest"])) == want, i


def test_repeated_rows_null_ids_and_whole_characters(spark):
    text = "é" * 40 + "".join(chr(200 + i % 300) for i in range(400))
    rows = [(1, text, "x"), (1, text, "x"), (None, "z" + text[50:], "x"), (2, "é" * 99, None), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = repeats.remove_repeats(docs, whole_characters=True, keep=["doc_id"]).collect()
    rest = sorted((bytes(r["repeats"]["rest"]).decode() for r in got), key=len)
    assert len(rest) == 5 and rest[:3] == ["", "", ""] and rest[3] == "z" and rest[4] == "é" * 99
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
