import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from postal_spark.llm import simhash


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values):
    """Smallest position reachable over pairs within three bits, from all pairs."""
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(values))]


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeéB", k=rng.randint(1, 9)))
    texts = [None, "", " \t\n", "One", "one  TWO", "one two three", "ONE\x0btwo\x1fthree four", "é" * 40 + " b c", "x " * 40_000]
    for size in (4, 40, 700):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            texts.append("  ".join(copy))
    return texts


def test_fingerprints_are_majorities_of_shingle_hashes():
    texts = _texts()
    got = simhash.fingerprints_of(pa.array(texts, pa.string())).to_numpy().view(np.uint64)
    assert got.tolist() == [_print(t) for t in texts]
    assert len(simhash.fingerprints_of(pa.array([], pa.string()))) == 0


def test_classes_match_all_pairs(spark):
    texts = _texts()
    rows = [(i * 7 + 1, t, "a") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.classes(spark.createDataFrame(rows, "doc_id int, text string, print string")).collect()}
    prints = [_print(t) for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i, *_ in rows] == prints
    assert [got[i]["component_id"] for i, *_ in rows] == [rows[r][0] for r in _roots(prints)]


def test_repeated_rows_and_missing_ids_keep_their_rows(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "A b c"), (None, "quite another text")]
    got = simhash.classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.classes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_crowded_posting_lists_are_split_without_losing_links(spark):
    rng = random.Random(9)
    values = set()
    for _ in range(3):
        base = rng.getrandbits(64)
        for _ in range(150):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    values = sorted(values)
    prints = spark.createDataFrame([(simhash._signed(v),) for v in values], "print bigint")
    for listed in (4, simhash.LISTED):
        found = simhash.links(prints, listed).collect()
        assert len(found) < 14 * 21 * len(values)
        root = {simhash._signed(v): i for i, v in enumerate(values)}
        label = list(range(len(values)))
        changed = True
        while changed:
            changed = False
            for a, b in found:
                assert bin((a ^ b) % (1 << 64)).count("1") <= 3
                low = min(label[root[a]], label[root[b]])
                for x in (a, b):
                    if label[root[x]] != low:
                        label[root[x]], changed = low, True
        assert label == _roots(values)
