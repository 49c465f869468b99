import random
import re

import pyarrow as pa

from postal_spark.llm import near_dedup
from postal_spark.llm.components import components

SCHEMA = "doc_id bigint, text string, bands string, n string"


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def _expected(rows):
    """Smallest id reachable by comparing all pairs."""
    sets = [_set(t) for _, t, *_ in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= 75 * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    lowest = {}
    for i, row in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), row[0]), row[0])
    return {row[0]: (len(sets[i]), lowest[find(i)]) for i, row in enumerate(rows)}


def _corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for size in (30, 60, 200, 1000):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(100)]  # each text drops five words of the one before it
    texts += [" ".join(chain[k * 5 :] + [f"tail{j}" for j in range(k * 5)]) for k in range(12)]
    texts += ["", None, "  ", "one two", "One\nTWO", "one two three", "ÉTÉ one", "éTÉ one", "x " * 30_000, "x " * 5]
    rng.shuffle(texts)
    return [(i * 3 + 1, t, "a", None) for i, t in enumerate(texts)]


def test_classes_match_all_pairs(spark):
    rows = _corpus()
    got = near_dedup.classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _expected(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_one_document_of_a_class_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(7, text, "a", "b"), (3, text.upper(), "a", None), (3, text.upper(), "a", None), (None, text, "c", "d"), (None, None, "e", None)]
    kept = near_dedup.keep_one(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "bands", "n"]
    assert sorted(map(tuple, kept.collect()), key=str) == [rows[1], rows[4]]
    assert near_dedup.keep_one(spark.createDataFrame([], SCHEMA)).collect() == []


def test_estimate_is_close_to_the_true_similarity():
    base = [f"w{i}" for i in range(3000)]
    texts = [" ".join(base), " ".join(base[300:] + [f"v{i}" for i in range(300)])]
    words = near_dedup._words(near_dedup._signatures(pa.array(texts)).field("low_bits"))
    assert abs(near_dedup.estimated_similarity(words[0], words[1]) - 2696 / 3296) < 0.08


def test_pages_of_one_template_are_not_paired(spark, monkeypatch):
    """Pages that share 60% of their shingles fill common buckets, but their pairs do not leave the tasks."""
    write, counts = near_dedup.stage, []

    def counted(df, label):
        staged = write(df, label)
        if label in ("candidates", "links"):
            counts.append(staged.count())
        return staged

    monkeypatch.setattr(near_dedup, "stage", counted)
    frame = " ".join(f"t{i}" for i in range(304))
    pages = [(i, frame + "".join(f" p{i}x{k}" for k in range(100))) for i in range(400)]
    for n in (200, 400):
        counts.clear()
        got = near_dedup.classes(spark.createDataFrame(pages[:n], "doc_id int, text string"))
        assert got.filter("kept").count() == n
        assert sum(counts) <= n


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    rows = _corpus()
    got = near_dedup.classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _expected(rows)


def test_words_made_to_share_polynomial_hashes_differ():
    """Thue-Morse words of two letters are the known weak spot of hashes modulo a power of two."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    sets = near_dedup.shingle_sets(pa.array([one, one.translate(str.maketrans("ab", "ba"))]))
    assert sets[0].tolist() != sets[1].tolist()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 40)]
    links = spark.createDataFrame([*chain, *star, (500, 500), (300, 200)], "a bigint, b bigint")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 300: 200}
