import random
import re
from collections import Counter

from postal_spark.llm import language

SCHEMA = "doc_id bigint, text string, lang string, language string"
SYLLABLES = {"aa": ["tha", "ing", "ser", "on"], "bb": ["ção", "los", "que", "mi"], "cc": ["при", "вет", "на", "до"]}


def _grams(text):
    words = re.sub(r"[\W\d_]+", " ", f" {(text or '').lower()} ")
    return Counter(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1) if words[i : i + n] != " ")


def _code(gram):
    code = 0
    for c in gram:
        code = code << 21 | (1 if c == " " else ord(c))
    return code


def _docs(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        yield (i, " ".join(words).capitalize() + "; 12,5", lang, None)


def test_profiles_match_brute_force(spark):
    rows = [*_docs(40, 1), (900, None, "aa", None), (901, "!!", "bb", None), (902, "not used", None, None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, SCHEMA).repartition(3))
    for lang in SYLLABLES:
        total = Counter()
        for _, text, of, _ in rows:
            if of == lang:
                total += _grams(text)
        want = sorted((-n, _code(g)) for g, n in total.items())[:300]
        assert profiles[lang] == [c for _, c in want]
    assert sorted(profiles) == sorted(SYLLABLES)


def test_held_out_documents_get_their_language(spark):
    profiles = language.learn_profiles(spark.createDataFrame(list(_docs(60, 2)), SCHEMA))
    rows = [*_docs(80, 3), (500, None, None, None), (501, "12 %% \n", None, None), (502, "", None, None), (503, "tha\0ing", "aa", None)]
    got = language.identify(spark.createDataFrame(rows, SCHEMA), profiles).collect()
    for r in got:
        assert r["language"]["lang"] == (r["lang"] or "und") and 0 <= r["language"]["score"] <= 1
    assert len(got) == len(rows)


def test_no_profiles_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert language.learn_profiles(docs) == {}
    assert language.identify(docs, {}).first()["language"]["lang"] == "und"
    assert language.identify(docs.limit(0), {"aa": [97]}).collect() == []


def test_marks_without_letters_have_no_language(spark):
    rows = [*_docs(30, 2), (900, "\u2764\ufe0f 1\ufe0f\u20e3", None, None), (901, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language.identify(docs, language.learn_profiles(docs), keep=["doc_id"]).filter("doc_id >= 900").collect()
    assert [r["language"]["lang"] for r in found] == ["und", "und"]
