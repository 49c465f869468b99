"""Column functions against plain Python string rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postal_spark.functions import WHITESPACE, clean, normalize_cep, split_address, street_name

TEXT = st.text(alphabet=st.sampled_from(list("ab -,.0129ç\t\xa0\x85 " + WHITESPACE)), max_size=12)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_clean_matches_python_strip(spark, values):
    got = _eval(spark, values, clean)
    want = [v.strip() or None for v in values]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_normalize_cep_laws(spark, values):
    got = _eval(spark, values, normalize_cep)
    for v, g in zip(values, got):
        if v is None:
            assert g is None
            continue
        assert g == v.replace("-", "").strip()
        assert "-" not in g and g == g.strip()


def test_split_address_edges(spark):
    rows = ["A,", ",B", "A, B, C", "  Rua X  ", None, " Av. Y , loja 2 ", ","]
    df = spark.createDataFrame([(r,) for r in rows], "a string")
    head, tail = split_address(F.col("a"))
    got = [(r[0], r[1]) for r in df.select(head, tail).collect()]
    assert got == [
        ("A", ""),
        ("", "B"),
        ("A", "B, C"),
        ("Rua X", None),
        (None, None),
        ("Av. Y", "loja 2"),
        ("", ""),
    ]


def test_street_name_flag_rules(spark):
    rows = [
        ("Rua", "A", "S"),
        ("Rua", "B", "s"),
        ("Rua", "C", None),
        ("Rua", "D", ""),
        (None, "E", "S"),
        ("Rua", "F", "N"),
    ]
    df = spark.createDataFrame(rows, "t string, n string, f string")
    got = [r[0] for r in df.select(street_name(F.col("t"), F.col("n"), F.col("f"))).collect()]
    assert got == ["Rua A", "B", "C", "D", None, "F"]
