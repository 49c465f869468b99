"""CEPs located in ranges, against comparing every CEP with every range."""

import random

from postal_spark.operators.ranges import locate_ceps


def test_matches_comparing_all_pairs(spark):
    rng = random.Random(3)
    ranges = [("whole", 1, "00000000", "99999999"), ("one", 2, "12345678", "12345678"), (None, 3, "12000000", "12999999")]
    ranges += [("bad", 4, "1234567", "99999999"), ("bad", 5, None, "99999999"), ("bad", 6, "00000000", "9999999x")]
    ranges += [("backwards", 7, "50000000", "40000000"), ("one", 2, "12345678", "12345678"), ("end", None, "99999990", "99999999")]
    for i in range(200):
        a = rng.randrange(10**8)
        b = min(10**8 - 1, a + rng.choice([0, 9, 10, 99, 1234, 10**5, 10**7]) + rng.randrange(20))
        ranges.append((f"r{i}", 100 + i, f"{a:08}", f"{b:08}"))
    edges = {c for r in ranges[9:60] for c in r[2:]} | {"00000000", "99999999", "12345678", "12345679"}
    ceps = sorted(edges | {f"{rng.randrange(10**8):08}" for _ in range(200)})
    got = locate_ceps(
        spark.createDataFrame([(c, 1) for c in ceps], "cep string, lookups bigint"),
        spark.createDataFrame(ranges, "name string, number bigint, first string, last string"),
        "first",
        "last",
    ).collect()
    valid = [r for r in ranges if r[0] != "bad"]
    assert len(got) == len(ceps)
    for row in got:
        held = [r for r in valid if r[2] <= row["cep"] <= r[3]]
        assert row["name"] == sorted({r[0] for r in held if r[0] is not None})
        assert row["number"] == sorted({r[1] for r in held if r[1] is not None})


def test_no_ranges_give_empty_lists(spark):
    ceps = spark.createDataFrame([("01000000", 2)], "cep string, lookups bigint")
    ranges = spark.createDataFrame([], "name string, first string, last string")
    assert [tuple(r) for r in locate_ceps(ceps, ranges, "first", "last").collect()] == [("01000000", 2, [])]
