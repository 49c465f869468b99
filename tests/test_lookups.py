"""Lookups against brute force on small made-up rows, estimates against exact counts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from postal_spark.jobs import lookups as jobs
from postal_spark.operators import approx, lookup

UNIFIED_DDL = (
    "cep string, logradouro string, complemento string, bairro string, municipio string, "
    "municipio_cod_ibge bigint, uf string, nome string"
)
LOOKUP_DDL = "lookup_id bigint, requested_at timestamp, received_at timestamp, channel string, cep_text string"


def test_batch_lookup_keeps_every_row_with_a_hot_key(spark):
    unified = spark.createDataFrame(
        [
            ("01000000", "Rua A", None, "B", "M", 1, "SP", None),
            ("01000000", "Rua A", None, "B", "M", 1, "SP", None),
            ("02000000", "Rua B", None, "B", "M", 2, "RJ", None),
            ("02000000", "Rua C", None, "B", "M", 2, "RJ", None),
        ],
        UNIFIED_DDL,
    )
    t = dt.datetime(2026, 3, 2, 12)
    texts = ["01000-000"] * 40 + [" 02000000 ", "1000000", None, "", "01.000-000"]
    rows = [(i, t, t, "web", x) for i, x in enumerate(texts)]
    got = lookup.lookup_ceps_batch(spark.createDataFrame(rows, LOOKUP_DDL), unified).collect()
    assert len(got) == 40 + 2 + 4
    per_id = Counter(r["lookup_id"] for r in got)
    assert per_id[40] == 2 and all(per_id[i] == 1 for i in range(40))
    assert [r["found"] for r in got if r["lookup_id"] == 42] == [False]
    assert {r["cep"] for r in got if r["lookup_id"] == 44} == {"01.000000"}


def test_lookup_cep_and_json(spark):
    unified = spark.createDataFrame([("01001000", "Praça", None, None, "São Paulo", 3550308, "SP", None)], UNIFIED_DDL)
    assert lookup.lookup_cep(unified, " 01001-000 ").count() == 1
    assert lookup.lookup_cep(unified, "1001000").count() == 0
    assert lookup.lookup_cep(unified, "01.001-000").count() == 0
    js = lookup.lookup_cep_json(unified, "01001000").first()[0]
    assert '"complemento":null' in js and '"municipio_cod_ibge":3550308' in js


def _exact_counts(spark, root):
    lk = spark.read.parquet(f"{root}/cep_lookups.parquet")
    return {r["cep"]: r["n"] for r in lookup.requested_ceps(lk).groupBy("cep").agg(F.count("*").alias("n")).collect()}


def test_heavy_hitters_bounds(spark, sf01):
    exact = _exact_counts(spark, sf01)
    total = sum(exact.values())
    est = {r["cep"]: r["lookups_est"] for r in jobs.approx_top_requested_ceps(spark, sf01).collect()}
    for cep, n in exact.items():
        if n >= 0.01 * total:
            assert cep in est
        if n < 0.005 * total:
            assert cep not in est
    for cep, e in est.items():
        assert abs(e - exact[cep]) <= 0.001 * total


def test_distinct_and_quantile_estimates(spark, sf01):
    lk = spark.read.parquet(f"{sf01}/cep_lookups.parquet")
    req = lookup.requested_ceps(lk).withColumn("day", F.to_date("requested_at"))
    exact = {(r[0], r[1]): r[2] for r in req.groupBy("day", "channel").agg(F.countDistinct("cep")).collect()}
    for r in approx.approx_distinct_requested_ceps(lk).collect():
        assert abs(r["distinct_ceps"] - exact[(r["day"], r["channel"])]) <= 0.05 * exact[(r["day"], r["channel"])]
    delays = (
        lk.dropDuplicates(["lookup_id"])
        .select("channel", ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1e6).alias("d"))
        .collect()
    )
    by = {}
    for c, d in delays:
        by.setdefault(c, []).append(d)
    for r in approx.approx_lookup_delay_quantiles(lk).collect():
        vals = sorted(by[r["channel"]])
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi
