"""Locality tree operators against a brute-force walk of the parent pointers."""

from pyspark.sql import functions as F

from postal_spark.operators import hierarchy


def _loc(spark, pairs):
    rows = [(k, "SP", f"L{k}", None, "0", "M", p, None, 1000 + k) for k, p in pairs]
    ddl = (
        "loc_nu bigint, ufe_sg string, loc_no string, cep string, loc_in_sit string, "
        "loc_in_tipo_loc string, loc_nu_sub bigint, loc_no_abrev string, mun_nu bigint"
    )
    return spark.createDataFrame(rows, ddl)


def brute(pairs):
    parent = dict(pairs)
    order, reasons = {}, {}
    for k in parent:
        seen, cur = [k], k
        while True:
            p = parent[cur]
            if p is None:
                order[k] = (len(seen) - 1, cur)
                break
            if p not in parent:
                reasons[k] = "missing_parent"
                break
            if p == k:
                reasons[k] = "cycle"
                break
            if p in seen:
                reasons[k] = "under_cycle"
                break
            seen.append(p)
            cur = p
    return order, reasons


CHAIN = [(1000 + k, 1001 + k) for k in range(999)] + [(1999, None)] + [(3000 + k, 3001 + k) for k in range(40)] + [(3040, 3033)]

PAIRS = [
    *CHAIN,
    (3, 0), (0, 1), (1, 2), (2, None),  # chain listed children first
    (10, None), (11, 10), (12, 11), (13, 12), (14, 13), (15, 14),
    (20, 20),  # self-parent
    (21, 22), (22, 21), (23, 21), (24, 23),  # two-cycle with rows below it
    (30, 999), (31, 30),  # missing parent
]


def test_hierarchy_order_depth_and_root(spark):
    got = {r["loc_nu"]: (r["depth"], r["root_loc_nu"]) for r in hierarchy.hierarchy_order(_loc(spark, PAIRS)).collect()}
    want, _ = brute(PAIRS)
    assert got == want


def test_locality_cycles_reasons(spark):
    got = {r["loc_nu"]: r["reason"] for r in hierarchy.locality_cycles(_loc(spark, PAIRS)).collect()}
    _, want = brute(PAIRS)
    assert got == want


def test_effective_municipality_one_hop(spark):
    base = _loc(spark, [(1, None), (2, 1), (3, 2)])
    df = base.withColumn("mun_nu", F.when(F.col("loc_nu") == 1, None).otherwise(F.col("mun_nu")))
    got = {r[0]: (r[1], r[2]) for r in hierarchy.effective_municipality(df).collect()}
    assert got == {1: ("L1", None), 2: ("L1", 1002), 3: ("L2", 1002)}
