"""The per-task heavy-hitter summary keeps its error bound over many batches."""

import random
from collections import Counter

import pandas as pd

from postal_spark.operators.approx import misra_gries


def test_undercount_is_bounded():
    rng = random.Random(3)
    # Made-up skewed stream: one value takes a third, a few take 2-5%, the rest is a long tail.
    items = ["hot"] * 30000 + [f"warm{i}" for i in range(5) for _ in range(3000)]
    items += [f"tail{rng.randrange(40000)}" for _ in range(55000)]
    rng.shuffle(items)
    capacity = 50
    batches = [pd.DataFrame({"cep": items[i : i + 997]}) for i in range(0, len(items), 997)]
    out = next(misra_gries(capacity)(iter(batches)))
    seen = int(out.loc[out["cep"].isna(), "n"].iloc[0])
    est = dict(zip(out.loc[out["cep"].notna(), "cep"], out.loc[out["cep"].notna(), "n"]))
    exact = Counter(items)
    assert seen == len(items)
    assert len(est) <= capacity
    bound = len(items) / (capacity + 1)
    for value, n in exact.items():
        e = est.get(value, 0)
        assert e <= n and n - e <= bound
    assert "hot" in est and all(f"warm{i}" in est for i in range(5))
