"""Helpers to compare a DataFrame with rows from a reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_rows, duck_rows_, limit=5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows_)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only={only_a} reference-only={only_b} sizes={sum(a.values())}/{sum(b.values())}"
