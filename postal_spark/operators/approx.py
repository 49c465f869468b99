"""Bounded-memory estimates over the lookup log.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna summaries (``percentile_approx``); both are
partial aggregates merged across tasks.  Heavy hitters use mergeable
Misra-Gries summaries: each task keeps at most ``capacity`` counters over
its stream of rows, and the per-task summaries are summed, which keeps every
estimate within N/(capacity+1) of the true count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .lookup import requested_ceps


def approx_distinct_requested_ceps(lookups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct CEPs per UTC day and channel."""
    return (
        requested_ceps(lookups)
        .withColumn("day", F.to_date("requested_at"))
        .groupBy("day", "channel")
        .agg(F.approx_count_distinct("cep", rsd).cast("double").alias("distinct_ceps"))
    )


def approx_lookup_delay_quantiles(lookups: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of receipt delay in seconds per channel, one value per lookup."""
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    q = lookups.dropDuplicates(["lookup_id"]).select("channel", delay.alias("delay"))
    pct = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return q.groupBy("channel").agg(pct.alias("_p")).select(
        "channel",
        F.col("_p")[0].cast("double").alias("p50"),
        F.col("_p")[1].cast("double").alias("p90"),
        F.col("_p")[2].cast("double").alias("p99"),
    )


_SUMMARY = T.StructType(
    [T.StructField("cep", T.StringType()), T.StructField("n", T.LongType())]
)


def misra_gries(capacity: int):
    """Per-task Misra-Gries summary over Arrow batches of a ``cep`` column.

    Emits at most ``capacity`` (cep, count) pairs plus one row with cep NULL
    carrying the number of rows seen.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            for cep, n in pdf["cep"].value_counts().items():
                counters[cep] = counters.get(cep, 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {c: n - cut for c, n in counters.items() if n > cut}
        rows = list(counters.items()) + [(None, seen)]
        yield pd.DataFrame(rows, columns=["cep", "n"])

    return summarize


def approx_top_requested_ceps(
    lookups: DataFrame,
    report_share: float = 0.0075,
    capacity: int = 2000,
) -> DataFrame:
    """CEPs requested by at least about ``report_share`` of lookups, with estimates.

    Each estimate undercounts by at most N/(capacity+1); with the defaults every
    CEP asked by 1% of lookups is reported and none asked by under 0.5%.
    """
    ceps = requested_ceps(lookups).select("cep")
    summaries = ceps.mapInPandas(misra_gries(capacity), _SUMMARY)
    merged = summaries.groupBy("cep").agg(F.sum("n").alias("n"))
    total = merged.filter(F.col("cep").isNull()).select(F.max("n")).scalar()
    return merged.filter(
        F.col("cep").isNotNull() & (F.col("n") >= total * F.lit(report_share))
    ).select("cep", F.col("n").cast("double").alias("lookups_est"))
