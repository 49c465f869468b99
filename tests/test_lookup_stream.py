"""Streamed lookups count once, however late their repeats arrive and whenever the stream restarts."""

from datetime import datetime

from postal_spark.schema import SPECS
from postal_spark.streaming import lookups as streams


def _lookup(i, day, cep, hour=9):
    at = datetime(2024, 5, day, hour)
    return (i, at, at, "web", cep)


def test_repeats_in_later_batches_count_once(spark, tmp_path):
    incoming, sink, ckpt = (str(tmp_path / n) for n in ("incoming", "sink", "ckpt"))
    unified = spark.createDataFrame([("01000000", "R", None, None, "M", 1, "SP", None)], SPECS["cep_unificado"].struct)

    def deliver(*rows):
        spark.createDataFrame(rows, streams.LOOKUP_DDL).write.mode("append").parquet(incoming)

    def run():
        stream = spark.readStream.schema(streams.LOOKUP_DDL).parquet(incoming)
        query = streams.start_windowed_counts(stream, unified, sink, ckpt)
        query.processAllAvailable()
        query.stop()

    first, miss = _lookup(1, 1, "01000-000"), _lookup(2, 1, "99999999")
    deliver(first, first, miss)
    run()
    # After a restart: repeats of both, a lookup four days late, one without a code.
    deliver(_lookup(5, 5, "01000000"))
    run()
    deliver(first, miss, _lookup(3, 1, "01000000"), _lookup(4, 1, None))
    run()
    got = {(r.window_start.day, r.lookups, r.found) for r in streams.read_windowed_counts(spark, sink).collect()}
    assert got == {(1, 3, 2), (5, 1, 1)}
    assert sorted(p.name for p in (tmp_path / "sink").iterdir()) == ["rows"]
