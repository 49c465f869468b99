"""Streaming lookup jobs over an incoming stream of CEP lookups.

The unified table is a static side input.  Each job checkpoints its progress
in the given folder and writes each micro-batch to a folder of its own, so a
stop and restart neither loses nor repeats output.  Lookups count once, by their
id, and however late they arrive: the state keeps ids instead of expiring them by a
watermark, in a store on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.lookup import lookup_ceps_batch, unified_cep_set, with_cep
from ..session import cut_lineage
from ..sources.staged import parquet_or_empty

LOOKUP_DDL = "lookup_id bigint, requested_at timestamp, received_at timestamp, channel string, cep_text string"
LOOKUP_RESULT_DDL = (
    "lookup_id bigint, requested_at timestamp, cep string, found boolean, logradouro string, "
    "complemento string, bairro string, municipio string, municipio_cod_ibge bigint, uf string, "
    "nome string"
)
WINDOW_DDL = "window_start timestamp, channel string, window_end timestamp, lookups bigint, found bigint"
MISSES_DDL = "cep string, lookups bigint, first_requested_at timestamp, last_requested_at timestamp"


#: Keeps the ids seen on executors' disks and saves only each batch's changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start_once_each(stream: DataFrame, sink: str, checkpoint: str, result) -> StreamingQuery:
    """Write ``result`` of each micro-batch's lookups that no earlier batch held, however late they are.

    The ids seen are keyed state of the stream, so a batch costs no more as the stream
    grows older.  Every batch has its own folder, overwritten on replay.
    """

    def handle(fresh: DataFrame, batch_id: int) -> None:
        result(fresh).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/rows/batch_id={batch_id}")

    for key, value in STATE_CONF.items():
        stream.sparkSession.conf.set(key, value)
    once = stream.dropDuplicates(["lookup_id"])
    return once.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()


def _written(spark: SparkSession, sink: str, ddl: str) -> DataFrame:
    return parquet_or_empty(spark, f"{sink.rstrip('/')}/rows", f"{ddl}, batch_id bigint").drop("batch_id")


def _known(unified: DataFrame) -> DataFrame:
    """The distinct CEPs of the unified table, derived once before a stream starts."""
    return cut_lineage(unified_cep_set(unified).withColumn("_hit", F.lit(1)))


def _with_hits(lookups: DataFrame, known: DataFrame) -> DataFrame:
    asked = with_cep(lookups).filter(F.col("cep").isNotNull() & (F.col("cep") != F.lit("")))
    return asked.join(known, "cep", "left")


def start_lookup_stream(
    stream: DataFrame, unified: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Enrich every incoming lookup row with its address (repeated deliveries kept).

    Each micro-batch is resolved with the batch operator (hot-key split join)
    and written to its own batch folder, overwritten on replay.
    """

    def enrich(batch: DataFrame, batch_id: int) -> None:
        out = lookup_ceps_batch(batch, unified)
        out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(enrich)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_lookup_stream(spark: SparkSession, sink: str) -> DataFrame:
    return parquet_or_empty(spark, sink, f"{LOOKUP_RESULT_DDL}, batch_id bigint").drop("batch_id")


def start_dedup_stream(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write each lookup once, whenever its repeated deliveries arrive."""
    return _start_once_each(stream, sink, checkpoint, lambda fresh: fresh)


def read_dedup_stream(spark: SparkSession, sink: str) -> DataFrame:
    return _written(spark, sink, LOOKUP_DDL)


def start_windowed_counts(
    stream: DataFrame, unified: DataFrame, sink: str, checkpoint: str, window: str = "1 hour"
) -> StreamingQuery:
    """Hourly lookups and hits per channel by request time; late rows count in their hour."""
    known = _known(unified)

    def counts(fresh: DataFrame) -> DataFrame:
        return (
            _with_hits(fresh, known)
            .groupBy(F.window("requested_at", window), "channel")
            .agg(F.count(F.lit(1)).alias("lookups"), F.count("_hit").alias("found"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "channel", "lookups", "found")
        )

    return _start_once_each(stream, sink, checkpoint, counts)


def read_windowed_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts of all batches, added up per window and channel."""
    written = _written(spark, sink, WINDOW_DDL).groupBy("window_start", "window_end", "channel")
    return written.agg(F.sum("lookups").alias("lookups"), F.sum("found").alias("found"))


def start_misses_stream(stream: DataFrame, unified: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Requested CEPs missing from the unified table, kept current as lookups arrive."""
    known = _known(unified)

    def misses(fresh: DataFrame) -> DataFrame:
        return (
            _with_hits(fresh, known)
            .filter(F.col("_hit").isNull())
            .groupBy("cep")
            .agg(
                F.count(F.lit(1)).alias("lookups"),
                F.min("requested_at").alias("first_requested_at"),
                F.max("requested_at").alias("last_requested_at"),
            )
        )

    return _start_once_each(stream, sink, checkpoint, misses)


def read_misses(spark: SparkSession, sink: str) -> DataFrame:
    return _written(spark, sink, MISSES_DDL).groupBy("cep").agg(
        F.sum("lookups").alias("lookups"),
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"),
    )
