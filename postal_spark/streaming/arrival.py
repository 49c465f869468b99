"""Loading releases as they land in a folder.

A release is complete when its folder holds the file ``COMPLETE``, which whoever
delivers it writes last; files alone cannot tell, since a table may come in any number
of shards.  The markers are watched as a stream.  They may be empty, and then give the
stream no rows, so each micro-batch lists the folders that have one, in order of arrival.
A folder that is not yet in the progress table is loaded and published (if it passes the
checks), then recorded.  The stream checkpoint plus the progress table make a restart
resume after the last handled release without loading any twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.load import load_release
from ..plans.publish import CatalogPublisher
from ..sources.staged import parquet_or_empty
from ..sources.text import scan_release

BINARY_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
MARKER = "COMPLETE"
PROGRESS_DDL = "folder string, release_id string, published boolean, handled_at timestamp"


def _handled(spark: SparkSession, progress: str) -> set[str]:
    return {r[0] for r in parquet_or_empty(spark, progress, PROGRESS_DDL).select("folder").collect()}


def complete_folders(spark: SparkSession, landing: str) -> list[str]:
    """Release folders that hold the marker, by the time it was written."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{landing}/*/{MARKER}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [folder for _, folder in sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found)]


def start_load_on_arrival(
    spark: SparkSession,
    landing: str,
    publisher: CatalogPublisher,
    checkpoint: str,
    progress: str,
    table_set: str = "unified-cep-only",
) -> StreamingQuery:
    base = landing.rstrip("/")
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_DDL)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", MARKER)
        .load(base)
        .select("path", "modificationTime")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = _handled(spark, progress)
        for folder in complete_folders(spark, base):
            if folder in done:
                continue
            result = load_release(spark, scan_release(spark, folder), publisher, table_set)
            spark.createDataFrame(
                [(folder, result.release_id, result.published)], "folder string, release_id string, published boolean"
            ).withColumn("handled_at", F.current_timestamp()).write.mode("append").parquet(progress)

    return files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
