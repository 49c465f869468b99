"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced to
one row per digest (combined on the map side, so a text with millions of copies is
a few rows), and a sort-merge anti-join finds the digests the index lacks; only
those are appended.  The index side of that join is neither shuffled nor sorted.

Two texts are equal when they are identical after every run of space and
0x09-0x0D is replaced by one space.  NULL counts as the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postal_spark.llm.scale import ROW, number_rows, spread_join, stage

BUCKETS = 64


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalized text in UTF-8, as lower-case hex."""
    return F.sha2(normalized(text), 256)


class DigestIndex:
    """The digests seen so far, each with the id of the document that stands for it.

    ``path`` is a folder that all executors reach; ``name`` is the table name under
    which this session sees it.  An existing folder is opened, a new one is created.
    ``buckets`` must be the same every time a folder is opened.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` (text_sha256 string, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Append the new texts of ``docs``; return one decision per row of ``docs``.

        Columns: the id, ``keep_id`` (the document that stays), ``group_size`` (equal
        texts in this batch), ``kept`` and ``text_sha256``.  A text already in the
        index keeps its document there; else the smallest id stays, NULL ids last, and
        of rows that repeat an id the first one.  Adding a batch again, as after a
        failed run, gives the same decisions and appends nothing.
        """
        rows = docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("text_sha256"))
        return self._decide(number_rows(rows, "digests")).select(
            F.col("_id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
        )

    def keep_new(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The rows of ``docs`` whose text stays, with all their columns."""
        numbered = number_rows(docs, "documents")
        rows = numbered.select(
            F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("text_sha256"), ROW
        )
        dropped = self._decide(stage(rows, "digests")).filter(~F.col("kept")).select(ROW)
        return numbered.join(dropped, ROW, "left_anti").select(*docs.columns)

    def _decide(self, rows: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), ROW)).alias("first")
        groups = stage(rows.groupBy("text_sha256").agg(first, F.count("*").alias("group_size")), "text-groups")
        known = self.spark.table(self.name)
        fresh = groups.join(known.hint("merge"), "text_sha256", "left_anti")
        fresh.select("text_sha256", F.col("first.id").alias("keep_id")).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        owners = groups.join(self.spark.table(self.name).hint("merge"), "text_sha256")
        decided = spread_join(rows, stage(owners, "text-owners"), "text_sha256", "group_size", F.col(ROW))
        own = (F.col(ROW) == F.col(f"first.{ROW}")) & F.col("keep_id").eqNullSafe(F.col("_id"))
        return decided.withColumn("kept", own)
