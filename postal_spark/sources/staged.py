"""A release staged as Parquet: eight typed tables plus the raw text lines of
the other eight files in one ``release_lines`` table.

Layout under one folder: ``<table>.parquet`` for the typed tables and
``release_lines.parquet`` with (file_name, line_pos, line bytes).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..release import Release, SourceTable
from ..schema import LINE_TABLES, SOURCE_TABLES, TYPED_TABLES, file_name_of
from .lines import read_line_table
from .tables import read_table
from .text import MissingReleaseFile


def read_staged_release(spark: SparkSession, root: str, names=None) -> Release:
    """All sixteen source tables (or the named ones) of a staged release, lazily."""
    wanted = list(names) if names is not None else list(TYPED_TABLES) + list(LINE_TABLES)
    tables = {}
    for name in wanted:
        if name in TYPED_TABLES:
            tables[name] = SourceTable(name, read_table(spark, root, name))
        elif name in LINE_TABLES:
            typed, staged = read_line_table(spark, root, name)
            tables[name] = SourceTable(name, typed, staged)
        else:
            raise KeyError(f"not a source table: {name}")
    return Release(tables)


def check_staged_presence(spark: SparkSession, root: str) -> None:
    """Fail, naming the first missing file, unless all sixteen tables are present."""

    base = root.rstrip("/")
    try:
        present = {
            r[0]
            for r in spark.read.parquet(f"{base}/release_lines.parquet")
            .select("file_name")
            .distinct()
            .collect()
        }
    except AnalysisException:
        present = set()
    for spec in SOURCE_TABLES:
        if spec.name in TYPED_TABLES:
            try:
                spark.read.parquet(f"{base}/{spec.name}.parquet")
            except AnalysisException as exc:
                raise MissingReleaseFile(f"release table not found: {base}/{spec.name}.parquet") from exc
        elif file_name_of(spec.name) not in present:
            raise MissingReleaseFile(f"release file not found: {file_name_of(spec.name)}")


def parquet_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A Parquet folder that may not have been written yet; any other failure is raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)
