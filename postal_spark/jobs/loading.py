"""Load and publish jobs over a staged release.

Each job publishes into a new database of the session catalog, located in
the shared checkpoint folder, unless a database is given.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ..operators import unify
from ..plans import load as loads
from ..plans.jdbc import JdbcPublisher
from ..plans.publish import CatalogPublisher
from ..plans.valid_load import load_valid_rows
from ..schema import LINE_TABLES, TYPED_TABLES, UNIFIED
from ..session import scratch_path
from ..sources.published import read_published
from ..sources.staged import check_staged_presence, read_staged_release
from .unification import CEP_SOURCES, cep_release

LOAD_DDL = "table_name string, rows bigint, published boolean"


def new_publisher(spark: SparkSession, database: str | None = None, **options: timedelta) -> CatalogPublisher:
    if database is None:
        name = f"postal_{uuid.uuid4().hex[:10]}"
        return CatalogPublisher(spark, name, scratch_path(spark, name), **options)
    return CatalogPublisher(spark, database, **options)


def _load(spark, root, table_set, naming=None, database=None, on_stage=None):
    check_staged_presence(spark, root)
    release = read_staged_release(spark, root)
    publisher = new_publisher(spark, database)
    result = loads.load_release(spark, release, publisher, table_set, naming, on_stage)
    return spark.createDataFrame(result.as_rows(), LOAD_DDL)


def load_release(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Default load: publish only the unified table if the release passes every check."""
    return _load(spark, root, "unified-cep-only", database=database)


def load_release_cep_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Load keeping the six CEP source tables and the unified table published."""
    return _load(spark, root, "cep-tables", database=database)


def load_release_all_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Load and publish all sixteen source tables and the unified table together."""
    return _load(spark, root, "all", database=database)


def load_release_with_quarantine(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The addresses published from the valid rows of a release, whatever else it holds."""
    publisher = new_publisher(spark, database)
    load_valid_rows(spark, cep_release(spark, root), publisher)
    return read_published(spark, UNIFIED, publisher.database)


def load_release_renamed(
    spark: SparkSession,
    root: str,
    naming: dict[str, str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Default load into custom physical names (localities and the unified table renamed)."""
    naming = naming if naming is not None else {
        "log_localidade": "cidades",
        "cep_unificado": "enderecos_por_cep",
    }
    return _load(spark, root, "unified-cep-only", naming, database)


def table_counts(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Rows read per source table and rows it would replace in the published release."""
    check_staged_presence(spark, root)
    release = read_staged_release(spark, root, TYPED_TABLES)
    lines = spark.read.parquet(f"{root.rstrip('/')}/release_lines.parquet")
    rows = loads.table_counts(release, new_publisher(spark, database), lines=lines)
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_replaced bigint")


def write_tables(
    spark: SparkSession,
    root: str,
    naming: dict[str, str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store the six CEP source tables and the unified table under physical names."""
    naming = naming if naming is not None else {"log_logradouro": "ruas", "cep_unificado": "enderecos"}
    release = cep_release(spark, root)
    tables = {n: release.df(n) for n in CEP_SOURCES} | {"cep_unificado": unify.unified_ceps(release)}
    target = database or new_publisher(spark).database
    rows = loads.write_tables(spark, tables, target, naming)
    return spark.createDataFrame(rows, "logical_name string, physical_name string, rows bigint")


def _derby_url() -> str:
    # An embedded, in-memory Derby database: visible only inside this Spark process.
    return f"jdbc:derby:memory:postal_{uuid.uuid4().hex[:10]};create=true"


def load_release_jdbc(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Default load into a SQL database, in one transaction (embedded Derby by default)."""
    check_staged_presence(spark, root)
    release = read_staged_release(spark, root)
    publisher = JdbcPublisher(spark, url or _derby_url())
    result = loads.load_release_jdbc(spark, release, publisher)
    return spark.createDataFrame(result.as_rows(), LOAD_DDL)


def write_jdbc(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Replace the six CEP source tables and the unified table in a SQL database at once."""
    release = cep_release(spark, root)
    tables = {n: release.df(n) for n in CEP_SOURCES} | {"cep_unificado": unify.unified_ceps(release)}
    publisher = JdbcPublisher(spark, url or _derby_url())
    physical = {n: n for n in tables}
    publisher.create_missing(physical)
    committed = publisher.replace(tables, physical)
    counts = publisher.row_counts(list(tables))
    rows = [(n, counts[n], committed) for n in tables]
    return spark.createDataFrame(rows, "table_name string, rows bigint, committed boolean")


# Reference SQL (DuckDB, staged tables as views): a first load replaces nothing.
TABLE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, count(*) AS rows_read, 0 AS rows_replaced FROM {n}" for n in TYPED_TABLES]
    + [
        f"SELECT '{n}', count(*), 0 FROM release_lines WHERE file_name = '{n.upper()}.TXT'"
        for n in LINE_TABLES
    ]
)
