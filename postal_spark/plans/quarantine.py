"""Loading raw release files with bad lines set aside in a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quarantine import line_reasons, split_lines
from ..release import Release
from ..schema import LINE_TABLES, file_name_of
from ..session import cut_lineage
from .naming import Naming, physical_names

QUARANTINE_TABLE = "linhas_rejeitadas"


def quarantine_release_lines(
    spark: SparkSession,
    release: Release,
    database: str,
    naming: Naming = None,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Write the accepted lines of the eight raw files as typed tables and the
    rejected ones, with their reasons, to a quarantine table; return the latter.

    Each file's lines are checked once: the marked lines are checkpointed and
    both outputs are written from that copy.
    """
    names = [n for n in LINE_TABLES if n in release]
    physical = physical_names(naming, names)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rejected_all = None
    for name in names:
        marked = cut_lineage(line_reasons(release[name]))
        accepted, rejected = split_lines(release[name], file_name_of(name), marked)
        accepted.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{physical[name]}`")
        rejected_all = rejected if rejected_all is None else rejected_all.unionByName(rejected)
    target = f"`{database}`.`{quarantine_table}`"
    rejected_all.write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target)
