"""Operators on the locality tree (parent pointer ``loc_nu_sub`` -> ``loc_nu``).

Parent lookups are equi-joins.  Walking the tree to any depth doubles the length of
every row's jump in each round, so the number of joins grows with the logarithm of the
depth.  Each round is checkpointed to the shared checkpoint folder, so lineage stays
short and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def join_parent(localities: DataFrame) -> DataFrame:
    """Each locality whose loc_nu_sub matches a locality, with that parent's fields.

    One hop only; a self-parent pairs a locality with itself.
    """
    parent = localities.select(
        F.col("loc_nu").alias("parent_loc_nu"),
        F.col("loc_no").alias("parent_loc_no"),
        F.col("mun_nu").alias("parent_mun_nu"),
    )
    return (
        localities.select("loc_nu", "loc_nu_sub")
        .join(parent, F.col("loc_nu_sub") == F.col("parent_loc_nu"), "inner")
        .select("loc_nu", "parent_loc_nu", "parent_loc_no", "parent_mun_nu")
    )


def effective_municipality(localities: DataFrame) -> DataFrame:
    """Municipality name and official code of each locality, one level up.

    The parent's name if not NULL, else the locality's own; the same, chosen
    independently, for the code.
    """
    parent = localities.select(
        F.col("loc_nu").alias("_p_nu"),
        F.col("loc_no").alias("_p_no"),
        F.col("mun_nu").alias("_p_mun"),
    )
    return localities.join(parent, F.col("loc_nu_sub") == F.col("_p_nu"), "left").select(
        "loc_nu",
        F.coalesce("_p_no", "loc_no").alias("municipio"),
        F.coalesce("_p_mun", "mun_nu").alias("municipio_cod_ibge"),
    )


def _jumped(rows: DataFrame) -> DataFrame:
    """Every unfinished row jumps on from where it stands by the jump of the row there."""
    there = rows.select(*(F.col(c).alias(f"_{c}") for c in ("loc_nu", "at", "steps", "end")))
    moved = rows.filter(F.col("end").isNull()).join(there, F.col("at") == F.col("_loc_nu"))
    moved = moved.select("loc_nu", F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_end").alias("end"))
    return cut_lineage(rows.filter(F.col("end").isNotNull()).unionByName(moved))


def _climb(localities: DataFrame) -> DataFrame:
    """How far the parent chain of each locality goes: ``loc_nu``, ``at``, ``steps`` and ``end``.

    ``end`` is 'root' or 'missing_parent' where the chain ends ``at`` a row after ``steps``
    steps.  It is NULL for a chain that runs into a cycle.
    """
    nodes = localities.select("loc_nu", "loc_nu_sub")
    parents = localities.select(F.col("loc_nu").alias("_parent"))
    end = F.when(F.col("loc_nu_sub").isNull(), "root").when(F.col("_parent").isNull(), "missing_parent")
    rows = nodes.join(parents, F.col("loc_nu_sub") == F.col("_parent"), "left").withColumn("end", end)
    at_end = F.col("end").isNotNull()
    rows = rows.select(
        "loc_nu",
        F.when(at_end, F.col("loc_nu")).otherwise(F.col("loc_nu_sub")).alias("at"),
        F.when(at_end, 0).otherwise(1).alias("steps"),
        "end",
    )
    rows = cut_lineage(rows)
    before, left = None, rows.filter(F.col("end").isNull()).count()
    # A round that finishes no row proves that no longer chain ends: the rest never does.
    while left and left != before:
        rows = _jumped(rows)
        before, left = left, rows.filter(F.col("end").isNull()).count()
    return rows


def hierarchy_order(localities: DataFrame) -> DataFrame:
    """Localities reachable from a root, with depth and root, parents first.

    A root has a NULL loc_nu_sub.  Rows on a cycle, under a cycle or under a
    missing parent are never reached and so are absent.  Sorting by depth puts
    every parent before its children.
    """
    reached = _climb(localities).filter(F.col("end") == "root")
    return reached.select("loc_nu", F.col("steps").alias("depth"), F.col("at").alias("root_loc_nu"))


def locality_cycles(localities: DataFrame) -> DataFrame:
    """Localities whose parent chain never reaches a root, with the reason.

    'missing_parent' when the chain ends at a loc_nu_sub matching no locality,
    'cycle' when following parents returns to the row itself, 'under_cycle'
    when the chain runs into a cycle the row is not on.  Exactly the rows
    absent from hierarchy_order.
    """
    rows = _climb(localities)
    lost = rows.filter(F.col("end") == "missing_parent").select("loc_nu", F.col("end").alias("reason"))
    endless = rows.filter(F.col("end").isNull()).withColumn("steps", F.lit(0))
    # After as many steps as there are rows every jump lands on a cycle, and each row of a cycle is landed on.
    for _ in range(endless.count().bit_length()):
        endless = _jumped(endless)
    on_cycle = endless.select(F.col("at").alias("_cycle")).distinct()
    reason = F.when(F.col("_cycle").isNull(), "under_cycle").otherwise("cycle").alias("reason")
    return lost.unionByName(endless.join(on_cycle, F.col("loc_nu") == F.col("_cycle"), "left").select("loc_nu", reason))
