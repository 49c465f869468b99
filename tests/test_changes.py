"""A store kept up to date by changes holds what a full load would."""

import uuid

from pyspark.sql import functions as F

from postal_spark.operators import unify
from postal_spark.operators.changes import REMOVED, key_of
from postal_spark.plans.changes import SOURCES, refresh_from_changes, store_release
from postal_spark.plans.publish import CatalogPublisher
from postal_spark.release import Release, SourceTable
from postal_spark.schema import SPECS, UNIFIED, UNIFIED_COLUMNS

from .test_unify_golden import golden_release


def _changed(spark, name: str, rows: list[tuple], removed: tuple[int, ...] = ()):
    """Changed rows of a table; of a removed row only the key is given."""
    frame = spark.createDataFrame(rows, SPECS[name].struct).withColumn(REMOVED, F.lit(False))
    gone = spark.createDataFrame([(k,) for k in removed], f"{key_of(name)} long").withColumn(REMOVED, F.lit(True))
    return frame.unionByName(gone, allowMissingColumns=True)


def _addresses(rows) -> set[tuple]:
    return {tuple(r) for r in rows.select(*UNIFIED_COLUMNS).collect()}


def test_changes_give_the_addresses_of_a_full_load(spark, tmp_path):
    old = golden_release(spark)
    # Two streets that yield the same address, and one row delivered twice.
    twin = (333, "SP", 123, 221, None, "das Flores", "lado impar", "01000331", "Rua", "S", None)
    streets = spark.createDataFrame([twin, twin], SPECS["log_logradouro"].struct).unionByName(old.df("log_logradouro"))
    old = Release(dict(old) | {"log_logradouro": SourceTable("log_logradouro", streets)})
    publisher = CatalogPublisher(spark, f"changes_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))
    store_release(publisher, old)

    def stored():
        return spark.table(f"{publisher.database}.{UNIFIED}")

    first = _addresses(stored())
    assert first == _addresses(unify.unified_ceps(old))
    assert {r["sources"] for r in stored().filter("cep = '01000331'").collect()} == {3}

    # Made-up changes: a renamed parent, a locality that gets its code, a renamed neighbourhood, and rows that come, go or move.
    changes = {
        "log_localidade": _changed(
            spark, "log_localidade",
            [(123, "SP", "Cidade Nova", None, "1", "M", None, None, 3500009), (126, "MG", "Cidade D", "30000126", "0", "M", None, None, 3100003)],
        ),
        "log_bairro": _changed(spark, "log_bairro", [(223, "RJ", 125, "Orla", None)]),
        "log_logradouro": _changed(spark, "log_logradouro", [(334, "RJ", 125, 223, None, "Oito", None, "20000334", "Rua", "S", None)], (331, 999)),
        "log_cpc": _changed(spark, "log_cpc", [], (443,)),
    }
    refresh_from_changes(publisher, changes)
    new = {}
    for name in SOURCES:
        rows = {r[0]: tuple(r) for r in old.df(name).collect()}
        for r in changes[name].collect() if name in changes else []:
            rows.pop(r[0], None)
            if not r[REMOVED]:
                rows[r[0]] = tuple(r)[:-1]
        new[name] = SourceTable(name, spark.createDataFrame(list(rows.values()), SPECS[name].struct))
        assert {tuple(r) for r in spark.table(f"{publisher.database}.{name}").collect()} == set(rows.values())
    expected = _addresses(unify.unified_ceps(Release(new)))
    assert _addresses(stored()) == expected != first
    loads = {tuple(r)[: len(UNIFIED_COLUMNS)]: r["load_no"] for r in stored().collect()}
    assert loads == {row: 1 if row in first else 2 for row in expected}

    before = sorted(map(str, stored().collect()))
    refresh_from_changes(publisher, changes)
    assert sorted(map(str, stored().collect())) == before
    refresh_from_changes(publisher, {})
    assert sorted(map(str, stored().collect())) == before


def test_an_address_stays_while_another_row_yields_it(spark, tmp_path):
    release = golden_release(spark)
    twin = (333, "SP", 123, 221, None, "das Flores", None, "01000331", "Rua", "S", None)
    streets = spark.createDataFrame([twin], SPECS["log_logradouro"].struct).unionByName(release.df("log_logradouro"))
    publisher = CatalogPublisher(spark, f"changes_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))
    store_release(publisher, Release(dict(release) | {"log_logradouro": SourceTable("log_logradouro", streets)}))
    for gone, left in ((331, 1), (333, 0)):
        refresh_from_changes(publisher, {"log_logradouro": _changed(spark, "log_logradouro", [], (gone,))})
        assert spark.table(f"{publisher.database}.{UNIFIED}").filter("cep = '01000331'").count() == left
