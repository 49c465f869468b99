"""Atomic publishing: readers see one release or the other, failures change nothing."""

import uuid

import pytest

from postal_spark.schema import SPECS
from postal_spark.operators import unify
from postal_spark.plans import load as loads
from postal_spark.plans.naming import NamingError, physical_names
from postal_spark.plans.publish import CatalogPublisher

from .test_unify_golden import golden_release


def _tables(release, keep=None):
    out = {n: release.df(n) for n in release}
    out["cep_unificado"] = unify.unified_ceps(release)
    if keep is not None:
        out = {n: df.limit(keep) for n, df in out.items()}
    return out


@pytest.fixture()
def publisher(spark, tmp_path):
    return CatalogPublisher(spark, f"pub_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))


def test_switch_is_all_or_nothing(spark, publisher):
    release = golden_release(spark)
    spark.sql(f"CREATE TABLE {publisher.database}.bystander (x INT) USING parquet")
    spark.sql(f"INSERT INTO {publisher.database}.bystander VALUES (1)")
    loads.refresh(publisher, _tables(release, keep=1))
    assert publisher.visible_rows("log_bairro") == 1

    class Boom(RuntimeError):
        pass

    def fail(stage):
        if stage == "switch":
            raise Boom()

    with pytest.raises(Boom):
        loads.refresh(publisher, _tables(release), on_stage=fail)
    assert publisher.visible_rows("log_bairro") == 1
    assert publisher.visible_rows("cep_unificado") == 1
    loads.refresh(publisher, _tables(release))
    assert publisher.visible_rows("log_bairro") == 2
    assert publisher.visible_rows("cep_unificado") == 11
    assert spark.table(f"{publisher.database}.bystander").count() == 1


def test_gated_load_publishes_clean_release_and_drops_sources(spark, publisher):
    result = loads.load_release(spark, golden_release(spark), publisher)
    assert result.published
    assert result.branches == {
        "street": 2, "locality": 1, "district": 1, "community_box": 3, "large_user": 2, "postal_unit": 2
    }
    assert publisher.published_tables() == ["cep_unificado"]
    assert publisher.visible_rows("cep_unificado") == 11


def test_cep_table_set_keeps_sources(spark, publisher):
    result = loads.load_release(spark, golden_release(spark), publisher, "cep-tables")
    assert result.published
    assert len(publisher.published_tables()) == 7


def test_naming_rules():
    assert physical_names({"log_bairro": "bairros"}, ["log_bairro", "log_cpc"]) == {
        "log_bairro": "bairros",
        "log_cpc": "log_cpc",
    }
    with pytest.raises(NamingError):
        physical_names({"nope": "x"})
    with pytest.raises(NamingError):
        physical_names({"log_bairro": "log_cpc"})


def _full_release(spark, num_sec_line: bytes):
    from postal_spark.release import Release, SourceTable
    from postal_spark.schema import LINE_TABLES, SPECS, file_name_of
    from postal_spark.sources.lines import stage_release_lines, type_staged

    base = golden_release(spark)
    # Made-up rows referencing the keys of the golden release.
    raw = {
        "log_var_loc": b"123@1@Vila Antiga",
        "log_faixa_localidade": b"123@01000000@01999999@T",
        "log_var_bai": b"221@1@Centro Velho",
        "log_faixa_bairro": b"221@01000000@01000999",
        "log_faixa_cpc": b"441@000001@000010",
        "log_var_log": b"331@1@Rua@das Flores Antiga",
        "log_num_sec": num_sec_line,
        "log_faixa_uop": b"661@1@10",
    }
    rows = [(file_name_of(n), 1, bytearray(b)) for n, b in raw.items()]
    lines = spark.createDataFrame(rows, "file_name string, line_pos bigint, line binary")
    tables = dict(base)
    for n in LINE_TABLES:
        staged = stage_release_lines(lines, n)
        tables[n] = SourceTable(n, type_staged(staged, SPECS[n], ["line_pos"]), staged)
    tables["log_faixa_uf"] = SourceTable(
        "log_faixa_uf", spark.createDataFrame([("SP", "01000000", "19999999")], SPECS["log_faixa_uf"].struct)
    )
    tables["ect_pais"] = SourceTable(
        "ect_pais", spark.createDataFrame([("BR", "BRA", "Brasil", "Brazil", "Bresil", "BR")], SPECS["ect_pais"].struct)
    )
    return Release(tables)


def test_all_tables_publish_when_clean(spark, publisher):
    result = loads.load_release(spark, _full_release(spark, b"331@1@99@A"), publisher, "all")
    assert result.published
    assert len(publisher.published_tables()) == 17


def test_short_raw_line_blocks_publishing(spark, publisher):
    result = loads.load_release(spark, _full_release(spark, b"331@1@99"), publisher, "all")
    assert not result.published
    assert publisher.published_tables() == []


def test_an_empty_source_table_is_published(spark, publisher):
    from postal_spark.release import Release, SourceTable

    base = golden_release(spark)
    empty = Release(dict(base) | {"log_cpc": SourceTable("log_cpc", base["log_cpc"].typed.filter("false"))})
    assert loads.load_release(spark, empty, publisher).published


class Stopped(Exception):
    pass


def test_a_switch_stopped_anywhere_shows_one_release(spark, publisher, monkeypatch):
    """Readers see all tables of the old release or all of the new one, whichever statement fails."""
    names = {"log_bairro": "b", "log_cpc": "c", "ect_pais": "p"}
    run = type(spark).sql

    def write(release, rows):
        for logical, physical in names.items():
            row = tuple(1 if f.dataType.typeName() == "long" else "x" for f in SPECS[logical].struct)
            publisher.write(release, physical, spark.createDataFrame([row] * rows, SPECS[logical].struct))

    def visible():
        return {t: publisher.visible_rows(t) for t in publisher.published_tables()}

    outcomes = []
    for statement in range(8):
        write(f"r{statement}-old", 1)
        publisher.switch(f"r{statement}-old", names)
        write(f"r{statement}-new", 2)
        left = [statement]

        def sql(session, text, *args, **kwargs):
            if text.startswith(("CREATE OR REPLACE", "DROP")):
                if not left[0]:
                    raise Stopped
                left[0] -= 1
            return run(session, text, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", sql)
        try:
            publisher.switch(f"r{statement}-new", names, keep=["log_bairro", "log_cpc"])
        except Stopped:
            pass
        monkeypatch.undo()
        outcomes.append(visible())
    old, new = {"b": 1, "c": 1, "p": 1}, {"b": 2, "c": 2}
    assert outcomes == [old] * 3 + [new] * 5
