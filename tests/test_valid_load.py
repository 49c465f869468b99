"""Loading what is valid of a faulty release, against a plain walk over all rows."""

import json
import uuid
from collections import Counter

import pytest

from postal_spark.operators import unify
from postal_spark.plans.publish import CatalogPublisher
from postal_spark.plans.valid_load import QUARANTINE_TABLE, load_valid_rows
from postal_spark.release import Release, SourceTable
from postal_spark.schema import SOURCE_TABLES, SPECS

from .test_publish import _full_release
from .test_unify_golden import golden_release


def _with(spark, release, name, rows):
    more = spark.createDataFrame(rows, SPECS[name].struct)
    return Release(dict(release) | {name: SourceTable(name, release.df(name).unionByName(more))})


def _valid(release):
    """Valid rows of each table, by dropping rows until none refers to a missing one; cycles are dropped first."""
    tables = {n: {tuple(r) for r in release.df(n).collect()} for n in release}
    spec = {s.name: s for s in SOURCE_TABLES}
    kept = {}
    for name, rows in tables.items():
        at = {c: i for i, c in enumerate(spec[name].column_names)}
        keys = [Counter(tuple(r[at[c]] for c in key) for r in rows) for key in spec[name].keys]
        kept[name] = {
            r
            for r in rows
            if all(r[at[c]] is not None for c in spec[name].required_columns)
            and all(count[tuple(r[at[c]] for c in key)] == 1 for count, key in zip(keys, spec[name].keys))
            and all(not (c.max_len and r[at[c.name]] is not None and len(r[at[c.name]]) > c.max_len) for c in spec[name].columns)
            and all(not (c.domain and r[at[c.name]] is not None and r[at[c.name]] not in c.domain) for c in spec[name].columns)
        }
    parent = {r[0]: r[6] for r in kept["log_localidade"]}

    def rooted(loc):
        seen = set()
        while loc is not None and loc in parent and loc not in seen:
            seen.add(loc)
            loc = parent[loc]
        return loc is None

    kept["log_localidade"] = {r for r in kept["log_localidade"] if rooted(r[0])}
    changed = True
    while changed:
        changed = False
        for name, rows in kept.items():
            names = spec[name].column_names
            for key in spec[name].foreign_keys:
                parents = {r[spec[key.parent].column_names.index(key.parent_column)] for r in kept[key.parent]}
                lost = {r for r in kept[name] if r[names.index(key.column)] not in parents | {None}}
                kept[name] = kept[name] - lost
                changed |= bool(lost)
    return kept


@pytest.fixture()
def publisher(spark, tmp_path):
    return CatalogPublisher(spark, f"valid_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))


def _faulty(spark):
    # Made-up faults: a chain of five below a locality with an unknown code, a cycle, repeated keys and rows.
    loc = lambda n, up, kind="M": (n, "SP", f"Lugar {n}", f"{n:08}", "0", kind, up, None, 3500000 + n)
    chain = [loc(200, None, "X"), *(loc(201 + k, 200 + k) for k in range(5))]
    cycle = [loc(300, 301), loc(301, 300), loc(302, 301), loc(310, 310)]
    release = _with(spark, golden_release(spark), "log_localidade", [*chain, *cycle, loc(400, None), loc(400, 123), loc(500, None), loc(500, None)])
    release = _with(spark, release, "log_bairro", [(230, "SP", 205, "Abaixo", None), (231, "SP", 500, "Bom", None), (232, "SP", 500, None, None)])
    streets = [
        (340, "SP", 500, 230, None, "Perdida", None, "01000340", "Rua", "S", None),
        (341, "SP", 500, 231, 232, "Sem fim", None, "01000341", "Rua", "S", None),
        (342, "SP", 500, 231, None, "Boa", None, "01000342", "Rua", "S", None),
        (342, "SP", 500, 231, None, "Boa", None, "01000342", "Rua", "S", None),
        (343, "SP", 500, 231, None, "Mesmo CEP", None, "00000500", "Rua", "S", None),
        (344, "SP", 500, 231, None, "N" * 99, None, "01000344", "Rua", "S", None),
    ]
    release = _with(spark, release, "log_logradouro", streets)
    return _with(spark, release, "log_grande_usuario", [(560, "SP", 500, 231, 341, "Na rua perdida", "Rua, 1", "01000560", None)])


def test_only_valid_rows_are_published(spark, publisher):
    release = _faulty(spark)
    expected = _valid(release)
    result = load_valid_rows(spark, release, publisher, "cep-tables")
    for name, rows in expected.items():
        assert sorted(map(tuple, spark.table(f"{publisher.database}.{name}").collect()), key=str) == sorted(rows, key=str)
        assert result.rows[name] == len(rows)
    assert {r[0] for r in expected["log_localidade"]} == {123, 124, 125, 126, 127, 500}

    sources = Release({n: SourceTable(n, spark.createDataFrame(list(rows), SPECS[n].struct)) for n, rows in expected.items()})
    derived = {tuple(r) for r in unify.unified_ceps(sources).collect()}
    ceps = Counter(r[0] for r in derived)
    good = {r for r in derived if ceps[r[0]] == 1 and None not in (r[0], r[4], r[5], r[6]) and len(r[1] or "") <= 100}
    assert {tuple(r) for r in spark.table(f"{publisher.database}.cep_unificado").collect()} == good
    assert "00000500" not in {r[0] for r in good} and "01000342" in {r[0] for r in good}

    aside = spark.table(f"{publisher.database}.{QUARANTINE_TABLE}").collect()
    reasons = {(r["table_name"], json.loads(r["record"]).get("loc_nu")): r["reasons"] for r in aside if r["table_name"] == "log_localidade"}
    assert reasons[("log_localidade", 200)] == ["loc_in_tipo_loc is not a known code"]
    assert reasons[("log_localidade", 205)] == ["loc_nu_sub refers to no valid row"]
    assert result.set_aside == {n: sum(r["table_name"] == n for r in aside) for n in result.rows}
    assert len(aside) == sum(len({tuple(r) for r in release.df(n).collect()}) - len(expected[n]) for n in release) + len(derived - good)


def test_raw_lines_with_faults_are_set_aside(spark, publisher):
    result = load_valid_rows(spark, _full_release(spark, b"331@1@99"), publisher, "all")
    assert result.set_aside["log_num_sec"] == 1 and result.rows["log_num_sec"] == 0
    assert result.rows["log_var_log"] == 1 and len(publisher.published_tables()) == 17
