"""The history of addresses and lookups in it, on small unified tables."""

import uuid
from datetime import datetime, timezone

from postal_spark.operators.history import extend_history, lookup_as_of
from postal_spark.plans.history import HISTORY, add_release_to_history
from postal_spark.plans.publish import CatalogPublisher

SCHEMA = (
    "cep string, logradouro string, complemento string, bairro string, municipio string, "
    "municipio_cod_ibge bigint, uf string, nome string"
)


def _day(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def _unified(spark, *addresses: str):
    """One row for each 'cep street'; a missing street is NULL."""
    rows = [(a.split()[0], *(a.split()[1:] or [None]), None, None, "M", None, "SP", None) for a in addresses]
    return spark.createDataFrame(rows, SCHEMA)


def _periods(history) -> set[tuple]:
    rows = history.selectExpr("cep", "logradouro", "day(valid_from)", "day(valid_to)").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_periods_and_lookups_in_them(spark, tmp_path):
    publisher = CatalogPublisher(spark, f"history_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))
    releases = [(2, ("a x", "b x", "c", "d x", "d x")), (7, ("a x", "b y", "d x", "d z")), (12, ("a x", "b x", "c"))]
    for day, addresses in releases:
        add_release_to_history(publisher, _unified(spark, *addresses), _day(day))
    history = spark.table(f"{publisher.database}.{HISTORY}")
    expected = {
        ("a", "x", 2, None), ("b", "x", 2, 7), ("b", "y", 7, 12), ("b", "x", 12, None), ("c", None, 2, 7),
        ("c", None, 12, None), ("d", "x", 2, 12), ("d", "z", 7, 12),
    }
    assert _periods(history) == expected
    # The last release again, and then another one in its place.
    assert _periods(extend_history(history, _unified(spark, "a x", "b x", "c"), _day(12))) == expected
    replaced = extend_history(history, _unified(spark, "b y", "d x"), _day(12))
    assert _periods(replaced) == {
        ("a", "x", 2, 12), ("b", "x", 2, 7), ("b", "y", 7, None), ("c", None, 2, 7), ("d", "x", 2, None), ("d", "z", 7, 12)
    }

    asked = [
        (1, _day(1, 23), "a"), (2, _day(2), "a"), (3, _day(7), "b"), (4, _day(6, 23), " b-"), (5, _day(12), "b"),
        (6, _day(8), "c"), (7, _day(8), "d"), (8, _day(8), None), (9, _day(8), ""), (2, _day(2), "a"),
    ]
    lookups = spark.createDataFrame(asked, "lookup_id long, requested_at timestamp, cep_text string")
    found = lookup_as_of(lookups, history)
    assert found.columns == ["lookup_id", "cep", "found", "valid_from", "valid_to", *_unified(spark, "a").columns[1:]]
    got = found.selectExpr("lookup_id", "found", "logradouro", "day(valid_from)", "day(valid_to)").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, False, None, None, None), (2, True, "x", 2, None), (3, True, "y", 7, 12), (4, True, "x", 2, 7),
        (5, True, "x", 12, None), (6, False, None, None, None), (7, True, "x", 2, 12), (7, True, "z", 7, 12),
        (8, False, None, None, None), (9, False, None, None, None),
    ]))
