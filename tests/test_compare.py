"""Comparison of two small unified tables."""

from postal_spark.operators.compare import compare_releases

SCHEMA = (
    "cep string, logradouro string, complemento string, bairro string, municipio string, "
    "municipio_cod_ibge bigint, uf string, nome string"
)


def _row(cep, street=None, bairro=None, code=None):
    return (cep, street, None, bairro, "M", code, "SP", None)


def test_changes_per_cep(spark):
    old = [
        _row("same", "a"), _row("gone", "a"), _row("name", "a", "x", 1), _row("null", None),
        _row("pair", "a", "x"), _row("pair", "b", "y"), _row(None, "a"), _row("more", "a"),
    ]
    new = [
        _row("same", "a"), _row("same", "a"), _row("here", "a"), _row("name", "b", "x", 2), _row("null", "a"),
        _row("pair", "a", "y"), _row("pair", "b", "x"), _row(None, "b"), _row("more", "a"), _row("more", "a", "z"),
    ]
    old, new = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    got = {r["cep"]: (r["change"], r["changed_columns"]) for r in compare_releases(old, new).collect()}
    assert got == {
        "gone": ("removed", None),
        "here": ("added", None),
        "name": ("changed", ["logradouro", "municipio_cod_ibge"]),
        "null": ("changed", ["logradouro"]),
        "pair": ("changed", []),
        "more": ("changed", ["bairro"]),
    }
    assert compare_releases(old, old).isEmpty()
