"""The six branches of the unified table on a small hand-made release."""

from postal_spark.operators import unify
from postal_spark.release import Release, SourceTable
from postal_spark.schema import SPECS


def _table(spark, name, rows):
    return SourceTable(name, spark.createDataFrame(rows, SPECS[name].struct))


def golden_release(spark) -> Release:
    # Made-up places for the test.
    loc = [
        (123, "SP", "Cidade A", None, "1", "M", None, None, 3500001),
        (124, "SP", "Distrito B", "01000124", "2", "D", 123, None, None),
        (125, "RJ", "Cidade C", "20000125", "0", "M", None, None, 3300002),
        (126, "MG", "Cidade D", "30000126", "0", "M", None, None, None),
        (127, "MG", "Povoado E", "30000127", "0", "P", 126, None, None),
    ]
    bai = [(221, "SP", 123, "Centro", None), (223, "RJ", 125, "Praia", None)]
    st = [
        (331, "SP", 123, 221, None, "das Flores", "lado par", "01000331", "Rua", "S", None),
        (332, "RJ", 125, 223, None, "Sete", None, "20000332", "Travessa", "N", None),
    ]
    cpc = [
        (441, "SP", 124, "Caixa 1", "Estrada A, km 2, sitio", "01000441"),
        (442, "SP", 123, "Caixa 2", "Estrada B, 10", "01000442"),
        (443, "RJ", 125, "Caixa 3", "Estrada C", "20000443"),
    ]
    gru = [
        (551, "SP", 124, 221, None, "Empresa 1", "Av X, 100", "01000551", None),
        (552, "RJ", 125, 223, None, "Empresa 2", "Av Y", "20000552", None),
    ]
    uop = [
        (661, "SP", 124, 221, None, "Agencia 1", "Rua Z, 5", "01000661", "S", None),
        (662, "RJ", 125, 223, None, "Agencia 2", "Rua W", "20000662", "N", None),
        (663, "MG", 126, 223, None, "Agencia 3", "Rua V", "30000663", "N", None),
    ]
    return Release(
        {
            "log_localidade": _table(spark, "log_localidade", loc),
            "log_bairro": _table(spark, "log_bairro", bai),
            "log_logradouro": _table(spark, "log_logradouro", st),
            "log_cpc": _table(spark, "log_cpc", cpc),
            "log_grande_usuario": _table(spark, "log_grande_usuario", gru),
            "log_unid_oper": _table(spark, "log_unid_oper", uop),
        }
    )


def test_golden_unified_rows(spark):
    got = sorted(tuple(r) for r in unify.unified_ceps(golden_release(spark)).collect())
    assert got == sorted(
        [
            ("01000331", "Rua das Flores", None, "Centro", "Cidade A", 3500001, "SP", None),
            ("20000332", "Sete", None, "Praia", "Cidade C", 3300002, "RJ", None),
            ("20000125", None, None, None, "Cidade C", 3300002, "RJ", None),
            ("01000124", None, None, "Distrito B", "Cidade A", 3500001, "SP", None),
            ("01000441", "Estrada A", "km 2, sitio", None, "Cidade A", 3500001, "SP", "Caixa 1"),
            ("01000442", "Estrada B", "10", None, "Cidade A", 3500001, "SP", "Caixa 2"),
            ("20000443", "Estrada C", None, None, "Cidade C", 3300002, "RJ", "Caixa 3"),
            ("01000551", "Av X", "100", "Centro", "Cidade A", 3500001, "SP", "Empresa 1"),
            ("20000552", "Av Y", None, "Praia", "Cidade C", 3300002, "RJ", "Empresa 2"),
            ("01000661", "Rua Z", "5", "Centro", "Cidade A", 3500001, "SP", "Agencia 1"),
            ("20000662", "Rua W", None, "Praia", "Cidade C", 3300002, "RJ", "Agencia 2"),
        ]
    )


def test_branch_counts_include_empty_branches(spark):
    release = golden_release(spark)
    counts = {r["branch"]: r["rows"] for r in unify.branch_counts(release).collect()}
    assert counts == {
        "street": 2,
        "locality": 1,
        "district": 1,
        "community_box": 3,
        "large_user": 2,
        "postal_unit": 2,
        "total": 11,
    }
