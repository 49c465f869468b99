"""Street search on a few hand-written streets."""

import pytest

from postal_spark.operators.street_search import search_streets

STREETS = [
    (1, "SP", 10, 5, "São João", "01000001", "Rua", "S"),
    (1, "SP", 10, 5, "São João", "01000001", "Rua", "S"),
    (2, "SP", 10, 9, "das Flores", "01000002", "Rua", "S"),
    (3, "SP", 11, 5, "São Pedro", "01000003", "Rua", "N"),
    (4, "RJ", 10, 5, "São Paulo", "01000004", "Rua", "S"),
    (5, "SP", 12, 5, "São Bento", "01000005", "Rua", "S"),
    (6, "SP", 10, 5, None, "01000006", "Rua", "S"),
]


@pytest.mark.parametrize("term", ["sao", "SÃO", "São"])
def test_finds_names_and_other_names(spark, term):
    df = spark.createDataFrame
    got = search_streets(
        df(STREETS, "log_nu bigint, ufe_sg string, loc_nu bigint, bai_nu_ini bigint, log_no string, cep string, tlo_tx string, log_sta_tlo string"),
        df([(5, "Centro")], "bai_nu bigint, bai_no string"),
        df([(10, "Água  Clara"), (11, "Outra"), (12, "Longe")], "loc_nu bigint, loc_no string"),
        df([(11, 1, "AGUA CLARA"), (12, 1, None)], "loc_nu bigint, val_nu bigint, val_tx string"),
        df(
            [(2, 1, "Rua", "São Luís"), (2, 2, None, "Beco São Luís"), (2, 3, "Rua", "Velha"), (1, 1, "Rua", None)],
            "log_nu bigint, vlo_nu bigint, tlo_tx string, vlo_tx string",
        ),
        "SP",
        "agua clara",
        term,
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "01000001", "Rua São João", "Centro", []),
        (2, "01000002", "Rua das Flores", None, ["Beco São Luís", "Rua São Luís"]),
        (3, "01000003", "São Pedro", "Centro", []),
    ]
