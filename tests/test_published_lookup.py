"""Lookups answered from the stored unified table, under a name of the user's choice."""

import json
import uuid

import pytest
from pyspark.errors import AnalysisException

from postal_spark.operators import unify
from postal_spark.operators.lookup import lookup_cep, lookup_cep_json
from postal_spark.plans import load as loads
from postal_spark.plans.publish import CatalogPublisher
from postal_spark.schema import UNIFIED
from postal_spark.sources.published import read_published

from .test_unify_golden import golden_release

NAME = "enderecos_por_cep"


def test_lookup_follows_the_published_release(spark, tmp_path):
    publisher = CatalogPublisher(spark, f"look_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))
    unified = unify.unified_ceps(golden_release(spark))
    wanted = unified.filter("cep IS NOT NULL").orderBy("cep", "nome").first()
    typed = f" {wanted['cep'][:5]}-{wanted['cep'][5:]} "

    def stored():
        return read_published(spark, NAME, publisher.database)

    loads.refresh(publisher, {UNIFIED: unified.filter(unified.cep != wanted["cep"])}, {UNIFIED: NAME})
    assert lookup_cep(stored(), typed).isEmpty()

    def during(stage):
        if stage == "switch":
            assert lookup_cep(stored(), typed).isEmpty()

    loads.refresh(publisher, {UNIFIED: unified}, {UNIFIED: NAME}, on_stage=during)
    found = lookup_cep(stored(), typed).collect()
    assert len(found) == 1 and found[0]["cep"] == wanted["cep"]
    assert json.loads(lookup_cep_json(stored(), typed).first()[0]).keys() == set(unified.columns)

    # The default name was never published here.
    with pytest.raises(AnalysisException):
        read_published(spark, UNIFIED, publisher.database).collect()
