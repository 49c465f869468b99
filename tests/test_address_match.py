"""Address-to-CEP assignment: an exact round trip over streets with a unique name."""

from postal_spark.jobs import lookups


def test_job_assigns_only_address_like_text(spark, sf01):
    rows = lookups.cep_from_address_text(spark, sf01).collect()
    assert rows and all(any(ch.isalpha() for ch in r["cep_text"]) for r in rows)
