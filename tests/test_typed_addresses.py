"""CEPs of typed addresses: odd texts on a small table, and accuracy on rows kept from learning."""

from pyspark.sql import functions as F

from postal_spark.jobs.lookups import ceps_of_typed_addresses

UNIFIED = "cep string, logradouro string, bairro string, municipio string, uf string, nome string"


def test_accuracy_on_rows_kept_from_learning(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/typed_addresses.parquet").select("address_id", "confirmed_cep")
    held_out = ceps_of_typed_addresses(spark, sf01).filter("held_out").join(truth.filter("confirmed_cep IS NOT NULL"), "address_id")
    counts = held_out.agg(F.count("*"), F.count("assigned_cep"), F.count_if(F.col("assigned_cep") == F.col("confirmed_cep"))).first()
    rows, assigned, right = counts
    assert rows > 300 and right / assigned > 0.95 and right / rows > 0.85
