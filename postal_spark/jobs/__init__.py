"""Ready-made jobs: each takes a SparkSession and the folder of a staged release
(``<table>.parquet`` files plus ``cep_lookups.parquet``) and returns a DataFrame."""
