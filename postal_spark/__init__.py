"""postal_spark: a Spark engine for releases of a national postal address directory.

It reads releases (staged Parquet, '@'-delimited Latin-1 text folders or ZIP
archives), cleans and types the sixteen source tables, checks their keys and
constraints, derives one address row per postal code (CEP), publishes all
tables atomically to Spark tables or a JDBC database, and resolves postal
codes one at a time, as a batch join or as a stream.
"""

__version__ = "0.1.0"
