"""From raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  All but the last
return the columns of ``docs``, so a run can write every result, inspect it and go on
from the written copy after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postal_spark.llm import jobs, near_dedup, packing, quality_rules, repeats
from postal_spark.llm.scale import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what fails the fixed rules or reads unlike the documents that people marked as good."""
    ratio = quality_rules.fit(docs, jobs.trusted_ids(spark, folder))
    judged = quality_rules.judge(docs.withColumnRenamed("quality", "_own_quality") if "quality" in docs.columns else docs, ratio)
    kept = judged.filter("quality.kept").drop("quality")
    return kept.withColumnRenamed("_own_quality", "quality").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return jobs.new_digest_index(spark).keep_new(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_dedup.keep_one(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the long strings that documents share or repeat out of their texts."""
    text = F.col("repeats.rest").cast("string")
    renamed = docs.withColumnRenamed("repeats", "_own_repeats") if "repeats" in docs.columns else docs
    cut = repeats.remove_repeats(renamed, keep=[c for c in renamed.columns if c != "text"], whole_characters=True)
    cut = cut.withColumn("text", text).drop("repeats").withColumnRenamed("_own_repeats", "repeats")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048: each piece of a document with its ids, its sequence and its place there."""
    return packing.pack(packing.token_pieces(docs, jobs.byte_bpe_tokenizer(), ["doc_id"]))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact de-duplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each on the written result of the one before."""
    result = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        result = stage(apply(spark, result, folder), name.replace(" ", "-"))
    return result
