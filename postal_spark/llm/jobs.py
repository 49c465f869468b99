"""Ready-made corpus jobs: each takes (spark, folder with documents.parquet) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postal_spark.llm import language, lexical, near_dedup, packing, pieces, quality_model, quality_rules, repeats, simhash, whitening
from postal_spark.llm.exact_dedup import DigestIndex
from postal_spark.llm.scale import stage
from postal_spark.llm.sharding import assign_shards
from postal_spark.session import ensure_checkpoint_dir, scratch_path

SHARDS = 24


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_tokenizer() -> str:
    """The content of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people marked as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    found = repeats.remove_repeats(_documents(spark, folder), keep=["doc_id"])
    counts = (f"repeats.{c}" for c in ("n_bytes", "n_removed", "n_spans"))
    return found.select("doc_id", *counts, F.sha2("repeats.rest", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in token sequences of 2048."""
    pieces = packing.token_pieces(_documents(spark, folder), byte_bpe_tokenizer(), ["doc_id"])
    checked = pieces.select("doc_id", "piece", F.col("start").cast("bigint"), F.col("length").cast("bigint"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = _documents(spark, folder)
    judged = quality_rules.judge(docs, quality_rules.fit(docs, trusted_ids(spark, folder)), keep=["doc_id"])
    return judged.select("doc_id", *(f"quality.{c}" for c in (*quality_rules.MEASURES, "base_failed", "kept", "score")))


def _part(parts: int) -> Column:
    """A fixed part of the documents, by a checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of learning."""
    measured = stage(quality_model.measure_texts(_documents(spark, folder), keep=["doc_id"]), "measures")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(_part(4) != 2)
    scored = quality_model.score(measured, quality_model.fit_on_labels(measured, labels, "doc_id", "quality"))
    return scored.select("doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the profiles."""
    docs = _documents(spark, folder)
    profiles = language.learn_profiles(docs.filter(_part(3) != 1))
    found = language.identify(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's SentencePiece ids and of the text they decode to."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = pieces.encode(_documents(spark, folder), model, keep=["doc_id"]).select(
        "doc_id", "pieces.n_tokens", F.sha2("pieces.ids", 256).alias("ids_sha256"), "pieces.ids"
    )
    decoded = pieces.decode(encoded, model, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.classes(_documents(spark, folder))


def new_digest_index(spark: SparkSession) -> DigestIndex:
    """An empty digest index in the shared scratch folder."""
    ensure_checkpoint_dir(spark)
    return DigestIndex(spark, scratch_path(spark, "digest-index"), f"digest_index_{uuid.uuid4().hex[:12]}")


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return new_digest_index(spark).add(_documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards by id: size, text checksum, place in the shard, and the shard if one is added."""
    text = F.col("text").cast("binary")
    docs = _documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id", SHARDS, ["doc_id", "text_crc32"])


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return lexical.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The 64-bit fingerprint of every document and the class it forms with nearby ones."""
    found = simhash.classes(_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each, with checks of the fit."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit(vectors)
    whitened = stage(whitening.whiten(vectors, model, keep=["vec_id"]), "whitened")
    error = whitening.identity_error(whitened, model)
    each = whitened.select("vec_id", "whitened.deviation", F.posexplode("whitened.components").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
