"""The operators with production settings, over a folder of tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import (decontamination, language, lexical, mixing, neighbours, redaction, repeats, secrets,
                           sharding, simhash, text_quality, token_counts, toxicity, whitening)
from aislewise.llm.staging import written


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    return decontamination.find_benchmark_items(_table(spark, source_dir, "documents"),
                                                _table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = _table(spark, source_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    held_out = docs.select("text", "doc_id", (_fold(4) == 2).alias("held_out"))
    found = language.identify_languages(held_out.select(F.struct("doc_id", "held_out").alias("row"), "text"),
                                        model, "row")
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "lang_spans")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, without their values."""
    return secrets.secret_digest(secrets.scan_secrets(_table(spark, source_dir, "documents")))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated 200-byte passages takes from every document."""
    cut = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fitted_toxicity(spark: SparkSession, source_dir: str) -> dict[str, np.ndarray]:
    """The toxicity model learned from four fifths of the labels."""
    return toxicity.fit_toxicity(_table(spark, source_dir, "documents"),
                                 _table(spark, source_dir, "labels").where(_fold(5) != 0))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    score = toxicity.toxicity_column(F.col("text"), fitted_toxicity(spark, source_dir))
    return _table(spark, source_dir, "documents").select(
        "doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts_after_redaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document before and after masking personal data."""
    return token_counts.count_after_edits(redaction.with_redactions(_table(spark, source_dir, "documents")))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every document enters a mixture with at most two passes over a source."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "source", mixing.token_estimate(F.col("text")).alias("n_tokens"))
    return mixing.mix_sources(docs)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents in 16 contiguous shards of nearly equal size."""
    return sharding.shard_positions(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings along the 32 directions in which they vary most, each of unit variance.

    Entries are first rounded down to whole 64ths, so that sums and each vector's squared distance
    from the mean are exact; a distance that no long can hold is null.
    """
    vectors = _table(spark, source_dir, "embeddings").where(whitening.complete(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    model = whitening.fit_whitening(vectors, "x")
    error = whitening.identity_error(vectors, "x", model)
    sums = F.array(*map(F.lit, model.sums.tolist())).cast("array<bigint>")
    far = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count), x), s))
    squares = F.aggregate(far, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*map(F.lit, (model.variances / model.total).tolist())).cast("array<double>")
    rows = vectors.select("vec_id", squares.alias("deviation"), whitening.whiten(F.col("x"), model).alias("places"))
    return rows.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.count).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    docs = _table(spark, source_dir, "documents")
    model = text_quality.fit_quality(docs, _table(spark, source_dir, "labels").where(_fold(3) != 1))
    score = text_quality.quality_column(F.col("text"), model)
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each item of the benchmark."""
    docs = _table(spark, source_dir, "documents")
    return lexical.search(docs, _table(spark, source_dir, "benchmark"), written(lexical.build_index(docs), "lexical"))
