"""The corpus jobs over a table folder.

Each takes ``(spark, tables_dir)``, applies one operator with its usual
parameters to the whole table and returns one row per document, piece or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm import (
    jaccard, lattice, mixing, packing, passages, quality, resampling, secrets, sharding, simhash, spelling, topk, toxicity,
)
from newslake.llm.text import remainder
from newslake.sources.tables import read_table


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    m = F.col("mix")
    return mixed.select("doc_id", m.size.alias("size"), m.source_size.alias("source_size"), m.target.alias("target"),
                        (m.size * m.copies).alias("taken"), m.copies.alias("copies"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as 24 shuffled shards; return where each one went,
    and the shard it would have with one shard more."""
    shards, seed = 24, 29
    path = sharding.write_shards(read_table(spark, tables_dir, "documents"), shards=shards, seed=seed)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id", sharding.stored_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on three quarters of the labels."""
    held_out = remainder(F.col("doc_id"), 4) == 2
    docs = read_table(spark, tables_dir, "documents")
    weights = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.scored(docs, weights, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, by fixed patterns and character models."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.with_secrets(docs, secrets.character_weights(secrets.labelled_strings(docs)))
    kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", kind(0).alias("n_assign"), kind(1).alias("n_access"), kind(2).alias("n_hex"),
        F.sha2(secrets.joined(base).cast("binary"), 256).alias("base_sha256"), secrets.joined(F.col("secrets")).alias("spans"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether its quality keeps it."""
    return quality.judged(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return topk.nearest(read_table(spark, tables_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under word and subword models
    learned from nine tenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder(F.col("doc_id"), 10) == 0)
    scored = lattice.scored(docs.withColumn("training", ~F.col("held_out")), "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of each document that occur elsewhere, nearly word for word."""
    return passages.repeated(read_table(spark, tables_dir, "documents"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the twentieth of the documents that is drawn to resemble the benchmark."""
    return resampling.importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near fingerprints."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every longer word, with a misspelling planted in
    about one word in 31 of each document."""
    return spelling.variants(read_table(spark, tables_dir, "documents"), every=31)
