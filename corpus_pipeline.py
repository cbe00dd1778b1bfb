"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept. All but the last return documents with the columns
they came with. ``run`` writes each stage's result as Parquet in the shared
folder and reads it again for the next, so a lost executor costs at most part
of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm import jaccard, mixing, packing, secrets, toxicity
from newslake.sources.tables import read_table
from newslake.workspace import new_run_dir

# Probability from which a document is rejected as toxic.
TOXIC = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, finds toxic."""
    weights = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.scored(docs, weights, into="__toxicity").where(F.col("__toxicity") < TOXIC).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mask and, where there is a column
    ``n_chars``, bring it up to date."""
    found = secrets.with_secrets(docs, secrets.character_weights(secrets.labelled_strings(docs)), into="__secrets")
    masked = found.withColumn("text", secrets.masked(F.col("text"), F.col("__secrets")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("__secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.repeated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences: one row for each piece."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
