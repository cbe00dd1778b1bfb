"""Reading the input tables of a lakehouse folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Reads are lazy: callers select the
columns they need and Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.sentiment import Lexicon
from newslake.sources import storage

# Reference lists already loaded, by table files and load parameters. A
# table whose files change (name, size or modification time) is read again.
_loaded: dict[tuple, object] = {}


def _fingerprint(path: str) -> tuple:
    return storage.file_fingerprint(path)


def _cached(path: str, params: tuple, load):
    key = (path, _fingerprint(path), params)
    if key not in _loaded:
        _loaded[key] = load()
    return _loaded[key]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze deliveries: the article fields plus ``ingestion_tms``."""
    return read_table(spark, tables_dir, "raw_articles")


def stop_words(spark: SparkSession, tables_dir: str, lang: str | None = "pt") -> list[str]:
    """Stop words of one language (all languages when ``lang`` is None).

    The list is a fixed reference table of a few hundred words; it is inlined
    into keyword expressions.
    """
    def load() -> list[str]:
        df = read_table(spark, tables_dir, "stop_words")
        if lang is not None:
            df = df.where(F.col("lang") == lang)
        rows = df.select("word").where(F.col("word").isNotNull()).distinct().collect()
        return sorted(r["word"] for r in rows)

    return list(_cached(table_path(tables_dir, "stop_words"), ("stop_words", lang), load))


def lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The sentiment lexicon, a fixed reference table, inlined."""
    return _cached(
        table_path(tables_dir, "sentiment_lexicon"), ("lexicon",), lambda: Lexicon.from_table(lexicon_table(spark, tables_dir))
    )
