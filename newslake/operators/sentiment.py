"""Sentiment scoring of a text column.

The caller chooses the method by what it passes; both give the same results.
A ``Lexicon`` is evaluated as one native expression per row: no join, no
shuffle. A lexicon table of any size is scored with a join instead: the
distinct texts are exploded into words, joined to the lexicon (Spark picks
broadcast or sort-merge by its own size estimate), aggregated per text and
joined back, so no part of the lexicon passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.functions.sentiment import (
    HIT_WEIGHT,
    NEGATED_WEIGHT,
    Lexicon,
    sentiment_label,
    sentiment_parts,
    sentiment_score,
)
from newslake.functions.text import word_tokens


def with_sentiment(
    df: DataFrame,
    text_col: str,
    lexicon: Lexicon | DataFrame,
    score_col: str = "sentiment_score",
    label_col: str = "sentiment_label",
) -> DataFrame:
    """Add a FLOAT score and a label for ``text_col``; no row is removed."""
    if isinstance(lexicon, DataFrame):
        return _with_sentiment_joined(df, text_col, lexicon, score_col, label_col)
    text = F.col(text_col)
    parts = "__sentiment_parts"
    return (
        df.withColumn(parts, sentiment_parts(text, lexicon))
        .withColumns(
            {
                score_col: sentiment_score(text, F.col(parts)["m"], F.col(parts)["n"]),
                label_col: sentiment_label(text, F.col(parts)["m"], F.col(parts)["n"]),
            }
        )
        .drop(parts)
    )


def _with_sentiment_joined(
    df: DataFrame, text_col: str, lexicon: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    polar = lexicon.where(F.col("kind") == "polar").select(
        F.col("word"), F.coalesce(F.col("polarity").cast("bigint"), F.lit(0)).alias("polarity")
    )
    negators = (
        lexicon.where(F.col("kind") == "negator").select(F.col("word").alias("prev")).distinct()
        .withColumn("negated", F.lit(True))
    )
    texts = (
        df.select(F.col(text_col).alias("__text"))
        .where(F.col("__text").isNotNull() & (F.col("__text") != ""))
        .distinct()
        .withColumn("__words", word_tokens(F.col("__text")))
    )
    hits = (
        texts.select("__text", "__words", F.posexplode("__words").alias("pos", "word"))
        .withColumn("prev", F.get(F.col("__words"), F.col("pos") - 1))
        .join(polar, "word")
        .join(negators, "prev", "left")
        .groupBy("__text")
        .agg(
            F.sum(
                F.col("polarity")
                * F.when(F.col("negated"), F.lit(NEGATED_WEIGHT)).otherwise(F.lit(HIT_WEIGHT))
            ).alias("__m"),
            F.count(F.lit(1)).alias("__n"),
        )
    )
    text = F.col(text_col)
    return (
        df.join(hits, df[text_col] == hits["__text"], "left")
        .withColumns(
            {
                score_col: sentiment_score(text, F.col("__m"), F.col("__n")),
                label_col: sentiment_label(text, F.col("__m"), F.col("__n")),
            }
        )
        .drop("__text", "__m", "__n")
    )
