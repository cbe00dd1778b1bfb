"""Ranking articles by their relevance for search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.text import word_tokens
from newslake.operators.dedupe import has_key

# BM25: how soon repeats of a word stop counting, and how much length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# Up to so many words of search terms are sent to every task.
BROADCAST_WORDS = 100_000


def rank_by_relevance(articles: DataFrame, terms: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most relevant articles for each ``query_term`` by BM25 over the
    words of title, description and content, whatever their case.

    Articles without a full key, and those with none of a term's words, are
    left out. Ties go to the newer article, then to the lesser url. Only words
    that some term asks for leave the task that reads the article."""
    text = F.concat_ws("\n", "title", "description", "content")
    docs = articles.where(has_key(["url", "published_at"])).select("url", "published_at", word_tokens(text).alias("words"))
    docs = docs.withColumn("length", F.size("words"))
    totals = docs.agg(F.struct(F.count("*").alias("articles"), F.avg("length").alias("length"))).scalar()

    asked = terms.select("query_term").distinct().select("query_term", F.explode(F.array_distinct(word_tokens("query_term"))).alias("word"))
    wanted = asked.select("word").distinct()
    if wanted.count() <= BROADCAST_WORDS:
        wanted = F.broadcast(wanted)
    found = docs.select("url", "published_at", "length", F.explode("words").alias("word")).join(wanted, "word")
    found = found.groupBy("url", "published_at", "length", "word").agg(F.count("*").alias("times"))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))

    rarity = F.log(1 + (totals["articles"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / totals["length"])
    weights = asked.join(holders, "word").withColumn("rarity", rarity)
    weight = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)
    scored = found.join(weights, "word").withColumn("weight", weight)
    scored = scored.groupBy("query_term", "url", "published_at").agg(F.sum("weight").alias("score"))
    best_first = Window.partitionBy("query_term").orderBy(F.desc("score"), F.desc("published_at"), "url")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("query_term", "rank", "url", "published_at", "score")
