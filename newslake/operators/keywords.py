"""Keyword analytics over Silver ``top_keywords``.

Every report explodes the (at most five) keywords of each article and
aggregates; the aggregates run partially before the shuffle, so a keyword
found in a third of all articles costs no more than a rare one. Windows only
ever run over already aggregated rows (one per keyword and day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.times import utc_date
from newslake.functions.text import word_tokens


def keyword_rows(silver: DataFrame, *extra: str) -> DataFrame:
    """One row per (article, distinct keyword of its ``top_keywords``)."""
    return silver.select(*extra, F.explode(F.array_distinct(F.col("top_keywords"))).alias("keyword"))


def top_keywords_overall(silver: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` keywords found in most articles (exact counts; a top-k
    without a full sort)."""
    counts = keyword_rows(silver).groupBy("keyword").agg(F.count(F.lit(1)).alias("articles"))
    return counts.orderBy(F.col("articles").desc(), F.col("keyword")).limit(n)


def keyword_trends_daily(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent keywords of each UTC publication day."""
    daily = (
        keyword_rows(silver.where(F.col("published_at").isNotNull()), "published_at")
        .groupBy(utc_date(F.col("published_at")).alias("pub_date"), "keyword")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    w = Window.partitionBy("pub_date").orderBy(F.col("articles").desc(), F.col("keyword"))
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("pub_date", "rank", "keyword", "articles")
    )


def keyword_spikes(silver: DataFrame, min_articles: int = 5, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Keyword-days whose article count reaches ``factor`` times the mean of
    the previous ``days`` days (days without articles count as 0)."""
    daily = (
        keyword_rows(silver.where(F.col("published_at").isNotNull()), "published_at")
        .groupBy(utc_date(F.col("published_at")).alias("pub_date"), "keyword")
        .agg(F.count(F.lit(1)).alias("articles"))
        .withColumn("__day", F.unix_date(F.col("pub_date")))
    )
    w = Window.partitionBy("keyword").orderBy("__day").rangeBetween(-days, -1)
    return (
        daily.withColumn("baseline", F.coalesce(F.sum("articles").over(w), F.lit(0)) / F.lit(float(days)))
        .where((F.col("articles") >= min_articles) & (F.col("articles") >= F.col("baseline") * factor))
        .select("pub_date", "keyword", "articles", "baseline")
    )


def keyword_sentiment(silver: DataFrame, min_articles: int = 20) -> DataFrame:
    """Mean score and share of positive articles per frequent keyword."""
    return (
        keyword_rows(silver, "sentiment_score", "sentiment_label")
        .groupBy("keyword")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"),
            F.avg(F.when(F.col("sentiment_label") == "Positivo", 1.0).otherwise(0.0)).alias("positive_share"),
        )
        .where(F.col("articles") >= min_articles)
    )


def keyword_pairs(keywords: Column) -> Column:
    """Every unordered pair of distinct keywords of one article, as
    ``struct(a, b)`` with ``a < b``; at most ten pairs for five keywords."""
    kw = F.array_sort(F.array_distinct(keywords))
    return F.flatten(
        F.transform(
            kw,
            lambda a, i: F.transform(
                F.slice(kw, i + 2, F.greatest(F.size(kw) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
            ),
        )
    )


def keyword_cooccurrence(silver: DataFrame, min_articles: int = 10) -> DataFrame:
    """Keyword pairs appearing together in at least ``min_articles`` articles."""
    return (
        silver.select(F.explode(keyword_pairs(F.col("top_keywords"))).alias("p"))
        .groupBy("p.keyword_a", "p.keyword_b")
        .agg(F.count(F.lit(1)).alias("articles"))
        .where(F.col("articles") >= min_articles)
    )


def lexicon_coverage(silver: DataFrame, polar: list[str] | DataFrame) -> DataFrame:
    """Per source: described articles and those with at least one polar word.

    ``polar`` is a bounded list of polar words (checked inline with a hash
    set) or, for a lexicon too large to inline, a DataFrame of ``word``s that
    the distinct description words are joined with.
    """
    described = silver.where(
        F.col("source_name").isNotNull() & F.col("description").isNotNull() & (F.col("description") != "")
    )
    if isinstance(polar, DataFrame):
        texts = described.select("description").distinct()
        hit_texts = (
            texts.select("description", F.explode(F.array_distinct(word_tokens(F.col("description")))).alias("word"))
            .join(polar.select("word").distinct(), "word", "left_semi")
            .select("description")
            .distinct()
            .withColumn("__hit", F.lit(True))
        )
        described = described.join(hit_texts, "description", "left")
        hit = F.coalesce(F.col("__hit"), F.lit(False))
    else:
        hit = F.exists(word_tokens(F.col("description")), lambda w: w.isin(polar)) if polar else F.lit(False)
    return (
        described.groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("described"), F.count_if(hit).alias("scored"))
        .withColumn("coverage", F.col("scored") / F.col("described"))
    )


def lexicon_gaps(silver: DataFrame, lexicon: DataFrame, stop_words: DataFrame, n: int = 100,
                 min_chars: int = 4) -> DataFrame:
    """The ``n`` description words (at least ``min_chars`` long) found in most
    articles that are neither lexicon nor stop words.

    Known words are removed with anti-joins, which Spark broadcasts or
    sort-merges by size, so neither list has to fit in an expression.
    """
    words = silver.select(F.explode(F.array_distinct(word_tokens(F.col("description")))).alias("word")).where(
        F.length("word") >= min_chars
    )
    known = lexicon.select("word").unionByName(stop_words.select("word")).distinct()
    counts = words.join(known, "word", "left_anti").groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    top = counts.orderBy(F.col("articles").desc(), F.col("word")).limit(n)
    w = Window.orderBy(F.col("articles").desc(), F.col("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "articles")
