"""Daily digest of Silver for readers in one time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.text import nfc
from newslake.functions.times import utc_date, utc_hour, wall_clock
from newslake.operators.enrich import with_title_keywords
from newslake.operators.marts import MEAN_DECIMALS


def daily_digest(silver: DataFrame, stop_words: list[str], zone: str, n: int = 10) -> DataFrame:
    """Per local date: articles, outlets, mean sentiment score, the hour with
    most articles (the earliest on ties) and the ``n`` keywords that most
    titles have. Words with accents count, however the accents are encoded."""
    local = wall_clock("published_at", zone)
    rows = silver.where(F.col("published_at").isNotNull()).select(
        utc_date(local).alias("local_date"), utc_hour(local).alias("hour"), "source_name", "sentiment_score", nfc("title").alias("title"))
    hours = rows.groupBy("local_date", "hour").agg(F.count("*").alias("rows"))
    busiest = hours.groupBy("local_date").agg(F.max_by("hour", F.struct("rows", -F.col("hour"))).alias("busiest_hour"))
    days = rows.groupBy("local_date").agg(
        F.count("*").alias("articles"), F.countDistinct("source_name").alias("sources"),
        F.round(F.avg(F.col("sentiment_score").cast("double")), MEAN_DECIMALS).alias("mean_score"))

    words = with_title_keywords(rows, stop_words, accents=True).select("local_date", F.explode("top_keywords").alias("keyword"))
    words = words.groupBy("local_date", "keyword").agg(F.count("*").alias("rows"))
    rank = F.row_number().over(Window.partitionBy("local_date").orderBy(F.desc("rows"), "keyword"))
    top = words.withColumn("rank", rank).where(F.col("rank") <= n).groupBy("local_date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "keyword"))), lambda w: w["keyword"]).alias("trending"))
    trending = F.coalesce("trending", F.array().cast("array<string>")).alias("trending")
    return days.join(busiest, "local_date").join(top, "local_date", "left").select(
        "local_date", "articles", "sources", "mean_score", "busiest_hour", trending)
