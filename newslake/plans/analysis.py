"""Analysis jobs: near-duplicates, stories, keyword centrality, outlet
similarity, topics and volume forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import similarity, trends
from newslake.operators.graph import pagerank
from newslake.operators.keywords import keyword_pairs
from newslake.plans import common

# First forecast day and horizon of the volume forecast.
FORECAST_START = dt.date(2025, 8, 18)
FORECAST_DAYS = 14


def near_duplicate_articles(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Pairs of different articles whose bodies share most five-word shingles."""
    return similarity.near_duplicates(common.silver(spark, tables_dir, ["url", "content"], silver=silver))


def story_clusters(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Stories: connected articles sharing four title keywords within a day."""
    return similarity.story_clusters(common.silver(spark, tables_dir, ["url", "published_at", "top_keywords"], silver=silver))


def keyword_story_timeline(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """When each story started and ended, and which outlets joined it in which order."""
    rows = common.silver(spark, tables_dir, ["url", "published_at", "source_name", "top_keywords"], silver=silver)
    return similarity.story_timeline(rows, similarity.story_clusters(rows))


def keyword_rank(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """PageRank of title keywords in their co-occurrence graph."""
    s = common.silver(spark, tables_dir, ["top_keywords"], silver=silver)
    nodes = s.select(F.explode(F.array_distinct("top_keywords")).alias("node")).distinct()
    pairs = (
        s.select(F.explode(keyword_pairs(F.col("top_keywords"))).alias("p"))
        .groupBy(F.col("p.keyword_a").alias("a"), F.col("p.keyword_b").alias("b"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )
    return pagerank(nodes, edges).select(F.col("node").alias("keyword"), "rank")


def source_similarity(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """For each active outlet, the five outlets with the most alike keywords."""
    return similarity.source_similarity(common.silver(spark, tables_dir, ["source_name", "top_keywords"], silver=silver))


def topic_clusters(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Topics learned from title and description words, one per article."""
    s = common.silver(spark, tables_dir, ["url", "published_at", "source_name", "title", "description"], silver=silver)
    return trends.topic_clusters(s, common.stop_words(spark, tables_dir))


def daily_volume_forecast(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Two-week daily article forecasts for the twenty largest outlets."""
    s = common.silver(spark, tables_dir, ["source_name", "published_at"], silver=silver)
    return trends.volume_forecast(s, FORECAST_START, FORECAST_DAYS)
