"""Saved news-search responses: one row per returned article.

A response holds a ranked ``articles`` array; ``posexplode`` turns it into
one row per element with its 0-based rank, in parallel over responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.schemas import ARTICLE_FIELDS


def result_elements(responses: DataFrame, *extra: str) -> DataFrame:
    """Every element of every non-empty ``articles`` array of a non-error
    response, as ``response_id, position, a`` plus ``extra`` response columns."""
    return responses.where(F.col("status") != "error").select(
        "response_id", *extra, F.posexplode("articles").alias("position", "a")
    )


def unpack_responses(responses: DataFrame) -> DataFrame:
    """One row per returned article with its response, rank and fields as
    delivered (no trimming, re-casing or parsing)."""
    return result_elements(responses, "query_term", "totalResults").select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "query_term",
        F.col("totalResults").alias("total_results"),
        F.col("a.source.id").alias("source_id"),
        F.col("a.source.name").alias("source_name"),
        F.col("a.author").alias("author"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        F.col("a.publishedAt").alias("published_at_text"),
        F.col("a.content").alias("content"),
    )


def response_deliveries(responses: DataFrame) -> DataFrame:
    """Every element of every ``articles`` array as a Bronze row: a delivery
    stamped with the time of the request."""
    a = F.col("a")
    fields = [a[name].alias(name) for name in ARTICLE_FIELDS if name != "source"]
    source = F.when(a["source"].isNotNull(), F.struct(a["source"]["name"].alias("name"))).alias("source")
    found = responses.select(F.explode("articles").alias("a"), F.col("requested_at").alias("ingestion_tms"))
    return found.select(source, *fields, "ingestion_tms")


def article_json(article: str = "a") -> Column:
    """The article as one JSON object with every key present (NULL as null)."""
    a = F.col(article)
    obj = F.struct(
        F.when(a["source"].isNotNull(), F.struct(a["source"]["id"].alias("id"), a["source"]["name"].alias("name"))).alias("source"),
        a["author"].alias("author"),
        a["title"].alias("title"),
        a["description"].alias("description"),
        a["url"].alias("url"),
        a["publishedAt"].alias("publishedAt"),
        a["content"].alias("content"),
    )
    return F.to_json(obj, {"ignoreNullFields": "false"})


def landing_file_name(response_id: Column, position: Column, published_text: Column) -> Column:
    """``run=<response>/article_<rank>_<publishedAt>.json`` with ':' as '-';
    a NULL publication text is written as ``null``, unique by (response, rank)."""
    stamp = F.coalesce(F.replace(published_text, F.lit(":"), F.lit("-")), F.lit("null"))
    return F.format_string("run=%s/article_%s_%s.json", response_id.cast("string"), position.cast("string"), stamp)


def landing_records(responses: DataFrame) -> DataFrame:
    """``response_id, position, file_name, body`` for every returned article."""
    return result_elements(responses).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        landing_file_name(F.col("response_id"), F.col("position"), F.col("a.publishedAt")).alias("file_name"),
        article_json("a").alias("body"),
    )
