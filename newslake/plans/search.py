"""Search-response jobs: unpacking, landing, searching and response health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.text import contains_word
from newslake.operators.relevance import rank_by_relevance
from newslake.plans import common
from newslake.plans.common import silver_reference_sql
from newslake.schemas import ARTICLE, ARTICLE_FIELDS
from newslake.sources import files, search, tables
from newslake.workspace import new_run_dir

# Term and language of the example article search.
SEARCH_TERM = "nuvem"
SEARCH_LANGUAGE = "pt"

# Term and size of the newest-matches list the producer asks for.
NEWEST_TERM = "chip"
NEWEST_COUNT = 20


# DuckDB reference: request health per search term and language.
SEARCH_RESPONSE_HEALTH_SQL = """
SELECT query_term, language, count(*) AS responses,
  count(*) FILTER (WHERE status = 'error') AS errors,
  list_sort(coalesce(list(DISTINCT code) FILTER (WHERE status = 'error' AND code IS NOT NULL), [])) AS error_codes,
  count(*) FILTER (WHERE status = 'ok' AND (articles IS NULL OR len(articles) = 0)) AS empty_pages,
  CAST(coalesce(sum(len(articles)), 0) AS BIGINT) AS articles,
  max(totalResults) AS max_total_results
FROM search_responses GROUP BY query_term, language
"""


# DuckDB references for the search-response jobs.
_ELEMENTS = """
  SELECT response_id, query_term, totalResults, language, requested_at, unnest(articles) AS a,
    unnest(range(0, len(articles))) AS position
  FROM search_responses WHERE status <> 'error'
"""

UNPACK_SEARCH_RESPONSES_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position, query_term, totalResults AS total_results,
  a.source.id AS source_id, a.source.name AS source_name, a.author, a.title, a.description, a.url,
  a.publishedAt AS published_at_text, a.content
FROM ({_ELEMENTS})
"""

_HAS_TERM = "list_contains(regexp_extract_all(lower({}), '[\\p{{L}}\\p{{N}}_]+'), '{}')"

SEARCH_ARTICLES_SQL = f"""
SELECT a.url AS url,
  first(a.title ORDER BY response_id, position) AS title,
  first(a.source.name ORDER BY response_id, position) AS source_name,
  first(a.publishedAt ORDER BY response_id, position) AS published_at_text,
  count(DISTINCT response_id) AS responses
FROM ({_ELEMENTS})
WHERE language = '{SEARCH_LANGUAGE}' AND a.url IS NOT NULL
  AND ({_HAS_TERM.format("a.title", SEARCH_TERM)} OR {_HAS_TERM.format("a.description", SEARCH_TERM)}
       OR {_HAS_TERM.format("a.content", SEARCH_TERM)})
GROUP BY a.url
"""

NEWEST_MATCHES_SQL = silver_reference_sql(["url", "published_at", "title", "description", "source_name"]) + f"""
SELECT CAST(row_number() OVER (ORDER BY published_at DESC, url) AS INTEGER) AS rank, url, published_at, title,
  source_name
FROM silver
WHERE url IS NOT NULL AND published_at IS NOT NULL
  AND (coalesce({_HAS_TERM.format("title", NEWEST_TERM)}, false)
       OR coalesce({_HAS_TERM.format("description", NEWEST_TERM)}, false))
ORDER BY published_at DESC, url LIMIT {NEWEST_COUNT}
"""

SEARCH_RESULT_OVERLAP_SQL = """
WITH e AS (
  SELECT response_id, query_term, requested_at, unnest(articles) AS a, unnest(range(0, len(articles))) AS position
  FROM search_responses
)
SELECT a.url AS url, count(DISTINCT response_id) AS responses, list_sort(list(DISTINCT query_term)) AS query_terms,
  (min(requested_at) AT TIME ZONE 'UTC') AS first_seen, CAST(min(position) AS INTEGER) AS best_position
FROM e WHERE a.url IS NOT NULL GROUP BY a.url HAVING count(DISTINCT response_id) >= 2
"""


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "search_responses")


def unpack_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per article returned by a saved search response, with its rank."""
    return search.unpack_responses(responses(spark, tables_dir))


def land_articles_json(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Write every returned article as one JSON line into the landing folder
    and return what was written. Existing landing files are left in place."""
    records = search.landing_records(responses(spark, tables_dir))
    target = landing_dir or f"{new_run_dir(spark, 'landing')}/landing"
    files.write_named_files(records, target, "file_name", "body")
    return records


def search_articles(
    spark: SparkSession, tables_dir: str, term: str = SEARCH_TERM, language: str = SEARCH_LANGUAGE
) -> DataFrame:
    """Distinct urls returned for ``language`` whose title, description or
    content holds ``term`` as a whole word, with how many responses matched."""
    elems = search.result_elements(responses(spark, tables_dir).where(F.col("language") == language))
    a = F.col("a")
    matched = elems.where(
        a["url"].isNotNull()
        & (contains_word(a["title"], term) | contains_word(a["description"], term) | contains_word(a["content"], term))
    )
    first = F.struct(
        a["title"].alias("title"), a["source"]["name"].alias("source_name"), a["publishedAt"].alias("published_at_text")
    )
    return (
        matched.groupBy(a["url"].alias("url"))
        .agg(
            F.min_by(first, F.struct("response_id", "position")).alias("__first"),
            F.count_distinct("response_id").alias("responses"),
        )
        .select("url", "__first.title", "__first.source_name", "__first.published_at_text", "responses")
    )


def newest_matches(
    spark: SparkSession, tables_dir: str, term: str = NEWEST_TERM, n: int = NEWEST_COUNT, silver: str | None = None,
) -> DataFrame:
    """The ``n`` newest Silver articles whose title or description holds ``term``."""
    s = common.silver(spark, tables_dir, ["url", "published_at", "title", "description", "source_name"], silver=silver)
    order = [F.col("published_at").desc(), F.col("url").asc()]
    top = (
        s.where(
            F.col("url").isNotNull()
            & F.col("published_at").isNotNull()
            & (contains_word(F.col("title"), term) | contains_word(F.col("description"), term))
        )
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "url",
        "published_at",
        "title",
        "source_name",
    )


def search_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term and language: failures, empty pages, articles returned."""
    r = responses(spark, tables_dir)
    is_error = F.col("status") == "error"
    size = F.coalesce(F.size("articles"), F.lit(0))
    return r.groupBy("query_term", "language").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(is_error).alias("errors"),
        F.array_sort(F.collect_set(F.when(is_error, F.col("code")))).alias("error_codes"),
        F.count_if((F.col("status") == "ok") & (F.col("articles").isNull() | (size == 0))).alias("empty_pages"),
        F.sum(F.when(F.col("articles").isNotNull(), size).otherwise(0)).cast("bigint").alias("articles"),
        F.max("totalResults").alias("max_total_results"),
    )


def search_result_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls returned by two or more responses, with their terms and best rank."""
    r = responses(spark, tables_dir).select(
        "response_id", "query_term", "requested_at", F.posexplode("articles").alias("position", "a")
    )
    return (
        r.where(F.col("a.url").isNotNull())
        .groupBy(F.col("a.url").alias("url"))
        .agg(
            F.count_distinct("response_id").alias("responses"),
            F.array_sort(F.collect_set("query_term")).alias("query_terms"),
            F.min("requested_at").alias("first_seen"),
            F.min("position").cast("int").alias("best_position"),
        )
        .where(F.col("responses") >= 2)
    )


def json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Bronze article as JSON text keeping NULL fields, and whether it
    decodes back to the same seven values."""
    b = common.bronze(spark, tables_dir)
    article = F.struct(*[F.col(f) for f in ARTICLE_FIELDS])
    encoded = b.select(*ARTICLE_FIELDS, F.to_json(article, {"ignoreNullFields": "false"}).alias("json"))
    decoded = encoded.withColumn("__decoded", F.from_json(F.col("json"), ARTICLE))
    same = F.lit(True)
    for f in ARTICLE_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col("__decoded")[f])
    return decoded.select("json", F.coalesce(same, F.lit(False)).alias("same"))


SEARCH_RELEVANCE_SQL = silver_reference_sql(["url", "published_at", "title", "description", "content"]) + r""",
docs AS (
  SELECT url, published_at, regexp_extract_all(lower(concat_ws(' ', title, description, content)), '[\p{L}\p{N}_]+') AS words
  FROM silver WHERE url IS NOT NULL AND published_at IS NOT NULL
),
totals AS (SELECT count(*) AS articles, avg(len(words)) AS mean_length FROM docs),
asked AS (SELECT DISTINCT query_term, unnest(regexp_extract_all(lower(query_term), '[\p{L}\p{N}_]+')) AS word FROM search_responses),
found AS (
  SELECT url, published_at, length, word, count(*) AS f FROM (SELECT url, published_at, len(words) AS length, unnest(words) AS word FROM docs)
  WHERE word IN (SELECT word FROM asked) GROUP BY ALL
),
holders AS (SELECT word, count(*) AS n FROM found GROUP BY word),
scored AS (
  SELECT query_term, url, published_at,
    sum(ln(1 + (articles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)) AS score
  FROM asked JOIN found USING (word) JOIN holders USING (word), totals GROUP BY query_term, url, published_at
)
SELECT query_term, CAST(row_number() OVER (PARTITION BY query_term ORDER BY score DESC, published_at DESC, url) AS INTEGER) AS rank,
  url, published_at, score
FROM scored QUALIFY rank <= 20
"""


def search_relevance(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The 20 stored articles most relevant for each term the producer searches."""
    articles = common.silver(spark, tables_dir, ["url", "published_at", "title", "description", "content"], silver=silver)
    return rank_by_relevance(articles, responses(spark, tables_dir).select("query_term"))
