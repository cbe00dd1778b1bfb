"""Per-outlet reports: daily sentiment, anomalies, bursts, rankings, facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.operators import asof, outlets
from newslake.plans import common
from newslake.plans.common import round4_sql, silver_reference_sql
from newslake.sources import tables


# DuckDB references for the outlet reports, over the same Silver snapshot.
_DAILY = """,
daily AS (
  SELECT source_name, CAST(published_at AS DATE) AS pub_date, count(*) AS articles,
    sum(CAST(sentiment_score AS DOUBLE)) AS s, sum(CAST(sentiment_score AS DOUBLE) * CAST(sentiment_score AS DOUBLE)) AS q
  FROM silver WHERE source_name IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
)"""

SENTIMENT_DAILY_BY_SOURCE_SQL = silver_reference_sql(["source_name", "published_at", "sentiment_score"]) + _DAILY + f""",
rolled AS (
  SELECT *, sum(articles) OVER w AS rolling_articles, sum(s) OVER w AS rolling_s FROM daily
  WINDOW w AS (PARTITION BY source_name ORDER BY pub_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT source_name, pub_date, articles, {round4_sql("s / articles")} AS mean_score,
  CAST(rolling_articles AS BIGINT) AS rolling_articles, {round4_sql("rolling_s / rolling_articles")} AS rolling_mean_score
FROM rolled
"""

SENTIMENT_ANOMALIES_SQL = silver_reference_sql(["source_name", "published_at", "sentiment_score"]) + _DAILY + """,
based AS (
  SELECT *, sum(articles) OVER w AS nb, sum(s) OVER w AS sb, sum(q) OVER w AS qb FROM daily
  WINDOW w AS (PARTITION BY source_name ORDER BY pub_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT source_name, pub_date, articles, s / articles AS day_mean, sb / nb AS baseline_mean,
  sqrt(greatest(qb / nb - (sb / nb) * (sb / nb), 0.0)) AS baseline_sd
FROM based
WHERE articles >= 5 AND nb >= 30
  AND abs(s / articles - sb / nb) > 3 * sqrt(greatest(qb / nb - (sb / nb) * (sb / nb), 0.0))
"""

TOP_SOURCES_PER_HOUR_SQL = silver_reference_sql(["source_name", "published_hour"]) + """,
counts AS (
  SELECT published_hour, source_name, count(*) AS articles FROM silver
  WHERE source_name IS NOT NULL AND published_hour IS NOT NULL GROUP BY ALL
)
SELECT published_hour, CAST(rank AS INTEGER) AS rank, source_name, articles FROM (
  SELECT *, row_number() OVER (PARTITION BY published_hour ORDER BY articles DESC, source_name) AS rank FROM counts
) WHERE rank <= 3
"""

ARTICLE_FACT_SQL = silver_reference_sql(
    ["url", "source_name", "published_at", "published_hour", "sentiment_label", "sentiment_score", "char_count",
     "latency_seconds"]
) + """
SELECT s.url, r.source_key, CAST(strftime(s.published_at, '%Y%m%d') AS INTEGER) AS date_key, s.published_hour,
  s.sentiment_label, s.sentiment_score, s.char_count, s.latency_seconds
FROM silver s LEFT JOIN news_sources r ON r.name = s.source_name
"""

SENTIMENT_BY_CATEGORY_SQL = silver_reference_sql(["source_name", "sentiment_label", "sentiment_score"]) + f"""
SELECT r.category, s.sentiment_label, count(*) AS articles,
  {round4_sql("avg(CAST(s.sentiment_score AS DOUBLE))")} AS mean_score
FROM silver s LEFT JOIN news_sources r ON r.name = s.source_name
GROUP BY r.category, s.sentiment_label
"""

# White space as Java's Unicode \s: controls 9-13, U+0085 and separators.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

AUTHOR_ACTIVITY_SQL = silver_reference_sql(["source_name", "author", "published_at"]) + f"""
SELECT source_name, author, count(*) AS articles, min(published_at) AS first_published,
  max(published_at) AS last_published
FROM silver WHERE author IS NOT NULL AND NOT regexp_full_match(author, '{_WS}*')
GROUP BY source_name, author
"""

PUBLICATION_BURSTS_SQL = silver_reference_sql(["source_name", "published_at"]) + """,
times AS (
  SELECT source_name, published_at, count(*) AS n FROM silver
  WHERE source_name IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(published_at) OVER w IS NULL
                   OR published_at >= lag(published_at) OVER w + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS start
  FROM times WINDOW w AS (PARTITION BY source_name ORDER BY published_at)
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY source_name ORDER BY published_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM marked
)
SELECT source_name, min(published_at) AS burst_start, max(published_at) + INTERVAL 30 MINUTES AS burst_end,
  sum(n) AS articles
FROM numbered GROUP BY source_name, burst HAVING sum(n) >= 5
"""

SYNDICATED_COPIES_SQL = silver_reference_sql(["url", "title", "source_name"]) + f""",
normed AS (
  SELECT url, source_name,
    regexp_replace(regexp_replace(
      CASE WHEN source_name IS NOT NULL AND ends_with(lower(title), ' - ' || lower(source_name))
           THEN left(lower(title), length(lower(title)) - length(' - ' || lower(source_name)))
           ELSE lower(title) END,
      '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS norm_title
  FROM silver WHERE url IS NOT NULL AND title IS NOT NULL
)
SELECT norm_title, count(*) AS articles, count(DISTINCT source_name) AS sources, list_sort(list(DISTINCT url)) AS urls
FROM normed GROUP BY norm_title
HAVING count(DISTINCT url) >= 2 AND count(DISTINCT source_name) >= 2
"""


def sentiment_daily_by_source(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Daily articles and sentiment per outlet with seven-day rolling figures."""
    return outlets.sentiment_daily_by_source(
        common.silver(spark, tables_dir, ["source_name", "published_at", "sentiment_score"], silver=silver)
    )


def sentiment_anomalies(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Outlet-days whose sentiment departs from the previous 28 days."""
    return outlets.sentiment_anomalies(
        common.silver(spark, tables_dir, ["source_name", "published_at", "sentiment_score"], silver=silver)
    )


def top_sources_per_hour(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The three outlets publishing most in each hour of the day."""
    return outlets.top_sources_per_hour(common.silver(spark, tables_dir, ["source_name", "published_hour"], silver=silver))


def article_fact(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Star-schema fact table keyed to the outlet registry, date and hour."""
    cols = ["url", "source_name", "published_at", "published_hour", "sentiment_label", "sentiment_score",
            "char_count", "latency_seconds"]
    return outlets.article_fact(
        common.silver(spark, tables_dir, cols, silver=silver), tables.read_table(spark, tables_dir, "news_sources")
    )


def sentiment_by_category(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Articles and mean sentiment per outlet category and label."""
    return outlets.sentiment_by_category(
        common.silver(spark, tables_dir, ["source_name", "sentiment_label", "sentiment_score"], silver=silver),
        tables.read_table(spark, tables_dir, "news_sources"),
    )


def author_activity(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Articles and publication span per author and outlet."""
    return outlets.author_activity(common.silver(spark, tables_dir, ["source_name", "author", "published_at"], silver=silver))


def publication_bursts(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Runs of an outlet's articles under thirty minutes apart."""
    return outlets.publication_bursts(common.silver(spark, tables_dir, ["source_name", "published_at"], silver=silver))


def syndicated_copies(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Headlines published under several urls by several outlets."""
    return outlets.syndicated_copies(common.silver(spark, tables_dir, ["url", "title", "source_name"], silver=silver))


MONTHLY_RESTATEMENT_SQL = silver_reference_sql(["url", "published_at", "source_name", "sentiment_score", "ingestion_tms"], dedupe=False) + f""",
states AS (
  SELECT strftime(published_at, '%Y-%m') AS pub_month,
    first({{'name': source_name, 'score': sentiment_score}} ORDER BY ingestion_tms DESC, source_name DESC NULLS LAST, sentiment_score DESC)
      FILTER (WHERE ingestion_tms < date_trunc('month', published_at) + INTERVAL 1 MONTH) AS before,
    first({{'name': source_name, 'score': sentiment_score}} ORDER BY ingestion_tms DESC, source_name DESC NULLS LAST, sentiment_score DESC) AS now
  FROM silver WHERE url IS NOT NULL AND published_at IS NOT NULL GROUP BY url, published_at
),
counted AS (
  SELECT before.name AS source_name, pub_month, true AS at_end, before.score AS score FROM states
  UNION ALL SELECT now.name, pub_month, false, now.score FROM states
)
SELECT source_name, pub_month, count(*) FILTER (WHERE at_end) AS first_articles,
  {round4_sql("avg(CAST(score AS DOUBLE)) FILTER (WHERE at_end)")} AS first_mean_score,
  count(*) FILTER (WHERE NOT at_end) AS articles, {round4_sql("avg(CAST(score AS DOUBLE)) FILTER (WHERE NOT at_end)")} AS mean_score
FROM counted WHERE source_name IS NOT NULL GROUP BY source_name, pub_month
"""


def monthly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each outlet's monthly figures have moved since the end of the month."""
    return asof.monthly_restatement(common.bronze(spark, tables_dir), common.lexicon(spark, tables_dir))
