"""Tables published by name from a stored Silver table, and reports over them.

Nothing here reads Bronze. Each publication replaces the tables of the one
before as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.times import utc_date
from newslake.operators.outlets import article_fact
from newslake.plans import gold, keywords, outlets, quality
from newslake.plans.common import round4_sql, silver_reference_sql
from newslake.sources.tables import read_table
from newslake.streaming.tables import NamedTable

# Reports published from Silver, and the column that counts their articles
# (None: one article a row).
REPORTS = {
    "sentiment_by_source": (gold.sentiment_by_source, "total_artigos"),
    "sentiment_by_time": (gold.sentiment_by_time, "total_artigos_por_hora"),
    "source_by_hour": (gold.source_by_hour, "total_artigos_combinados"),
    "dashboard_view": (gold.dashboard_view, None),
    "sentiment_daily_by_source": (outlets.sentiment_daily_by_source, "articles"),
    "keyword_trends_daily": (keywords.keyword_trends_daily, "articles"),
    "latency_stats_by_source": (quality.latency_stats_by_source, "articles"),
}

# Every outlet with every month that has a date, whether it published or not.
MONTHLY_OUTLETS_SQL = """
WITH grid AS (
  SELECT source_key, name, explode(months) AS pub_month
  FROM (SELECT source_key, name, (SELECT collect_set(pub_month) FROM {database}.dim_date) AS months FROM {database}.dim_source)
),
facts AS (
  SELECT f.source_key, d.pub_month, count(*) AS articles, count(DISTINCT f.date_key) AS active_days,
    round(avg(CAST(f.sentiment_score AS DOUBLE)), 4) AS mean_score
  FROM {database}.fact_article f JOIN {database}.dim_date d ON d.date_key = f.date_key
  WHERE f.source_key IS NOT NULL
  GROUP BY f.source_key, d.pub_month
)
SELECT g.source_key, g.name, g.pub_month, coalesce(f.articles, 0) AS articles, coalesce(f.active_days, 0) AS active_days, f.mean_score
FROM grid g LEFT JOIN facts f ON f.source_key = g.source_key AND f.pub_month = g.pub_month
"""

# DuckDB statement of the same report, straight from the source tables.
STAR_SCHEMA_REPORT_SQL = silver_reference_sql(["source_name", "published_at", "sentiment_score"]) + f""",
months AS (SELECT DISTINCT strftime(published_at, '%Y-%m') AS pub_month FROM silver WHERE published_at IS NOT NULL)
SELECT r.source_key, r.name, m.pub_month, count(s.published_at) AS articles,
  count(DISTINCT CAST(s.published_at AS DATE)) AS active_days, {round4_sql("avg(CAST(s.sentiment_score AS DOUBLE))")} AS mean_score
FROM news_sources r CROSS JOIN months m
LEFT JOIN silver s ON s.source_name = r.name AND strftime(s.published_at, '%Y-%m') = m.pub_month
GROUP BY ALL
"""


def publish_star_schema(spark: SparkSession, tables_dir: str, silver: str, database: str, root: str) -> None:
    """Publish ``fact_article``, ``dim_source`` and ``dim_date`` in ``database``
    from the stored table ``silver`` and the outlet registry. Their files lie
    under ``root``."""
    rows, registry = spark.table(silver), read_table(spark, tables_dir, "news_sources")
    day = utc_date("published_at")
    dates = rows.where(F.col("published_at").isNotNull()).select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"), F.date_format(day, "yyyy-MM").alias("pub_month")).distinct()
    for name, table in {"fact_article": article_fact(rows, registry), "dim_source": registry, "dim_date": dates}.items():
        NamedTable(spark, f"{database}.{name}", f"{root}/{name}").publish(table)


def monthly_outlets(spark: SparkSession, database: str) -> DataFrame:
    """Articles, active days and mean score of every outlet in every month,
    silent ones included, from the star schema in ``database``."""
    return spark.sql(MONTHLY_OUTLETS_SQL.format(database=database))


def publish_reports(spark: SparkSession, tables_dir: str, silver: str, database: str, root: str) -> DataFrame:
    """Publish each of ``REPORTS`` in ``database`` from the stored table
    ``silver``; returns ``report, rows, articles`` for each."""
    sizes = []
    for name, (report, articles) in REPORTS.items():
        table = NamedTable(spark, f"{database}.{name}", f"{root}/{name}")
        rows = table.publish(report(spark, tables_dir, silver=silver))
        total = rows if articles is None else spark.table(table.name).agg(F.coalesce(F.sum(articles), F.lit(0))).first()[0]
        sizes.append((name, rows, total))
    return spark.createDataFrame(sizes, "report string, rows bigint, articles bigint")
