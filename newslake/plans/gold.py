"""Gold-layer jobs: the reporting marts and dashboard views over Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.times import parse_instant
from newslake.operators import marts
from newslake.operators.silver import silver_snapshot
from newslake.plans import common
from newslake.plans.common import round4_sql, silver_reference_sql
from newslake.streaming.gold import refresh_gold
from newslake.workspace import new_run_dir


# DuckDB references for the marts, over the same Silver snapshot.
SENTIMENT_BY_SOURCE_SQL = silver_reference_sql(["source_name", "sentiment_label", "sentiment_score"]) + f"""
SELECT source_name, sentiment_label, count(*) AS total_artigos,
  {round4_sql("avg(CAST(sentiment_score AS DOUBLE))")} AS media_sentimento_score
FROM silver WHERE source_name IS NOT NULL GROUP BY source_name, sentiment_label
"""

SENTIMENT_BY_TIME_SQL = silver_reference_sql(["published_day_of_week", "published_hour", "sentiment_score"]) + f"""
SELECT published_day_of_week, published_hour, count(*) AS total_artigos_por_hora,
  {round4_sql("avg(CAST(sentiment_score AS DOUBLE))")} AS media_sentimento_horario
FROM silver WHERE published_hour IS NOT NULL GROUP BY published_day_of_week, published_hour
"""

SOURCE_BY_HOUR_SQL = silver_reference_sql(["source_name", "published_hour", "sentiment_score"]) + f"""
SELECT source_name, published_hour, count(*) AS total_artigos_combinados,
  {round4_sql("avg(CAST(sentiment_score AS DOUBLE))")} AS media_sentimento_combinado
FROM silver WHERE published_hour IS NOT NULL GROUP BY source_name, published_hour
"""

DASHBOARD_VIEW_SQL = silver_reference_sql(
    ["title", "description", "url", "content", "source_name", "author", "published_at", "published_hour",
     "published_day_of_week", "sentiment_label", "sentiment_score", "top_keywords", "complexity_level",
     "char_count", "latency_seconds"]
) + """
SELECT title AS artigo_titulo, description AS artigo_descricao, url AS link_original,
  content AS artigo_conteudo_bruto, source_name AS fonte_nome, author AS autor,
  published_at AS data_publicacao, published_hour AS hora_publicacao,
  published_day_of_week AS dia_da_semana_cod, sentiment_label AS sentimento_rotulo,
  sentiment_score AS sentimento_score, top_keywords AS palavras_chave_top5,
  complexity_level AS tamanho_nivel, char_count AS tamanho_chars, latency_seconds AS atraso_ingestao_seg
FROM silver WHERE title IS NOT NULL
"""

SENTIMENT_BY_TIME_FILLED_SQL = silver_reference_sql(["published_day_of_week", "published_hour", "sentiment_score"]) + f""",
grid AS (
  SELECT CAST(d AS INTEGER) AS published_day_of_week, CAST(h AS INTEGER) AS published_hour
  FROM range(1, 8) t(d), range(0, 24) u(h)
),
cells AS (
  SELECT published_day_of_week, published_hour, count(*) AS articles,
    {round4_sql("avg(CAST(sentiment_score AS DOUBLE))")} AS mean_score
  FROM silver WHERE published_hour IS NOT NULL GROUP BY published_day_of_week, published_hour
)
SELECT g.published_day_of_week, g.published_hour, coalesce(c.articles, 0) AS articles, c.mean_score
FROM grid g LEFT JOIN cells c USING (published_day_of_week, published_hour)
"""


DASHBOARD_TOP5_SQL = DASHBOARD_VIEW_SQL.rsplit("SELECT title AS artigo_titulo", 1)[0] + """,
dashboard AS (
  SELECT title AS artigo_titulo, description AS artigo_descricao, url AS link_original,
    content AS artigo_conteudo_bruto, source_name AS fonte_nome, author AS autor,
    published_at AS data_publicacao, published_hour AS hora_publicacao,
    published_day_of_week AS dia_da_semana_cod, sentiment_label AS sentimento_rotulo,
    sentiment_score AS sentimento_score, top_keywords AS palavras_chave_top5,
    complexity_level AS tamanho_nivel, char_count AS tamanho_chars, latency_seconds AS atraso_ingestao_seg
  FROM silver WHERE title IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY data_publicacao DESC NULLS LAST, link_original ASC NULLS LAST,
    artigo_titulo ASC NULLS FIRST, artigo_descricao ASC NULLS FIRST, fonte_nome ASC NULLS FIRST,
    autor ASC NULLS FIRST, artigo_conteudo_bruto ASC NULLS FIRST, atraso_ingestao_seg ASC NULLS FIRST) AS INTEGER) AS rank,
  *
FROM dashboard
ORDER BY data_publicacao DESC NULLS LAST, link_original ASC NULLS LAST, artigo_titulo ASC NULLS FIRST,
  artigo_descricao ASC NULLS FIRST, fonte_nome ASC NULLS FIRST, autor ASC NULLS FIRST,
  artigo_conteudo_bruto ASC NULLS FIRST, atraso_ingestao_seg ASC NULLS FIRST
LIMIT 5
"""

LATEST_BY_SOURCE_SQL = silver_reference_sql(["source_name", "published_at", "url", "title", "sentiment_label"]) + """
SELECT source_name, CAST(rank AS INTEGER) AS rank, published_at, url, title, sentiment_label FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY published_at DESC, url ASC NULLS LAST,
                               title ASC NULLS FIRST, sentiment_label ASC NULLS FIRST) AS rank
  FROM silver WHERE source_name IS NOT NULL AND published_at IS NOT NULL
) WHERE rank <= 5
"""

GOLD_REFRESH_SQL = f"""
SELECT 'gold_sentiment_by_source' AS mart, count(*) AS rows FROM ({SENTIMENT_BY_SOURCE_SQL})
UNION ALL SELECT 'gold_sentiment_by_time', count(*) FROM ({SENTIMENT_BY_TIME_SQL})
UNION ALL SELECT 'gold_source_by_time', count(*) FROM ({SOURCE_BY_HOUR_SQL})
UNION ALL SELECT 'gold_final_dashboard_view', count(*) FROM ({DASHBOARD_VIEW_SQL})
"""


def sentiment_by_source(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """How many articles of each sentiment every source published, and their mean score."""
    return marts.sentiment_by_source(
        common.silver(spark, tables_dir, ["source_name", "sentiment_label", "sentiment_score"], silver=silver)
    )


def sentiment_by_time(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Article count and mean score per weekday and hour of publication."""
    return marts.sentiment_by_time(
        common.silver(spark, tables_dir, ["published_day_of_week", "published_hour", "sentiment_score"], silver=silver)
    )


def source_by_hour(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Article count and mean score per source and hour of publication."""
    return marts.source_by_hour(
        common.silver(spark, tables_dir, ["source_name", "published_hour", "sentiment_score"], silver=silver)
    )


def dashboard_view(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Every titled Silver article with dashboard column names."""
    return marts.dashboard_view(common.silver(spark, tables_dir, silver=silver))


def dashboard_top5(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The five most recently published dashboard articles, ranked.

    Their keys are found without bodies; only the deliveries of those keys are
    then deduped and enriched in full."""
    if silver is not None:
        return marts.dashboard_top5(marts.dashboard_view(common.silver(spark, tables_dir, silver=silver)))
    titled = common.silver(spark, tables_dir, ["url", "published_at", "title"]).where(F.col("title").isNotNull())
    order = [F.col("published_at").desc_nulls_last(), F.col("url").asc_nulls_last()]
    newest = titled.orderBy(*order).limit(5).select(F.col("url").alias("__url"), F.col("published_at").alias("__at"))
    same = F.col("url").eqNullSafe(F.col("__url")) & parse_instant("publishedAt").eqNullSafe(F.col("__at"))
    bronze = common.bronze(spark, tables_dir).join(F.broadcast(newest), same, "left_semi")
    rows = silver_snapshot(bronze, common.lexicon(spark, tables_dir), common.stop_words(spark, tables_dir))
    return marts.dashboard_top5(marts.dashboard_view(rows))


def sentiment_by_time_filled(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The complete weekday-by-hour sentiment grid, empty hours as zero."""
    return marts.sentiment_by_time_filled(
        common.silver(spark, tables_dir, ["published_day_of_week", "published_hour", "sentiment_score"], silver=silver)
    )


def latest_by_source(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The five newest articles of every source, for per-outlet panels."""
    return marts.latest_by_source(
        common.silver(spark, tables_dir, ["source_name", "published_at", "url", "title", "sentiment_label"], silver=silver)
    )


def gold_refresh(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Rebuild the four Gold tables from Silver in one run (skipped when
    Silver is empty) and report each table's row count."""
    run = new_run_dir(spark, "gold")
    common.silver(spark, tables_dir).write.parquet(f"{run}/silver")
    return refresh_gold(spark, spark.read.parquet(f"{run}/silver"), gold_root or f"{run}/gold")
