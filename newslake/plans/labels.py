"""Editor-label jobs: consensus, agreement with the lexicon, learned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import asof, labels
from newslake.plans import common
from newslake.plans.common import silver_reference_sql
from newslake.sources import tables

# DuckDB reference: per labelled url, agreement of its annotators.
EDITOR_LABEL_CONSENSUS_SQL = """
SELECT url, count(*) AS labels, count(DISTINCT annotator_id) AS annotators,
  min(label) = max(label) AS agreed,
  CASE WHEN min(label) = max(label) THEN min(label) END AS consensus
FROM editor_labels GROUP BY url
"""

SENTIMENT_LABEL_AGREEMENT_SQL = silver_reference_sql(["url", "sentiment_label"]) + """
SELECT l.label AS editor_label, s.sentiment_label AS lexicon_label, count(*) AS pairs
FROM editor_labels l JOIN silver s ON s.url = l.url GROUP BY l.label, s.sentiment_label
"""

MODEL_COLUMNS = ["url", "published_at", "description", "sentiment_score", "sentiment_label"]


def editor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "editor_labels")


def editor_label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled url, whether its annotators agree and on what."""
    return labels.label_consensus(editor_labels(spark, tables_dir))


def sentiment_label_agreement(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Confusion matrix of editor labels against lexicon labels."""
    return labels.label_agreement(
        common.silver(spark, tables_dir, ["url", "sentiment_label"], silver=silver), editor_labels(spark, tables_dir)
    )


def sentiment_model(
    spark: SparkSession, tables_dir: str, training_labels: DataFrame | None = None, silver: str | None = None,
) -> DataFrame:
    """Learn a classifier from editor labels (all of them unless
    ``training_labels`` is given) and label every described Silver article."""
    lab = training_labels if training_labels is not None else editor_labels(spark, tables_dir)
    return labels.sentiment_model(common.silver(spark, tables_dir, MODEL_COLUMNS, silver=silver), lab)


ML_FEATURE_TABLE_SQL = silver_reference_sql(
    ["url", "published_at", "source_name", "author", "description", "sentiment_score", "ingestion_tms"], dedupe=False) + """,
keyed AS (SELECT * FROM silver WHERE url IS NOT NULL AND published_at IS NOT NULL),
versions AS (
  SELECT *, lead(ingestion_tms) OVER (PARTITION BY url, published_at ORDER BY ingestion_tms) AS replaced
  FROM (SELECT * FROM keyed QUALIFY row_number() OVER (
    PARTITION BY url, published_at, ingestion_tms
    ORDER BY sha256(to_json({'source_name': source_name, 'author': author, 'description': description}))) = 1)
),
labelled AS (
  SELECT k.*, l.label FROM keyed k
  JOIN (SELECT url, min(label) AS label FROM editor_labels GROUP BY url HAVING min(label) = max(label)) l USING (url)
  QUALIFY row_number() OVER (PARTITION BY url, published_at
    ORDER BY ingestion_tms DESC, source_name DESC NULLS LAST, author DESC NULLS LAST) = 1
)
SELECT a.url, a.published_at, a.label, count(h.url) AS source_articles, avg(CAST(h.sentiment_score AS DOUBLE)) AS source_mean_score,
  count(*) FILTER (WHERE h.author = a.author) AS author_articles
FROM labelled a LEFT JOIN versions h
  ON h.source_name = a.source_name AND h.published_at < a.published_at AND h.published_at >= a.published_at - INTERVAL 28 DAY
  AND h.ingestion_tms < a.published_at AND (h.replaced IS NULL OR h.replaced >= a.published_at)
GROUP BY a.url, a.published_at, a.label
"""


def ml_feature_table(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Articles on whose sentiment the editors agree, with their outlet's recent
    history as known at publication, so that nothing leaks from the future."""
    consensus = editor_label_consensus(spark, tables_dir).select("url", F.col("consensus").alias("label"))
    articles = common.silver(spark, tables_dir, ["url", "published_at", "source_name", "author"], silver=silver)
    labelled = articles.where(F.col("published_at").isNotNull()).join(consensus.where(F.col("label").isNotNull()), "url")
    return asof.feature_table(labelled, common.bronze(spark, tables_dir), common.lexicon(spark, tables_dir))
