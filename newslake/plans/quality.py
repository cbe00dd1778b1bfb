"""Data-quality, delivery and latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.text import clean_headline
from newslake.functions.times import parse_instant, utc_date
from newslake.operators import drift, history, quality
from newslake.operators.silver import silver_snapshot
from newslake.plans import common
from newslake.plans.common import PUBLISHED_AT_SQL, silver_reference_sql
from newslake.schemas import ARTICLE
from newslake.sources import tables
from newslake.workspace import new_run_dir

# A body cut by the search service ends in " [+N chars]"; the text before it
# may end in one ellipsis character that the service added.
TRUNCATION_MARKER = r"(?s)^(.*) \[\+(\d+) chars\]$"
ELLIPSIS = "…"

# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01

# Quantiles of the latency monitor and the accuracy of their sketch.
LATENCY_QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


_LATENCY_SQL = f"date_diff('second', ({PUBLISHED_AT_SQL}), ingestion_tms)"

# DuckDB reference: deliveries per fixed latency bucket, all eight present.
LATENCY_HISTOGRAM_SQL = f"""
WITH lat AS (SELECT {_LATENCY_SQL} AS l FROM raw_articles),
buckets(bucket, lower_seconds, upper_seconds) AS (VALUES
  ('<0', NULL, 0), ('0-59s', 0, 60), ('1-9min', 60, 600), ('10-59min', 600, 3600),
  ('1-5h', 3600, 21600), ('6-23h', 21600, 86400), ('1-6d', 86400, 604800), ('7d+', 604800, NULL))
SELECT b.bucket, CAST(b.lower_seconds AS BIGINT) AS lower_seconds,
  (SELECT count(*) FROM lat WHERE l IS NOT NULL
     AND (b.lower_seconds IS NULL OR l >= b.lower_seconds)
     AND (b.upper_seconds IS NULL OR l < b.upper_seconds)) AS deliveries
FROM buckets b
"""

# DuckDB reference: late and early deliveries per source.
LATE_ARRIVALS_SQL = f"""
WITH lat AS (
  SELECT source.name AS source_name, {_LATENCY_SQL} AS l FROM raw_articles
  WHERE ({PUBLISHED_AT_SQL}) IS NOT NULL
)
SELECT source_name, count(*) AS deliveries, count(*) FILTER (WHERE l > 86400) AS late_deliveries,
  count(*) FILTER (WHERE l < 0) AS early_deliveries, max(l) AS max_latency_seconds
FROM lat GROUP BY source_name
"""


# White space as Java's Unicode \s: controls 9-13, U+0085 and separators.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

QUALITY_REPORT_SQL = f"""
WITH b AS (
  SELECT *, date_diff('second', ({PUBLISHED_AT_SQL}), ingestion_tms) AS lat, ({PUBLISHED_AT_SQL}) AS pa
  FROM raw_articles
),
totals AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE source IS NULL AND author IS NULL AND title IS NULL AND description IS NULL
                       AND url IS NULL AND publishedAt IS NULL AND content IS NULL) AS malformed,
    count(*) FILTER (WHERE url IS NULL) AS null_url,
    count(*) FILTER (WHERE publishedAt IS NULL OR publishedAt = '') AS missing_published_at,
    count(*) FILTER (WHERE publishedAt IS NOT NULL AND publishedAt <> '' AND pa IS NULL) AS unparsable_published_at,
    count(*) FILTER (WHERE source IS NULL OR source.name IS NULL) AS null_source_name,
    count(*) FILTER (WHERE description IS NULL OR regexp_full_match(description, '{_WS}*')) AS blank_description,
    count(*) FILTER (WHERE content IS NULL) AS null_content,
    count(*) FILTER (WHERE lat < 0) AS published_after_ingestion,
    count(*) FILTER (WHERE lat > 86400) AS late_over_24h,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_articles)) AS repeated_row
  FROM b
)
SELECT rule, rows, CAST(rows AS DOUBLE) / total AS share FROM totals
UNPIVOT (rows FOR rule IN (malformed, null_url, missing_published_at, unparsable_published_at, null_source_name,
                           blank_description, null_content, published_after_ingestion, late_over_24h, repeated_row))
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH d AS (
  SELECT source, author, title, description, url, publishedAt, content, ingestion_tms, count(*) AS copies
  FROM raw_articles GROUP BY ALL
),
k AS (
  SELECT source.name AS source_name, url, ({PUBLISHED_AT_SQL}) AS pa, sum(copies) AS key_rows,
    count(*) AS key_distinct
  FROM d GROUP BY ALL
)
SELECT source_name, CAST(sum(key_rows) AS BIGINT) AS deliveries,
  count(*) FILTER (WHERE url IS NOT NULL AND pa IS NOT NULL) AS keys,
  count(*) FILTER (WHERE url IS NOT NULL AND pa IS NOT NULL AND key_rows >= 2) AS redelivered_keys,
  CAST(sum(key_rows) - sum(key_distinct) AS BIGINT) AS exact_repeats
FROM k GROUP BY source_name
"""


def _varies_sql(c: str) -> str:
    return f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)))"


_CHANGED = ", ".join(
    f"CASE WHEN {_varies_sql(c)} THEN '{c}' END"
    for c in ["author", "content", "description", "publishedAt", "source_name", "title"]
)

REDELIVERY_CHANGES_SQL = f"""
WITH b AS (SELECT *, source.name AS source_name, ({PUBLISHED_AT_SQL}) AS pa FROM raw_articles)
SELECT url, (pa AT TIME ZONE 'UTC') AS published_at, count(*) AS deliveries,
  (min(ingestion_tms) AT TIME ZONE 'UTC') AS first_ingested, (max(ingestion_tms) AT TIME ZONE 'UTC') AS last_ingested,
  list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM b WHERE url IS NOT NULL AND pa IS NOT NULL GROUP BY url, pa HAVING count(*) >= 2
"""

BATCH_INGEST_STATS_SQL = f"""
WITH b AS (SELECT *, ({PUBLISHED_AT_SQL}) AS pa FROM raw_articles)
SELECT (ingestion_tms AT TIME ZONE 'UTC') AS ingestion_tms, count(*) AS rows,
  count(DISTINCT source.name) AS sources,
  count(*) FILTER (WHERE source IS NULL AND author IS NULL AND title IS NULL AND description IS NULL
                     AND url IS NULL AND publishedAt IS NULL AND content IS NULL) AS malformed,
  count(DISTINCT struct_pack(u := url, p := pa)) FILTER (WHERE url IS NOT NULL AND pa IS NOT NULL) AS keys
FROM b GROUP BY ingestion_tms
"""

UNKNOWN_SOURCES_SQL = f"""
WITH n AS (
  SELECT source.name AS source_name, count(*) AS deliveries FROM raw_articles
  WHERE source.name IS NOT NULL GROUP BY 1
)
SELECT n.source_name, n.deliveries, r.name AS near_match
FROM n LEFT JOIN news_sources r
  ON lower(regexp_replace(r.name, '^{_WS}+|{_WS}+$', '', 'g'))
   = lower(regexp_replace(n.source_name, '^{_WS}+|{_WS}+$', '', 'g'))
WHERE n.source_name NOT IN (SELECT name FROM news_sources)
"""

CONTENT_FULL_LENGTH_SQL = r"""
WITH c AS (
  SELECT content, regexp_matches(content, '(?s)^(.*) \[\+(\d+) chars\]$') AS cut,
    regexp_replace(regexp_extract(content, '(?s)^(.*) \[\+(\d+) chars\]$', 1), '…$', '') AS before,
    regexp_extract(content, '(?s)^(.*) \[\+(\d+) chars\]$', 2) AS hidden
  FROM (SELECT DISTINCT content FROM raw_articles)
)
SELECT content, cut AS truncated,
  CAST(CASE WHEN cut THEN length(before) + CAST(hidden AS BIGINT) ELSE length(content) END AS INTEGER) AS full_length
FROM c
"""

NORMALIZE_TEXT_SQL = r"""
SELECT title, trim(regexp_replace(
  replace(replace(replace(replace(replace(
    regexp_replace(nfc_normalize(title), '<[^>]*>', '', 'g'),
    '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', chr(39)), '&amp;', '&'),
  '[ \t\r\n\x{00A0}]+', ' ', 'g')) AS clean_title
FROM (SELECT DISTINCT title FROM raw_articles WHERE title IS NOT NULL)
"""

REVIEW_SAMPLE_SQL = silver_reference_sql(["url", "published_at", "source_name", "title", "sentiment_label"]) + """
SELECT url, published_at, source_name, title, sentiment_label FROM silver
WHERE url IS NOT NULL AND starts_with(sha256(url), '00')
"""

LATENCY_STATS_BY_SOURCE_SQL = silver_reference_sql(["source_name", "latency_seconds"]) + """
SELECT source_name, count(*) AS articles, min(latency_seconds) AS min_latency, max(latency_seconds) AS max_latency,
  avg(latency_seconds) AS mean_latency, CAST(median(latency_seconds) AS DOUBLE) AS median_latency
FROM silver WHERE latency_seconds IS NOT NULL GROUP BY source_name
"""


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows breaking each of the ten data-quality rules."""
    return quality.quality_report(common.bronze(spark, tables_dir))


def quarantine_invalid(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                       silver_dir: str | None = None) -> DataFrame:
    """Write the Bronze rows that cannot become keyed Silver rows, with their
    reasons, to a quarantine table, build a Silver table from the others, and
    return the quarantine table. Both are new folders."""
    valid, quarantined = quality.split_invalid(common.bronze(spark, tables_dir))
    run_dir = new_run_dir(spark, "quarantine")
    target = quarantine_dir or f"{run_dir}/quarantine"
    quarantined.write.mode("errorifexists").parquet(target)
    silver = silver_snapshot(valid, common.lexicon(spark, tables_dir), common.stop_words(spark, tables_dir))
    silver.write.mode("errorifexists").parquet(silver_dir or f"{run_dir}/silver")
    return spark.read.parquet(target)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, deliveries over a day late or stamped before publication."""
    return quality.late_arrivals(common.bronze(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per fixed ingestion-latency bucket."""
    return quality.latency_histogram(common.bronze(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how much of Bronze is redelivery."""
    return quality.duplicate_delivery_report(common.bronze(spark, tables_dir))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that changed between deliveries of each redelivered key."""
    return quality.redelivery_changes(common.bronze(spark, tables_dir))


DAILY_COUNT_COMPLETENESS_SQL = f"""
WITH k AS (
  SELECT CAST((pa AT TIME ZONE 'UTC') AS DATE) AS pub_date, CAST((min(ingestion_tms) AT TIME ZONE 'UTC') AS DATE) AS known
  FROM (SELECT url, ({PUBLISHED_AT_SQL}) AS pa, ingestion_tms FROM raw_articles)
  WHERE url IS NOT NULL AND pa IS NOT NULL GROUP BY url, pa
)
SELECT pub_date, count(*) AS articles, count(*) FILTER (known <= pub_date) AS known_same_day,
  count(*) FILTER (known <= pub_date + 1) AS known_next_day, count(*) FILTER (known <= pub_date + 7) AS known_within_week,
  max(known) AS final_on
FROM k GROUP BY pub_date
"""


def article_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each article, with the period in which it was current."""
    return history.article_history(common.bronze(spark, tables_dir))


def daily_count_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each day's article count settles as late deliveries arrive."""
    return history.count_completeness(common.bronze(spark, tables_dir))


def batch_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, sources, malformed rows and keys of each Bronze micro-batch."""
    return quality.batch_ingest_stats(common.bronze(spark, tables_dir))


def unknown_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source names missing from the outlet registry, with likely matches."""
    return quality.unknown_sources(
        common.bronze(spark, tables_dir), tables.read_table(spark, tables_dir, "news_sources")
    )


def content_full_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full length of each distinct body, recovered from a truncation marker."""
    bodies = common.bronze(spark, tables_dir).select("content").distinct()
    c = F.col("content")
    cut = c.rlike(TRUNCATION_MARKER)
    before = F.regexp_replace(F.regexp_extract(c, TRUNCATION_MARKER, 1), f"{ELLIPSIS}$", "")
    hidden = F.regexp_extract(c, TRUNCATION_MARKER, 2).cast("int")
    return bodies.select(
        "content",
        F.when(c.isNotNull(), cut).alias("truncated"),
        F.when(cut, F.length(before) + hidden).otherwise(F.length(c)).cast("int").alias("full_length"),
    )


def distinct_articles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct urls per source and publication month (HyperLogLog++).

    The sketch has a fixed size per group, so the cost does not grow with the
    number of urls, and partial sketches merge before the shuffle.
    """
    b = common.bronze(spark, tables_dir).select("source", "url", "publishedAt")
    pa = parse_instant(F.col("publishedAt"))
    return (
        b.where(F.col("url").isNotNull() & pa.isNotNull())
        .groupBy(F.col("source.name").alias("source_name"), F.date_format(utc_date(pa), "yyyy-MM").alias("pub_month"))
        .agg(F.approx_count_distinct("url", DISTINCT_RSD).alias("distinct_urls"))
    )


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display form of each distinct headline."""
    titles = common.bronze(spark, tables_dir).select("title").where(F.col("title").isNotNull()).distinct()
    return titles.withColumn("clean_title", clean_headline(F.col("title")))


def review_sample(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """About one Silver article in 256, chosen by the SHA-256 of its url.

    The choice depends only on the url, so it is the same on every run and
    for any partitioning, and needs no shuffle.
    """
    cols = ["url", "published_at", "source_name", "title", "sentiment_label"]
    s = common.silver(spark, tables_dir, cols, silver=silver)
    return s.where(F.col("url").isNotNull() & F.sha2(F.col("url"), 256).startswith("00")).select(*cols)


def latency_stats_by_source(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Exact count, min, max, mean and median latency per source.

    The exact median keeps one counter per distinct latency value of a
    group, which is bounded by the range of whole seconds a latency spans,
    not by the number of articles.
    """
    s = common.silver(spark, tables_dir, ["source_name", "latency_seconds"], silver=silver)
    lat = F.col("latency_seconds")
    return (
        s.where(lat.isNotNull())
        .groupBy("source_name")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.min(lat).alias("min_latency"),
            F.max(lat).alias("max_latency"),
            F.avg(lat).alias("mean_latency"),
            F.median(lat).cast("double").alias("median_latency"),
        )
    )


SOURCE_LATENCY_DAILY_SQL = silver_reference_sql(["source_name", "published_at", "latency_seconds"]) + """
SELECT source_name, CAST(published_at AS DATE) AS pub_date, count(*) AS articles,
  CAST(quantile_cont(latency_seconds, 0.5) AS DOUBLE) AS median_latency,
  CAST(quantile_cont(latency_seconds, 0.9) AS DOUBLE) AS p90_latency
FROM silver
WHERE source_name IS NOT NULL AND published_at IS NOT NULL AND latency_seconds IS NOT NULL
GROUP BY source_name, CAST(published_at AS DATE)
"""


def source_latency_daily(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Per outlet and UTC publication day: articles and the exact median and
    90th percentile of ingestion latency (linear interpolation), to watch
    each outlet's delivery delay over time.

    Exact percentiles keep one counter per distinct latency of a group; a
    group is one outlet-day, so the counters are bounded by that day's
    distinct latencies.
    """
    s = common.silver(spark, tables_dir, ["source_name", "published_at", "latency_seconds"], silver=silver)
    lat = F.col("latency_seconds")
    return (
        s.where(F.col("source_name").isNotNull() & F.col("published_at").isNotNull() & lat.isNotNull())
        .groupBy("source_name", utc_date(F.col("published_at")).alias("pub_date"))
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.percentile(lat, 0.5).alias("median_latency"),
            F.percentile(lat, 0.9).alias("p90_latency"),
        )
    )


def latency_quantiles_approx(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Approximate 50th, 90th and 99th latency percentiles per source, from a
    fixed-size quantile sketch per group."""
    s = common.silver(spark, tables_dir, ["source_name", "latency_seconds"], silver=silver)
    lat = F.col("latency_seconds")
    q = F.percentile_approx(lat, LATENCY_QUANTILES, QUANTILE_ACCURACY)
    return (
        s.where(lat.isNotNull())
        .groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("articles"), q.alias("__q"))
        .select(
            "source_name",
            "articles",
            F.col("__q")[0].cast("bigint").alias("p50"),
            F.col("__q")[1].cast("bigint").alias("p90"),
            F.col("__q")[2].cast("bigint").alias("p99"),
        )
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and JSON type of the landing files, since when it occurs and
    whether Bronze declares the field."""
    return drift.schema_drift(tables.read_table(spark, tables_dir, "landing_files"), ARTICLE)
