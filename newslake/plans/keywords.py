"""Keyword trend and lexicon upkeep reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import digest, keywords
from newslake.plans import common
from newslake.plans.common import round4_sql, silver_reference_sql
from newslake.sources import tables


# DuckDB references for the keyword reports, over the same Silver snapshot.
_KEYWORD_ROWS = "SELECT {cols}unnest(list_distinct(top_keywords)) AS keyword FROM silver"

APPROX_TOP_KEYWORDS_SQL = silver_reference_sql(["top_keywords"]) + f"""
SELECT keyword, count(*) AS articles FROM ({_KEYWORD_ROWS.format(cols="")})
GROUP BY keyword ORDER BY articles DESC, keyword LIMIT 50
"""

KEYWORD_TRENDS_DAILY_SQL = silver_reference_sql(["published_at", "top_keywords"]) + f""",
daily AS (
  SELECT CAST(published_at AS DATE) AS pub_date, keyword, count(*) AS articles
  FROM ({_KEYWORD_ROWS.format(cols="published_at, ")}) WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT pub_date, CAST(rank AS INTEGER) AS rank, keyword, articles FROM (
  SELECT *, row_number() OVER (PARTITION BY pub_date ORDER BY articles DESC, keyword) AS rank FROM daily
) WHERE rank <= 10
"""

KEYWORD_SPIKES_SQL = silver_reference_sql(["published_at", "top_keywords"]) + f""",
daily AS (
  SELECT CAST(published_at AS DATE) AS pub_date, keyword, count(*) AS articles
  FROM ({_KEYWORD_ROWS.format(cols="published_at, ")}) WHERE published_at IS NOT NULL GROUP BY ALL
),
based AS (
  SELECT *, coalesce(sum(articles) OVER (PARTITION BY keyword ORDER BY pub_date
      RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) / 7.0 AS baseline
  FROM daily
)
SELECT pub_date, keyword, articles, CAST(baseline AS DOUBLE) AS baseline FROM based
WHERE articles >= 5 AND articles >= 3 * baseline
"""

KEYWORD_SENTIMENT_SQL = silver_reference_sql(["top_keywords", "sentiment_score", "sentiment_label"]) + f"""
SELECT keyword, count(*) AS articles, avg(CAST(sentiment_score AS DOUBLE)) AS mean_score,
  avg(CASE WHEN sentiment_label = 'Positivo' THEN 1.0 ELSE 0.0 END) AS positive_share
FROM ({_KEYWORD_ROWS.format(cols="sentiment_score, sentiment_label, ")})
GROUP BY keyword HAVING count(*) >= 20
"""

KEYWORD_COOCCURRENCE_SQL = silver_reference_sql(["top_keywords"]) + """,
rows_kw AS (SELECT row_number() OVER () AS rid, list_distinct(top_keywords) AS kw FROM silver),
pairs AS (SELECT rid, unnest(kw) AS k FROM rows_kw)
SELECT x.k AS keyword_a, y.k AS keyword_b, count(*) AS articles
FROM pairs x JOIN pairs y ON x.rid = y.rid AND x.k < y.k
GROUP BY x.k, y.k HAVING count(*) >= 10
"""

LEXICON_COVERAGE_SQL = silver_reference_sql(["source_name", "description"]) + r""",
polar AS (SELECT list(word) AS words FROM sentiment_lexicon WHERE kind = 'polar')
SELECT source_name, count(*) AS described,
  count(*) FILTER (WHERE list_has_any(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+'), polar.words)) AS scored,
  CAST(count(*) FILTER (WHERE list_has_any(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+'), polar.words))
       AS DOUBLE) / count(*) AS coverage
FROM silver, polar
WHERE source_name IS NOT NULL AND description IS NOT NULL AND description <> ''
GROUP BY source_name
"""

LEXICON_GAPS_SQL = silver_reference_sql(["description"]) + r""",
words AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+'))) AS word FROM silver
),
counts AS (
  SELECT word, count(*) AS articles FROM words
  WHERE length(word) >= 4
    AND word NOT IN (SELECT word FROM sentiment_lexicon)
    AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
  GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY articles DESC, word) AS INTEGER) AS rank, word, articles
FROM counts ORDER BY articles DESC, word LIMIT 100
"""


def approx_top_keywords(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The fifty title keywords found in most Silver articles (exact counts)."""
    return keywords.top_keywords_overall(common.silver(spark, tables_dir, ["top_keywords"], silver=silver), 50)


def keyword_trends_daily(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The ten most frequent title keywords of each publication day."""
    return keywords.keyword_trends_daily(common.silver(spark, tables_dir, ["published_at", "top_keywords"], silver=silver))


def keyword_spikes(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Keyword-days at three times or more their previous week's daily mean."""
    return keywords.keyword_spikes(common.silver(spark, tables_dir, ["published_at", "top_keywords"], silver=silver))


def keyword_sentiment(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Mean sentiment and positive share of each frequent title keyword."""
    return keywords.keyword_sentiment(
        common.silver(spark, tables_dir, ["top_keywords", "sentiment_score", "sentiment_label"], silver=silver)
    )


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Title keyword pairs found together in at least ten articles."""
    return keywords.keyword_cooccurrence(common.silver(spark, tables_dir, ["top_keywords"], silver=silver))


def lexicon_coverage(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """Per outlet, the share of described articles the lexicon can score."""
    polar = sorted(tables.lexicon(spark, tables_dir).polar)
    return keywords.lexicon_coverage(common.silver(spark, tables_dir, ["source_name", "description"], silver=silver), polar)


def lexicon_gaps(spark: SparkSession, tables_dir: str, silver: str | None = None) -> DataFrame:
    """The hundred most common description words unknown to lexicon and stop words."""
    return keywords.lexicon_gaps(
        common.silver(spark, tables_dir, ["description"], silver=silver),
        tables.lexicon_table(spark, tables_dir),
        tables.read_table(spark, tables_dir, "stop_words"),
    )


# Time zone of the daily digest.
DIGEST_ZONE = "America/Sao_Paulo"

DAILY_DIGEST_SQL = silver_reference_sql(["source_name", "published_at", "sentiment_score", "title"]) + f""",
local AS (
  SELECT row_number() OVER () AS id, CAST(clock AS DATE) AS local_date, CAST(hour(clock) AS INTEGER) AS h, source_name,
    sentiment_score, regexp_extract_all(lower(nfc_normalize(title)), '[\\p{{L}}\\p{{N}}_]+') AS w
  FROM (SELECT *, timezone('{DIGEST_ZONE}', timezone('UTC', published_at)) AS clock FROM silver WHERE published_at IS NOT NULL)
),
words AS (SELECT id, local_date, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS pos FROM local),
counted AS (
  SELECT id, local_date, word, count(*) AS c, min(pos) AS p FROM words
  WHERE regexp_full_match(word, '\\p{{L}}{{3,}}') AND word NOT IN (SELECT word FROM stop_words WHERE lang = 'pt' AND word IS NOT NULL)
  GROUP BY ALL
),
kept AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY id ORDER BY c DESC, p) <= 5),
daily AS (
  SELECT local_date, word, count(*) AS n FROM kept GROUP BY local_date, word
  QUALIFY row_number() OVER (PARTITION BY local_date ORDER BY count(*) DESC, word) <= 10
),
hours AS (
  SELECT local_date, h FROM local GROUP BY local_date, h QUALIFY row_number() OVER (PARTITION BY local_date ORDER BY count(*) DESC, h) = 1
)
SELECT l.local_date, count(*) AS articles, count(DISTINCT l.source_name) AS sources,
  {round4_sql("avg(CAST(l.sentiment_score AS DOUBLE))")} AS mean_score, any_value(hours.h) AS busiest_hour,
  coalesce((SELECT list(word ORDER BY n DESC, word) FROM daily d WHERE d.local_date = l.local_date), []::VARCHAR[]) AS trending
FROM local l JOIN hours USING (local_date) GROUP BY l.local_date
"""


def daily_digest(spark: SparkSession, tables_dir: str, silver: str | None = None, zone: str = DIGEST_ZONE) -> DataFrame:
    """Volume, mood, busiest hour and trending title words of each local day."""
    rows = common.silver(spark, tables_dir, ["source_name", "published_at", "sentiment_score", "title"], silver=silver)
    return digest.daily_digest(rows, common.stop_words(spark, tables_dir), zone)
