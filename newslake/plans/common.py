"""Inputs shared by the jobs: Bronze, reference lists and the Silver snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newslake.functions.sentiment import Lexicon
from newslake.operators.silver import silver_snapshot
from newslake.schemas import SILVER_COLUMNS
from newslake.sources import tables

SENTIMENT_COLUMNS = {"sentiment_score", "sentiment_label"}


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_articles(spark, tables_dir)


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The sentiment lexicon, inlined."""
    return tables.lexicon(spark, tables_dir)


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return tables.stop_words(spark, tables_dir, lang="pt")


def silver(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None, silver: str | None = None) -> DataFrame:
    """Silver as the keyed upsert of all Bronze rows would leave it,
    restricted to ``columns`` so that the scan reads only what they need.
    Reference lists are loaded only when a requested column uses them.

    With ``silver``, the name of a stored Silver table, that table is read and
    Bronze is left alone. Every report over Silver takes this option."""
    if silver is not None:
        return spark.table(silver).select(*(columns or SILVER_COLUMNS))
    wanted = set(columns) if columns is not None else None
    needs_sentiment = wanted is None or bool(SENTIMENT_COLUMNS & wanted)
    needs_keywords = wanted is None or "top_keywords" in wanted
    return silver_snapshot(
        bronze(spark, tables_dir),
        lexicon(spark, tables_dir) if needs_sentiment else Lexicon(),
        stop_words(spark, tables_dir) if needs_keywords else [],
        columns,
    )


# DuckDB text of the publication instant (NULL when unparsable).
PUBLISHED_AT_SQL = r"""CASE
  WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}')
    THEN TRY_CAST(publishedAt || 'T00:00:00Z' AS TIMESTAMPTZ)
  WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
    THEN TRY_CAST(publishedAt AS TIMESTAMPTZ)
  WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
    THEN TRY_CAST(publishedAt || 'Z' AS TIMESTAMPTZ)
END"""

_SENTIMENT_CTES = r""",
texts AS (
  SELECT DISTINCT description FROM silver_rows WHERE description IS NOT NULL AND description <> ''
),
tokens AS (
  SELECT description, unnest(w) AS word, unnest(list_prepend(NULL::VARCHAR, w)[1:len(w)]) AS prev
  FROM (SELECT description, regexp_extract_all(lower(description), '[\p{L}\p{N}_]+') AS w FROM texts)
),
hits AS (
  SELECT t.description,
         sum(CASE WHEN neg.word IS NOT NULL THEN -5 ELSE 10 END * coalesce(lex.polarity, 0)) AS m, count(*) AS n
  FROM tokens t
  JOIN sentiment_lexicon lex ON lex.word = t.word AND lex.kind = 'polar'
  LEFT JOIN sentiment_lexicon neg ON neg.word = t.prev AND neg.kind = 'negator'
  GROUP BY t.description
)"""

_KEYWORD_CTES = r""",
titles AS (SELECT DISTINCT title FROM silver_rows WHERE title IS NOT NULL),
title_words AS (
  SELECT title, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS pos
  FROM (SELECT title, regexp_extract_all(lower(title), '[\p{L}\p{N}_]+') AS w FROM titles)
),
title_counts AS (
  SELECT title, word, count(*) AS c, min(pos) AS p FROM title_words
  WHERE regexp_full_match(word, '[a-z]{3,}')
    AND word NOT IN (SELECT word FROM stop_words WHERE lang = 'pt' AND word IS NOT NULL)
  GROUP BY title, word
),
top_kw AS (
  SELECT title, list(word ORDER BY c DESC, p) AS top_keywords FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY c DESC, p) AS rn FROM title_counts
  ) WHERE rn <= 5 GROUP BY title
)"""

_SILVER_SQL_COLUMNS = {
    "source_name": "s.source.name",
    "author": "s.author",
    "title": "s.title",
    "description": "s.description",
    "url": "s.url",
    "published_at": "(s.published_at AT TIME ZONE 'UTC')",
    "content": "s.content",
    "sentiment_label": (
        "CASE WHEN s.description IS NULL OR s.description = '' THEN 'Indeterminado' "
        "WHEN coalesce(h.m, 0) > 100 * coalesce(h.n, 0) THEN 'Positivo' "
        "WHEN coalesce(h.m, 0) < -100 * coalesce(h.n, 0) THEN 'Negativo' ELSE 'Neutro' END"
    ),
    "latency_seconds": "date_diff('second', s.published_at, s.ingestion_tms)",
    "published_hour": "CAST(hour(s.published_at AT TIME ZONE 'UTC') AS INTEGER)",
    "published_day_of_week": "CAST(dayofweek(s.published_at AT TIME ZONE 'UTC') + 1 AS INTEGER)",
    "char_count": "CAST(length(s.content) AS INTEGER)",
    "complexity_level": (
        "CASE WHEN s.content IS NULL THEN 'Desconhecido' WHEN length(s.content) < 500 THEN 'Curta' "
        "WHEN length(s.content) <= 1500 THEN 'Média' ELSE 'Longa' END"
    ),
    "ingestion_tms": "(s.ingestion_tms AT TIME ZONE 'UTC')",
}


# DuckDB rounding of a DOUBLE to 4 places as Spark's ``round`` does it: the
# shortest decimal text of the value, rounded half away from zero.
def round4_sql(expr: str) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE)"


def silver_reference_sql(columns: Sequence[str], dedupe: bool = True) -> str:
    """DuckDB ``WITH`` clause ending in a ``silver`` view of ``columns``: the
    reference for ``silver(spark, tables_dir, columns)``, the same dedupe
    (newest stamp, then the same tie-break over the same Bronze columns)
    and the same enrichment; without ``dedupe``, every Bronze row enriched.
    ``ingestion_tms`` may be asked for as well.
    Callers append their ``SELECT ... FROM silver``."""
    from newslake.operators.dedupe import TIE_BREAK
    from newslake.operators.silver import bronze_columns_for

    needed = bronze_columns_for(c for c in columns if c != "ingestion_tms")
    ties = [("source.name" if n == "source" else n) + " DESC NULLS LAST" for n in TIE_BREAK if n in needed and n != "url"]
    order = ", ".join(["ingestion_tms DESC"] + ties)
    keyed = (
        "  (SELECT * FROM bronze WHERE url IS NOT NULL AND published_at IS NOT NULL\n"
        f"   QUALIFY row_number() OVER (PARTITION BY url, published_at ORDER BY {order}) = 1)\n"
        "  UNION ALL\n  (SELECT * FROM bronze WHERE url IS NULL OR published_at IS NULL)"
    ) if dedupe else "  SELECT * FROM bronze"
    parts = [
        "WITH bronze AS (\n  SELECT " + ", ".join(needed) + f", {PUBLISHED_AT_SQL} AS published_at FROM raw_articles\n)",
        f",\nsilver_rows AS (\n{keyed}\n)",
    ]
    joins = ""
    if SENTIMENT_COLUMNS & set(columns):
        parts.append(_SENTIMENT_CTES)
        joins += " LEFT JOIN hits h ON s.description = h.description"
    if "top_keywords" in columns:
        parts.append(_KEYWORD_CTES)
        joins += " LEFT JOIN top_kw k ON s.title = k.title"
    select = ", ".join(f"{_SILVER_SQL_COLUMNS[c]} AS {c}" for c in columns)
    parts.append(f",\nsilver AS (\n  SELECT {select} FROM silver_rows s{joins}\n)\n")
    return "".join(parts)
