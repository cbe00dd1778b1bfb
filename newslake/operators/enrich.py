"""Bronze to Silver enrichment: the fifteen Silver columns of every row.

No row is removed. Every derived column is a native expression; the sentiment
lexicon and the stop words are bounded reference lists inlined into them, so
the whole enrichment is one narrow projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.functions.length import char_count, length_class
from newslake.functions.sentiment import Lexicon
from newslake.functions.text import keyword_tokens, top_terms
from newslake.functions.times import latency_seconds, parse_instant, utc_day_of_week, utc_hour, wall_clock
from newslake.operators.sentiment import with_sentiment
from newslake.schemas import SILVER_COLUMNS

# Number of title keywords kept per article.
TOP_KEYWORDS = 5


def with_title_keywords(df: DataFrame, stop_words: Iterable[str], title_col: str = "title",
                        out_col: str = "top_keywords", n: int = TOP_KEYWORDS, accents: bool = False) -> DataFrame:
    """Add the ``n`` most frequent keyword tokens of the title.

    The token array is projected once before ranking, so the regular
    expression runs once per row and not once per token.
    """
    return (
        df.withColumn("__tokens", keyword_tokens(F.col(title_col), stop_words, accents))
        .withColumn(out_col, top_terms(F.col("__tokens"), n))
        .drop("__tokens")
    )


def enrich(
    bronze: DataFrame,
    lexicon: Lexicon | DataFrame,
    stop_words: Iterable[str],
    keep_ingestion: bool = False,
    columns: Sequence[str] | None = None,
    zone: str = "UTC",
    accents: bool = False,
) -> DataFrame:
    """Silver columns for each Bronze row (all fifteen, or ``columns``).

    Only the requested columns are derived, so a report that needs a few of
    them does not pay for building the others. With ``keep_ingestion`` the
    ``ingestion_tms`` column is kept after them, for upserts that must let
    the newest delivery win. Hour and weekday are those of ``zone``;
    ``accents`` admits accented words as keywords.
    """
    wanted = list(columns) if columns is not None else list(SILVER_COLUMNS)
    need = set(wanted)
    df = bronze.select(
        F.col("source.name").alias("source_name"),
        "author",
        "title",
        "description",
        "url",
        parse_instant(F.col("publishedAt")).alias("published_at"),
        "content",
        "ingestion_tms",
    )
    if need & {"sentiment_score", "sentiment_label"}:
        df = with_sentiment(df, "description", lexicon)
    local = wall_clock("published_at", zone)
    features = {
        "latency_seconds": lambda: latency_seconds(F.col("ingestion_tms"), F.col("published_at")),
        "published_hour": lambda: utc_hour(local),
        "published_day_of_week": lambda: utc_day_of_week(local),
        "char_count": lambda: char_count(F.col("content")),
    }
    if "complexity_level" in need:
        need.add("char_count")
    derived = {name: build() for name, build in features.items() if name in need}
    if derived:
        df = df.withColumns(derived)
    if "complexity_level" in need:
        df = df.withColumn("complexity_level", length_class(F.col("char_count")))
    if "top_keywords" in need:
        df = with_title_keywords(df, stop_words, accents=accents)
    return df.select(*wanted, *(["ingestion_tms"] if keep_ingestion else []))
