"""Silver as a batch: the newest delivery of each key, enriched.

Keeping the newest row per key needs the whole row inside the aggregate,
which Catalyst cannot prune afterwards. A job that needs only some Silver
columns therefore names them, and only the Bronze columns they derive from,
plus the key, the stamp and the tie-break columns, enter the dedupe; the
scan then reads just those (the body, the largest column, only when asked).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators.dedupe import dedupe_latest
from newslake.operators.enrich import enrich
from newslake.schemas import BRONZE, SILVER_COLUMNS

# The Bronze columns each Silver column is derived from.
SILVER_LINEAGE = {
    "source_name": ["source"],
    "author": ["author"],
    "title": ["title"],
    "description": ["description"],
    "url": ["url"],
    "published_at": ["publishedAt"],
    "content": ["content"],
    "sentiment_score": ["description"],
    "sentiment_label": ["description"],
    "latency_seconds": ["publishedAt", "ingestion_tms"],
    "published_hour": ["publishedAt"],
    "published_day_of_week": ["publishedAt"],
    "char_count": ["content"],
    "complexity_level": ["content"],
    "top_keywords": ["title"],
}

# Columns every dedupe reads: the key, the ordering stamp and the columns
# that break a tie, so that every report picks the same delivery of a key.
DEDUPE_COLUMNS = ["url", "publishedAt", "ingestion_tms", "source", "author", "title", "description"]


def bronze_columns_for(columns: Iterable[str]) -> list[str]:
    needed = set(DEDUPE_COLUMNS)
    for c in columns:
        needed.update(SILVER_LINEAGE[c])
    return [f.name for f in BRONZE.fields if f.name in needed]


def silver_snapshot(
    bronze: DataFrame, lexicon, stop_words, columns: Sequence[str] | None = None
) -> DataFrame:
    """Silver rows for all of ``bronze``, restricted to ``columns`` (all 15 by default).

    Equal to streaming ``bronze`` through the keyed upsert in any micro-batch
    split: one row per ``(url, published_at)`` from its newest delivery, plus
    every keyless row.
    """
    columns = list(columns) if columns is not None else list(SILVER_COLUMNS)
    needed = bronze_columns_for(columns)
    narrow = dedupe_latest(bronze.select(*needed))
    # Columns not needed are filled with typed NULLs; they only feed Silver
    # columns that are projected away below.
    filled = narrow.select(
        *[
            F.col(f.name) if f.name in needed else F.lit(None).cast(f.dataType).alias(f.name)
            for f in BRONZE.fields
        ]
    )
    return enrich(filled, lexicon, stop_words, columns=columns)
