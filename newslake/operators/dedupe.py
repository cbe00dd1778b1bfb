"""Keep the newest delivery of every article key.

The key is ``(url, published_at)``; a row with either part NULL has no key
and passes through untouched, repeats included, because grouping it would
collapse unrelated articles.

Deduplication is an aggregation, not a window: ``max`` over structs keeps the row with
the greatest ordering value, and Spark runs it as a partial aggregate on the
map side before the shuffle. A hot key (a live blog redelivered for a third
of all rows) is therefore reduced to one row per map task before it moves,
where a ``row_number`` window would send every one of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.times import parse_instant

PUBLISHED_AT = "published_at"

# Columns that break a tie between deliveries stamped at the same time, in
# order; the greatest value wins and NULL counts as the least. Bronze and
# Silver share the order (``source`` is compared by its name), so a tie is
# decided the same way before and after enrichment. Every Silver snapshot
# reads the columns before ``content`` so that all reports pick the same
# delivery; ``content`` comes after them, so a report that does not read it
# cannot observe a choice made on it.
TIE_BREAK = ["source", "source_name", "author", "title", "description", "content", "publishedAt"]


def tie_break(columns: Sequence[str]) -> list[Column]:
    """The tie-break expressions available among ``columns``."""
    out = []
    for name in TIE_BREAK:
        if name in columns:
            out.append(F.col(name)["name"] if name == "source" else F.col(name))
    return out


def has_key(key_cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key_cols:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """One row per non-NULL key (greatest ``order_col``, ties broken by
    ``TIE_BREAK`` so the choice is the same on every run and in every
    micro-batch split) plus every row whose key has a NULL part.

    Keyless rows get a row id of their own, so a single aggregate over a
    single scan handles both kinds of rows; every keyless row forms its own
    group and comes out unchanged, repeats included.
    """
    payload = [c for c in df.columns if c not in key_cols and c != order_col]
    # The rest follows the tie-breaks in one struct, so no column but the
    # outlet name crosses the shuffle twice.
    ties = [c for c in TIE_BREAK if c in payload]
    rest = [c for c in payload if c not in ties or c == "source"]
    newest = F.max(F.struct(F.col(order_col), *[t.alias(f"__{c}") for c, t in zip(ties, tie_break(payload))],
                            *[F.col(c) for c in rest]))
    own_group = F.when(~has_key(key_cols), F.monotonically_increasing_id())

    def column(name: str) -> Column:
        if name in key_cols:
            return F.col(name)
        return F.col("__newest")[name if name in rest or name == order_col else f"__{name}"].alias(name)

    return (
        df.withColumn("__own", own_group)
        .groupBy(*key_cols, "__own")
        .agg(newest.alias("__newest"))
        .select(*[column(c) for c in df.columns])
    )


def dedupe_latest(bronze: DataFrame) -> DataFrame:
    """Newest delivery (by ``ingestion_tms``) of each ``(url, published_at)``
    key of a Bronze batch; keyless rows pass through. The input's columns
    (Bronze or a subset holding the key and the stamp) are kept.

    ``published_at`` is compared as an instant, so the same time written with
    ``Z`` and with an offset is one key, while ``url`` compares exactly.
    """
    with_key = bronze.withColumn(PUBLISHED_AT, parse_instant(F.col("publishedAt")))
    out = latest_per_key(with_key, ["url", PUBLISHED_AT], "ingestion_tms")
    return out.select(*bronze.columns)
