"""Per-outlet reports over Silver: daily sentiment, anomalies, bursts, rankings.

Rolling figures are computed on one aggregated row per outlet and day, so
their windows are bounded by the number of days, never by the number of
articles of a large outlet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.text import collapse_spaces, strip
from newslake.functions.times import utc_date
from newslake.operators.marts import MEAN_DECIMALS

DAY = "pub_date"


def daily_by_source(silver: DataFrame) -> DataFrame:
    """Per outlet and UTC day: rows, score sum and sum of squares."""
    score = F.col("sentiment_score").cast("double")
    return (
        silver.where(F.col("source_name").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("source_name", utc_date(F.col("published_at")).alias(DAY))
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.sum(score).alias("__sum"),
            F.sum(score * score).alias("__sumsq"),
        )
        .withColumn("__day", F.unix_date(F.col(DAY)))
    )


def sentiment_daily_by_source(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily articles and mean score per outlet, with figures over the last
    ``days`` days (the mean over those rows, not over daily means)."""
    daily = daily_by_source(silver)
    w = Window.partitionBy("source_name").orderBy("__day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "source_name",
        DAY,
        "articles",
        F.round(F.col("__sum") / F.col("articles"), MEAN_DECIMALS).alias("mean_score"),
        F.sum("articles").over(w).alias("rolling_articles"),
        F.round(F.sum("__sum").over(w) / F.sum("articles").over(w), MEAN_DECIMALS).alias("rolling_mean_score"),
    )


def sentiment_anomalies(
    silver: DataFrame, baseline_days: int = 28, min_day_rows: int = 5, min_baseline_rows: int = 30,
    sigmas: float = 3.0,
) -> DataFrame:
    """Outlet-days whose mean score departs from the previous ``baseline_days``
    days by more than ``sigmas`` population standard deviations."""
    daily = daily_by_source(silver)
    w = Window.partitionBy("source_name").orderBy("__day").rangeBetween(-baseline_days, -1)
    n_b = F.sum("articles").over(w)
    s_b = F.sum("__sum").over(w)
    q_b = F.sum("__sumsq").over(w)
    out = daily.select(
        "source_name",
        DAY,
        "articles",
        (F.col("__sum") / F.col("articles")).alias("day_mean"),
        n_b.alias("__n_b"),
        (s_b / n_b).alias("baseline_mean"),
        F.sqrt(F.greatest(q_b / n_b - (s_b / n_b) * (s_b / n_b), F.lit(0.0))).alias("baseline_sd"),
    )
    return out.where(
        (F.col("articles") >= min_day_rows)
        & (F.col("__n_b") >= min_baseline_rows)
        & (F.abs(F.col("day_mean") - F.col("baseline_mean")) > F.col("baseline_sd") * sigmas)
    ).drop("__n_b")


def top_sources_per_hour(silver: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` outlets with most articles in each hour of the day."""
    counts = (
        silver.where(F.col("source_name").isNotNull() & F.col("published_hour").isNotNull())
        .groupBy("published_hour", "source_name")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    w = Window.partitionBy("published_hour").orderBy(F.col("articles").desc(), F.col("source_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("published_hour", "rank", "source_name", "articles")
    )


def article_fact(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Star-schema fact rows: outlet key, ``yyyymmdd`` date key and hour."""
    keys = registry.select(F.col("name").alias("source_name"), "source_key")
    date_key = F.date_format(utc_date(F.col("published_at")), "yyyyMMdd").cast("int")
    return silver.join(keys, "source_name", "left").select(
        "url",
        "source_key",
        date_key.alias("date_key"),
        "published_hour",
        "sentiment_label",
        "sentiment_score",
        "char_count",
        "latency_seconds",
    )


def sentiment_by_category(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Articles and mean score per outlet category and label; unknown
    outlets form the NULL category."""
    cats = registry.select(F.col("name").alias("source_name"), "category")
    return (
        silver.join(cats, "source_name", "left")
        .groupBy("category", "sentiment_label")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.round(F.avg(F.col("sentiment_score").cast("double")), MEAN_DECIMALS).alias("mean_score"),
        )
    )


def author_activity(silver: DataFrame) -> DataFrame:
    """Articles and first and last publication per (outlet, author)."""
    return (
        silver.where(F.col("author").isNotNull() & (strip(F.col("author")) != ""))
        .groupBy("source_name", "author")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )


def publication_bursts(silver: DataFrame, gap_minutes: int = 30, min_articles: int = 5) -> DataFrame:
    """Runs of an outlet's articles less than ``gap_minutes`` apart.

    A per-outlet window would put a large outlet in one task, so the
    sessionization works in three bounded steps:

    1. distinct publication instants per outlet, with their article counts;
    2. within each (outlet, day), a window marks burst starts, using the last
       instant of the outlet's previous day with articles for the first one;
    3. each instant's burst is the latest start at or before it: the latest
       start earlier in its day, else the latest start of earlier days,
       carried by a window over one row per (outlet, day).
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    times = (
        silver.where(F.col("source_name").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("source_name", "published_at")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(DAY, utc_date(F.col("published_at")))
    )
    per_day = Window.partitionBy("source_name", DAY)
    days = times.groupBy("source_name", DAY).agg(F.max("published_at").alias("__day_last"))
    by_day = Window.partitionBy("source_name").orderBy(DAY)
    days = days.withColumn("__prev_day_last", F.lag("__day_last").over(by_day))
    prev = F.coalesce(F.lag("published_at").over(per_day.orderBy("published_at")), F.col("__prev_day_last"))
    marked = times.join(days, ["source_name", DAY]).withColumn(
        "__start", F.when(prev.isNull() | (F.col("published_at") >= prev + gap), F.col("published_at"))
    )
    running = per_day.orderBy("published_at").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("__local_start", F.max("__start").over(running))
    day_starts = marked.groupBy("source_name", DAY).agg(F.max("__start").alias("__day_start"))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("__carried", F.max("__day_start").over(earlier))
    assigned = marked.join(day_starts.select("source_name", DAY, "__carried"), ["source_name", DAY]).withColumn(
        "burst_start", F.coalesce(F.col("__local_start"), F.col("__carried"))
    )
    return (
        assigned.groupBy("source_name", "burst_start")
        .agg(F.sum("__n").alias("articles"), F.max("published_at").alias("__last"))
        .where(F.col("articles") >= min_articles)
        .select("source_name", "burst_start", (F.col("__last") + gap).alias("burst_end"), "articles")
    )


def syndicated_copies(silver: DataFrame) -> DataFrame:
    """Headlines shared by two or more urls from two or more outlets.

    The title is lower-cased, one trailing " - <own outlet>" is cut, and
    white space is trimmed and collapsed. Distinct (headline, url) and
    (headline, outlet) pairs are reduced before grouping by headline.
    """
    low = F.lower(F.col("title"))
    suffix = F.concat(F.lit(" - "), F.lower(F.col("source_name")))
    cut = F.when(
        F.col("source_name").isNotNull() & low.endswith(suffix), F.left(low, F.length(low) - F.length(suffix))
    ).otherwise(low)
    rows = silver.where(F.col("url").isNotNull() & F.col("title").isNotNull()).select(
        collapse_spaces(cut).alias("norm_title"), "url", "source_name"
    )
    return (
        rows.groupBy("norm_title")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count_distinct("source_name").alias("sources"),
            F.count_distinct("url").alias("__urls"),
            F.array_sort(F.collect_set("url")).alias("urls"),
        )
        .where((F.col("__urls") >= 2) & (F.col("sources") >= 2))
        .drop("__urls")
    )
