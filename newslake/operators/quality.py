"""Data-quality rules, quarantine and delivery reports over Bronze.

Counting exact repeated rows needs the distinct rows, so the reports that
include it group by the whole row once and derive every other count from
those groups (each rule depends only on the row, so it is constant within a
group). Everything else is a single partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import strip
from newslake.functions.times import latency_seconds, parse_instant
from newslake.schemas import ARTICLE_FIELDS, BRONZE_COLUMNS

# One day in seconds: deliveries later than this count as late.
DAY_SECONDS = 86_400

# Latency buckets: name and lower bound in seconds (NULL for negative).
LATENCY_BUCKETS = [
    ("<0", None),
    ("0-59s", 0),
    ("1-9min", 60),
    ("10-59min", 600),
    ("1-5h", 3_600),
    ("6-23h", 21_600),
    ("1-6d", 86_400),
    ("7d+", 604_800),
]

# Rules of the quality report, in report order.
QUALITY_RULES = [
    "malformed",
    "null_url",
    "missing_published_at",
    "unparsable_published_at",
    "null_source_name",
    "blank_description",
    "null_content",
    "published_after_ingestion",
    "late_over_24h",
    "repeated_row",
]

_BLANK = r"(?U)^\s*$"


def malformed() -> Column:
    """All seven article fields NULL: a line that did not parse, or ``{}``."""
    cond = F.lit(True)
    for f in ARTICLE_FIELDS:
        cond = cond & F.col(f).isNull()
    return cond


def with_key_and_latency(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("published_at", parse_instant(F.col("publishedAt"))).withColumn(
        "latency_seconds", latency_seconds(F.col("ingestion_tms"), F.col("published_at"))
    )


def rule_flags() -> dict[str, Column]:
    """Each per-row rule as a boolean over Bronze plus ``published_at`` and
    ``latency_seconds``."""
    pa_text = F.col("publishedAt")
    return {
        "malformed": malformed(),
        "null_url": F.col("url").isNull(),
        "missing_published_at": pa_text.isNull() | (pa_text == ""),
        "unparsable_published_at": pa_text.isNotNull() & (pa_text != "") & F.col("published_at").isNull(),
        "null_source_name": F.col("source").isNull() | F.col("source.name").isNull(),
        "blank_description": F.col("description").isNull() | F.col("description").rlike(_BLANK),
        "null_content": F.col("content").isNull(),
        "published_after_ingestion": F.coalesce(F.col("latency_seconds") < 0, F.lit(False)),
        "late_over_24h": F.coalesce(F.col("latency_seconds") > DAY_SECONDS, F.lit(False)),
    }


def with_body_digest(bronze: DataFrame) -> DataFrame:
    """Bronze with the SHA-256 of each body in its place (NULL stays NULL), for
    jobs that only compare bodies and so need not shuffle them."""
    return bronze.withColumn("content", F.unhex(F.sha2("content", 256)))


def distinct_rows(bronze: DataFrame) -> DataFrame:
    """Distinct Bronze rows (NULL equal to NULL), bodies as digests, with their
    multiplicity ``copies``."""
    return with_body_digest(bronze).groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Rows breaking each rule and their share of all rows; every rule listed."""
    groups = with_key_and_latency(distinct_rows(bronze))
    flags = rule_flags()
    copies = F.col("copies")
    totals = groups.agg(
        F.sum(copies).alias("__total"),
        *[F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in flags.items()],
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated_row"),
    )
    long = totals.unpivot("__total", QUALITY_RULES, "rule", "rows")
    order = F.array_position(F.array(*[F.lit(r) for r in QUALITY_RULES]), F.col("rule"))
    return long.select(
        "rule",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("__total") > 0, F.coalesce(F.col("rows"), F.lit(0)) / F.col("__total")).alias("share"),
        order.alias("__order"),
    ).orderBy("__order").drop("__order")


def quarantine_reasons() -> Column:
    """Sorted reasons a Bronze row cannot become a keyed Silver row."""
    return F.array_sort(
        F.array_compact(
            F.array(
                F.when(malformed(), F.lit("malformed")),
                F.when(F.col("url").isNull() | F.col("url").rlike(_BLANK), F.lit("no_url")),
                F.when(parse_instant(F.col("publishedAt")).isNull(), F.lit("no_published_at")),
            )
        )
    )


def split_invalid(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: quarantined rows carry a ``reasons`` array.

    Both halves come from one projection, so together they hold exactly the
    Bronze rows.
    """
    tagged = bronze.withColumn("reasons", quarantine_reasons())
    failing = F.size(F.col("reasons")) > 0
    return tagged.where(~failing).drop("reasons"), tagged.where(failing)


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Per source: dated deliveries, late (over a day) and early ones, max latency."""
    lat = F.col("latency_seconds")
    return (
        with_key_and_latency(bronze.select("source", "publishedAt", "ingestion_tms"))
        .where(F.col("published_at").isNotNull())
        .groupBy(F.col("source.name").alias("source_name"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(lat > DAY_SECONDS).alias("late_deliveries"),
            F.count_if(lat < 0).alias("early_deliveries"),
            F.max(lat).alias("max_latency_seconds"),
        )
    )


def latency_histogram(bronze: DataFrame) -> DataFrame:
    """Deliveries per fixed latency bucket; all eight buckets present.

    One aggregate counts every bucket at once and is unpivoted, so the
    buckets need neither a join nor a driver-side table.
    """
    lat = F.col("latency_seconds")
    bounds = [b for _, b in LATENCY_BUCKETS]
    conds = []
    for i, (name, low) in enumerate(LATENCY_BUCKETS):
        high = bounds[i + 1] if i + 1 < len(bounds) else None
        cond = lat < 0 if low is None else (lat >= low if high is None else (lat >= low) & (lat < high))
        conds.append(F.count_if(cond).alias(name))
    counts = (
        with_key_and_latency(bronze.select("publishedAt", "ingestion_tms"))
        .where(lat.isNotNull())
        .agg(*conds)
    )
    long = counts.unpivot([], [n for n, _ in LATENCY_BUCKETS], "bucket", "deliveries")
    lower = None
    for name, low in LATENCY_BUCKETS:
        if low is not None:
            cond = F.col("bucket") == name
            lower = F.when(cond, F.lit(low)) if lower is None else lower.when(cond, F.lit(low))
    return long.select("bucket", lower.cast("bigint").alias("lower_seconds"), F.col("deliveries").cast("bigint"))


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Per source: deliveries, distinct keys, keys delivered twice or more,
    and exact repeated rows.

    Distinct rows are counted first (a partial aggregate collapses repeats on
    the map side), then per key, then per source.
    """
    rows = distinct_rows(bronze).withColumn("published_at", parse_instant(F.col("publishedAt")))
    per_key = rows.groupBy(F.col("source.name").alias("source_name"), "url", "published_at").agg(
        F.sum("copies").alias("key_rows"), F.count(F.lit(1)).alias("key_distinct_rows")
    )
    keyed = F.col("url").isNotNull() & F.col("published_at").isNotNull()
    return per_key.groupBy("source_name").agg(
        F.sum("key_rows").alias("deliveries"),
        F.count_if(keyed).alias("keys"),
        F.count_if(keyed & (F.col("key_rows") >= 2)).alias("redelivered_keys"),
        (F.sum("key_rows") - F.sum("key_distinct_rows")).alias("exact_repeats"),
    )


# Columns compared across redeliveries of one key.
REDELIVERY_FIELDS = ["author", "content", "description", "publishedAt", "source_name", "title"]


def _varies(c: Column) -> Column:
    """Not all values equal across the group, NULL counting as a value."""
    some_null = F.count(F.lit(1)) > F.count(c)
    return (F.min(c) != F.max(c)) | (some_null & (F.count(c) > 0))


def redelivery_changes(bronze: DataFrame) -> DataFrame:
    """For each key delivered more than once: deliveries, first and last
    stamps and the fields that changed (min/max comparisons aggregate
    partially, so a hot key costs no more than any other)."""
    df = with_body_digest(bronze).withColumn("published_at", parse_instant(F.col("publishedAt"))).withColumn(
        "source_name", F.col("source.name")
    )
    agg = (
        df.where(F.col("url").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("url", "published_at")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("ingestion_tms").alias("first_ingested"),
            F.max("ingestion_tms").alias("last_ingested"),
            *[_varies(F.col(c)).alias(f"__chg_{c}") for c in REDELIVERY_FIELDS],
        )
        .where(F.col("deliveries") >= 2)
    )
    changed = F.array_compact(
        F.array(*[F.when(F.col(f"__chg_{c}"), F.lit(c)) for c in REDELIVERY_FIELDS])
    )
    return agg.select(
        "url", "published_at", "deliveries", "first_ingested", "last_ingested", changed.alias("changed_columns")
    )


def batch_ingest_stats(bronze: DataFrame) -> DataFrame:
    """Per micro-batch stamp: rows, distinct sources, malformed rows, distinct keys."""
    df = bronze.withColumn("published_at", parse_instant(F.col("publishedAt")))
    return df.groupBy("ingestion_tms").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("source.name")).alias("sources"),
        F.count_if(malformed()).alias("malformed"),
        F.count_distinct(F.col("url"), F.col("published_at")).alias("keys"),
    )


def unknown_sources(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Source names missing from the outlet registry, with a near match when
    only case or surrounding white space differ.

    The registry is a fixed dimension of a few hundred outlets; Spark
    broadcasts it by its own size estimate and sort-merges otherwise.
    """
    names = (
        bronze.select(F.col("source.name").alias("source_name"))
        .where(F.col("source_name").isNotNull())
        .groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    exact = registry.select(F.col("name").alias("source_name"))
    unknown = names.join(exact, "source_name", "left_anti")
    folded = registry.select(F.col("name").alias("near_match"), F.lower(strip(F.col("name"))).alias("__fold"))
    return unknown.join(
        folded, F.lower(strip(unknown["source_name"])) == folded["__fold"], "left"
    ).select("source_name", "deliveries", "near_match")
