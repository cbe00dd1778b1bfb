"""How articles and daily counts changed as deliveries came in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.times import parse_instant, utc_date
from newslake.operators.dedupe import has_key

KEY = ["url", "published_at"]
# What makes a version: a delivery that changes none of these starts none.
VERSIONED = ["source_name", "author", "title", "description", "content"]


def keyed_deliveries(bronze: DataFrame, fields: Sequence[str] = VERSIONED) -> DataFrame:
    """Deliveries with a full key, as ``url, published_at, ingestion_tms`` and
    ``fields``."""
    columns = [F.col("source.name").alias(f) if f == "source_name" else F.col(f) for f in fields]
    rows = bronze.select("url", parse_instant("publishedAt").alias("published_at"), "ingestion_tms", *columns)
    return rows.where(has_key(KEY))


def article_history(bronze: DataFrame, fields: Sequence[str] = VERSIONED) -> DataFrame:
    """Every version of each article: ``version`` from 1, the time from which
    it was current, the time it ended (NULL for the last), and its ``fields``;
    a change of other fields starts no version.

    Versions are found on digests, so bodies move once, to their own version.
    A key delivered over and over is spread over tasks by day: each day's
    deliveries are compared in order, and one row for each day carries digest
    and count over to the next. Of different deliveries with one stamp, the
    one with the smallest digest counts."""
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    rows = keyed_deliveries(bronze, fields).withColumn("digest", digest)
    chosen = rows.groupBy(*KEY, "ingestion_tms").agg(F.min("digest").alias("digest"))
    in_day = Window.partitionBy(*KEY, "day").orderBy("ingestion_tms")
    chosen = chosen.withColumn("day", utc_date("ingestion_tms")).withColumn("before", F.lag("digest").over(in_day))
    changed = F.coalesce(F.col("digest") != F.col("before"), F.lit(False))

    at = F.struct("ingestion_tms", "digest")
    days = chosen.groupBy(*KEY, "day").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count_if(changed).alias("changes"),
        F.min(F.when(changed, F.col("ingestion_tms"))).alias("change"))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    days = days.withColumn("opens", F.coalesce(F.col("first.digest") != F.lag("last.digest").over(by_day), F.lit(True)))
    days = days.withColumn("start", F.when(F.col("opens"), F.col("first.ingestion_tms")).otherwise(F.col("change")))
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.select(
        *KEY, "day", "opens", F.first("start", ignorenulls=True).over(later).alias("next_start"),
        F.coalesce(F.sum(F.col("changes") + F.col("opens").cast("int")).over(earlier), F.lit(0)).alias("versions"))

    starts = chosen.join(days, [*KEY, "day"]).where(changed | (F.col("before").isNull() & F.col("opens")))
    versions = starts.select(
        *KEY, F.col("ingestion_tms"), "digest", (F.col("versions") + F.row_number().over(in_day)).cast("int").alias("version"),
        F.coalesce(F.lead("ingestion_tms").over(in_day), "next_start").alias("valid_to"))
    same = [*KEY, "ingestion_tms", "digest"]
    described = rows.join(versions, same).groupBy(*same, "version", "valid_to").agg(F.first(F.struct(*fields)).alias("fields"))
    return described.select(*KEY, "version", F.col("ingestion_tms").alias("valid_from"), "valid_to", "fields.*")


def count_completeness(bronze: DataFrame) -> DataFrame:
    """How each publication day's article count settled: articles known by the
    end of the day, of the next one and of the week after, and the date on
    which the last one became known. A key counts from its first delivery on."""
    known = keyed_deliveries(bronze).groupBy(*KEY).agg(F.min("ingestion_tms").alias("known"))
    late = F.datediff(utc_date("known"), utc_date("published_at"))
    return known.groupBy(utc_date("published_at").alias("pub_date")).agg(
        F.count("*").alias("articles"), F.count_if(late <= 0).alias("known_same_day"),
        F.count_if(late <= 1).alias("known_next_day"), F.count_if(late <= 7).alias("known_within_week"),
        F.max(utc_date("known")).alias("final_on"))
