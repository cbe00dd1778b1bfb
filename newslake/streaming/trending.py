"""Trending title keywords of the last 24 hours, kept up to date by a stream.

Two result tables carry all state. ``mentions`` holds each (hour, keyword,
url) once, so redeliveries add nothing, whatever micro-batch they come in.
``trending`` holds the ranked keywords of every window. A batch recomputes
only the windows that its hours belong to, from the mentions of the days
around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.times import utc_date
from newslake.operators.enrich import with_title_keywords
from newslake.streaming.tables import DailyKeyedTable, day_folder, with_own_ids

MENTION = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("keyword", T.StringType()), T.StructField("url", T.StringType())])
TRENDING = T.StructType([
    T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
    T.StructField("keyword", T.StringType()), T.StructField("articles", T.LongType())])


def mentions(bronze: DataFrame, stop_words: list[str]) -> DataFrame:
    """The title keywords of each delivery with a url, by hour of ingestion."""
    rows = with_title_keywords(bronze.where(F.col("url").isNotNull()), stop_words)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingestion_tms") / 3600) * 3600)
    return rows.select(hour.alias("hour"), F.explode("top_keywords").alias("keyword"), "url").distinct()


def trending_windows(mentioned: DataFrame, hours: int = 24, n: int = 10) -> DataFrame:
    """The ``n`` keywords with most articles of every window of ``hours`` that
    ends on a full hour.

    A url counts once in a window: each mention adds only the windows that the
    url's mention before it has not reached."""
    end = lambda hour, later: hour + F.make_interval(hours=F.lit(later))
    before = F.lag("hour").over(Window.partitionBy("keyword", "url").orderBy("hour"))
    first = F.greatest(end(F.col("hour"), 1), end(F.col("before"), hours + 1))
    last = end(F.col("hour"), hours)
    fresh = mentioned.withColumn("before", before).where(first <= last)
    ends = fresh.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("window_end"), "keyword")
    counts = ends.groupBy("window_end", "keyword").agg(F.count("*").alias("articles"))
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("articles"), "keyword"))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select(*TRENDING.names)


def run_trending(spark: SparkSession, bronze: DataFrame, result_dir: str, checkpoint_dir: str, stop_words: list[str],
                 hours: int = 24, n: int = 10) -> DataFrame:
    """Stream Bronze into the trending table until it is drained; returns the
    table. Batches apply once, so a restart neither loses nor doubles any."""
    seen = DailyKeyedTable(spark, f"{result_dir}/mentions", MENTION, MENTION.names, "hour")
    trending = DailyKeyedTable(spark, f"{result_dir}/trending", TRENDING, ["window_end", "rank"], "window_end")

    def update(batch: DataFrame, batch_id: str) -> None:
        found = mentions(batch, stop_words).persist()
        try:
            seen.add_new(found, batch_id)
            # Windows that hold an hour of the batch, and the days they reach.
            touched = found.select(F.explode(F.sequence(
                F.expr("hour + INTERVAL 1 HOUR"), F.expr(f"hour + INTERVAL {hours} HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("window_end")).distinct()
            reach = F.sequence(utc_date(F.expr(f"hour - INTERVAL {hours} HOURS")), utc_date(F.expr(f"hour + INTERVAL {hours} HOURS")))
            days = [r[0] for r in found.select(F.explode(reach)).distinct().collect()]
            around = seen.read_folders([day_folder(DailyKeyedTable.DAY, day) for day in days]).select(*MENTION.names)
            trending.replace(trending_windows(around, hours, n).join(touched, "window_end", "left_semi"), batch_id)
        finally:
            found.unpersist()

    (
        bronze.writeStream.foreachBatch(with_own_ids(checkpoint_dir, update))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return trending.read()
