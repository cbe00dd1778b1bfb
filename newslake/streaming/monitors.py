"""Live monitors over the Bronze stream.

- hourly volume per outlet and publication hour, and latency per ingestion
  hour: stateful streaming aggregations without a watermark (no delivery is
  dropped for lateness); their state is one row per group, bounded by
  outlets times hours. Each micro-batch's updated groups replace their rows
  in a result table partitioned by day, rewriting only the days they touch.
- first-seen alerts: a table of the keys seen so far, to which each
  micro-batch adds its new ones, so a key is reported once even across
  restarts and redeliveries weeks later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.times import latency_seconds, parse_instant
from newslake.streaming.tables import DailyKeyedTable, with_own_ids

HOUR = "1 hour"

FIRST_SEEN = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("first_ingested", T.TimestampType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("title", T.StringType()),
])


def hourly_volume(bronze: DataFrame) -> DataFrame:
    """Deliveries per outlet and UTC publication hour (dated rows only)."""
    pa = parse_instant(F.col("publishedAt"))
    w = F.window(pa, HOUR)
    return (
        bronze.where(pa.isNotNull())
        .groupBy(F.col("source.name").alias("source_name"), w.alias("w"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .select("source_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "deliveries")
    )


def latency_by_ingestion_hour(bronze: DataFrame) -> DataFrame:
    """Deliveries per UTC ingestion hour, with the mean and max latency of the dated ones."""
    lat = latency_seconds(F.col("ingestion_tms"), parse_instant(F.col("publishedAt")))
    return (
        bronze.withColumn("__lat", lat)
        .groupBy(F.window("ingestion_tms", HOUR).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count("__lat").alias("dated"),
            F.avg("__lat").alias("mean_latency"),
            F.max("__lat").alias("max_latency"),
        )
        .select(F.col("w.start").alias("window_start"), "deliveries", "dated", "mean_latency", "max_latency")
    )


def run_aggregate_monitor(
    spark: SparkSession, aggregate: DataFrame, keys: list[str], result_dir: str, checkpoint_dir: str,
    time_col: str = "window_start",
) -> DataFrame:
    """Run a streaming aggregate in update mode until the source is drained,
    merging each micro-batch's updated groups into a result table
    partitioned by the UTC day of ``time_col``; returns the result table."""
    result = DailyKeyedTable(spark, result_dir, aggregate.schema, keys, time_col)
    (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(with_own_ids(checkpoint_dir, result.replace))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return result.read()


def first_deliveries(bronze: DataFrame) -> DataFrame:
    """The earliest delivery of each article key. Among several stamped alike,
    the least outlet name and title (NULL last) make the choice repeatable."""
    order = ["ingestion_tms", "source_name", "title"]
    first = F.min(F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]))
    return (
        bronze.select("url", parse_instant(F.col("publishedAt")).alias("published_at"), "ingestion_tms",
                      F.col("source.name").alias("source_name"), "title")
        .where(F.col("url").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("url", "published_at")
        .agg(first.alias("first"))
        .select("url", "published_at", F.col("first.ingestion_tms").alias("first_ingested"), "first.source_name",
                "first.title")
    )


def run_first_seen(spark: SparkSession, bronze: DataFrame, result_dir: str, checkpoint_dir: str) -> DataFrame:
    """Add every article key to a table when it is first seen, until the
    source is drained; returns the table. A batch is compared only with the
    publication days it touches."""
    seen = DailyKeyedTable(spark, result_dir, FIRST_SEEN, ["url", "published_at"], "published_at")
    (
        bronze.writeStream.foreachBatch(
            with_own_ids(checkpoint_dir, lambda batch, batch_id: seen.add_new(first_deliveries(batch), batch_id))
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return seen.read()
