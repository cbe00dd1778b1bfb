"""Noticing while deliveries stream in that an outlet has gone silent.

An outlet's stamps are the distinct times at which it delivered. The only
state is one row for each outlet (first and last stamp, and their number), and
the outages themselves. Both are small and written as a whole with each batch.
Bronze grows in the order of its stamps; those that an outlet has reached
already add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.text import strip
from newslake.streaming.tables import VersionedTable, with_own_ids

# A silence is an outage above this many hours, if it is also longer than so
# many times the outlet's mean gap before it.
OUTAGE_HOURS = 24
OUTAGE_GAPS = 5

OUTAGE = T.StructType([
    T.StructField("source_key", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("silent_since", T.TimestampType()), T.StructField("resumed_at", T.TimestampType())])
# A NULL key stands for all unregistered outlets, whose stamps only tell the time.
RHYTHM = T.StructType([
    T.StructField("source_key", T.LongType()), T.StructField("first", T.TimestampType()),
    T.StructField("last", T.TimestampType()), T.StructField("stamps", T.LongType())])


def outlet_stamps(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """The distinct ``source_key, stamp`` of deliveries. Outlet names match
    the registry's whatever their case and surrounding white space."""
    spelling = lambda name: F.lower(strip(name))
    stamps = bronze.select(spelling(F.col("source.name")).alias("spelling"), F.col("ingestion_tms").alias("stamp")).distinct()
    known = registry.select(spelling(F.col("name")).alias("spelling"), F.col("source_key").cast("bigint").alias("source_key"))
    return stamps.join(known, "spelling", "left").select("source_key", "stamp").distinct()


def is_outage(end: Column) -> Column:
    """Whether the silence from ``last`` to ``end`` is one, given the stamps up to ``last``."""
    exact = lambda micros: micros.cast("decimal(20,0)")
    silence = F.unix_micros(end) - F.unix_micros("last")
    before = F.unix_micros("last") - F.unix_micros("first")
    return (F.col("stamps") > 1) & (silence > OUTAGE_HOURS * 3_600_000_000) & (
        exact(silence) * exact(F.col("stamps") - 1) > exact(before) * OUTAGE_GAPS)


def next_rhythm(rhythm: DataFrame, stamps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The silences that new ``stamps`` end (the outlet's rhythm before each,
    and ``stamp``), and the rhythm of all outlets after them."""
    old = rhythm.select(F.col("source_key").alias("key"), F.col("first").alias("f"), F.col("last").alias("l"), F.col("stamps").alias("n"))
    new = stamps.join(old, F.col("source_key").eqNullSafe(F.col("key")), "left").where(F.col("l").isNull() | (F.col("stamp") > F.col("l")))
    outlet = Window.partitionBy("source_key")
    in_order = outlet.orderBy("stamp")
    silences = new.select(
        "source_key", F.coalesce("f", F.min("stamp").over(outlet)).alias("first"),
        F.coalesce(F.lag("stamp").over(in_order), "l").alias("last"),
        (F.coalesce("n", F.lit(0)) + F.row_number().over(in_order) - 1).alias("stamps"), "stamp")
    reached = silences.select("source_key", "first", F.col("stamp").alias("last"), (F.col("stamps") + 1).alias("stamps"))
    after = rhythm.unionByName(reached).groupBy("source_key").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("stamps").alias("stamps"))
    return silences, after


def run_outage_monitor(spark: SparkSession, bronze: DataFrame, registry: DataFrame, result_dir: str, checkpoint_dir: str) -> DataFrame:
    """Stream Bronze until it is drained; returns the outages of registered
    outlets. One that lasts has no ``resumed_at`` yet; the outlet's next
    delivery completes it."""
    rhythms, outages = VersionedTable(spark, f"{result_dir}/rhythm"), VersionedTable(spark, f"{result_dir}/outages")
    names = registry.select(F.col("source_key").cast("bigint").alias("source_key"), "name")
    stored = lambda table, schema: table.read() if table.exists() else spark.createDataFrame([], schema)

    def update(batch: DataFrame, batch_id: str) -> None:
        if rhythms.current_is(batch_id):
            return
        stamps = outlet_stamps(batch, registry).persist()
        try:
            silences, after = next_rhythm(stored(rhythms, RHYTHM), stamps)
            now = F.lit(after.agg(F.max("last")).first()[0]).cast("timestamp")
            ended = silences.where(is_outage(F.col("stamp"))).withColumnRenamed("stamp", "resumed_at")
            lasting = after.where(is_outage(now)).withColumn("resumed_at", F.lit(None).cast("timestamp"))
            found = ended.unionByName(lasting).join(names, "source_key").withColumnRenamed("last", "silent_since")
            merged = stored(outages, OUTAGE).unionByName(found.select(*OUTAGE.names)).groupBy("source_key", "name", "silent_since")
            # The rhythm comes last: a batch that is interrupted before it finds
            # the same outages again, which changes nothing.
            outages.publish(merged.agg(F.max("resumed_at").alias("resumed_at")).coalesce(1), batch_id)
            rhythms.publish(after.coalesce(1), batch_id)
        finally:
            stamps.unpersist()

    (
        bronze.writeStream.foreachBatch(with_own_ids(checkpoint_dir, update))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return stored(outages, OUTAGE)
