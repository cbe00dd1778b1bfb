"""Comparing a stored Silver table with the Bronze rows it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.functions.times import utc_date
from newslake.operators.dedupe import has_key
from newslake.operators.enrich import enrich
from newslake.schemas import SILVER_COLUMNS

KEY = ["url", "published_at"]


def audit_silver(silver: DataFrame, bronze: DataFrame, lexicon, stop_words) -> DataFrame:
    """Faults per publication day: articles that Silver lacks (``missing``),
    holds in an older state (``outdated``), more than once (``doubled``) or
    without any delivery (``orphaned``). Days without faults show zeros.

    Rows are compared by digests of all Silver columns, so neither table's
    texts are shuffled, and repeats of a delivery collapse before they move.
    Any of several deliveries with a key's newest stamp may be the stored one.
    """
    digest = F.sha2(F.to_json(F.struct(*SILVER_COLUMNS), {"ignoreNullFields": "false"}), 256).alias("digest")
    delivered = enrich(bronze, lexicon, stop_words, keep_ingestion=True)
    delivered = delivered.select(*KEY, digest, F.col("ingestion_tms").alias("stamp"), F.lit(0).alias("stored"))
    stored = silver.select(*KEY, digest, F.lit(None).cast("timestamp").alias("stamp"), F.lit(1).alias("stored"))
    states = delivered.unionByName(stored).where(has_key(KEY)).groupBy(*KEY, "digest").agg(
        F.max("stamp").alias("stamp"), F.sum("stored").alias("stored"))
    newest = F.max(F.struct("stamp", (F.col("stored") > 0).alias("is_stored"))).alias("newest")
    keys = states.groupBy(*KEY).agg(newest, F.sum("stored").alias("stored"))
    in_bronze, in_silver = F.col("newest.stamp").isNotNull(), F.col("stored") > 0
    return keys.groupBy(utc_date("published_at").alias("pub_date")).agg(
        F.count_if(in_bronze).alias("bronze_keys"), F.count_if(in_bronze & ~in_silver).alias("missing"),
        F.count_if(in_bronze & in_silver & ~F.col("newest.is_stored")).alias("outdated"),
        F.count_if(F.col("stored") > 1).alias("doubled"), F.count_if(~in_bronze).alias("orphaned"))
