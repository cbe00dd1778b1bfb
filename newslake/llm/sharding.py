"""Shuffling documents into shards in two passes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.workspace import new_run_dir

# Text bytes of a bucket that one task shuffles in memory.
BUCKET_BYTES = 16 << 20


def shard_of(doc_id: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the id is highest. One more shard
    takes rows from the others only into itself."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.xxhash64(F.lit(seed), s, doc_id))
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shuffled(docs: DataFrame, shards: int = 24, seed: int = 29, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` and ``slot``, the place in the shard's random order.

    The first pass scatters documents by seeded hashes of id and text into
    buckets that fit in a task's memory; the second runs a seeded Fisher-Yates
    shuffle on each bucket. A shard is its buckets one after another, and
    slots count its rows from 0 without gaps.

    The id alone decides the shard. Rows of one id, or without an id, share a
    shard but spread over its buckets by their texts. NULL texts count as
    empty; columns named ``shard`` or ``slot`` are replaced; an empty table
    gives an empty table. Reruns agree.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(stored_size(F.col("text")))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text"))
    dealt = {"shard": shard_of(F.col("doc_id"), shards, seed), "__bucket": F.pmod(place, F.lit(buckets)).cast("int")}

    counts = docs.select(*(c.alias(n) for n, c in dealt.items())).groupBy(*dealt).count()
    start = F.sum("count").over(Window.partitionBy("shard").orderBy("__bucket")) - F.col("count")
    starts = counts.select("shard", "__bucket", start.alias("__start"))

    scattered = docs.withColumns(dealt | {"__place": place, "slot": F.lit(0).cast("long")})

    def fisher_yates(key: tuple, bucket: pa.Table, start: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("__place", "ascending"), ("doc_id", "ascending")])
        order = np.random.default_rng([seed, *(k.as_py() for k in key)]).permutation(len(bucket))
        bucket = bucket.take(pa.array(order))
        at = bucket.schema.get_field_index("slot")
        return bucket.set_column(at, bucket.schema.field(at), pa.array(start["__start"][0].as_py() + np.arange(len(bucket))))

    # The buckets' starts come along by cogroup, so texts are shuffled once.
    groups = scattered.groupBy(*dealt).cogroup(starts.groupBy(*dealt))
    return groups.applyInArrow(fisher_yates, scattered.schema).select(*docs.columns, "shard", "slot")


def write_shards(docs: DataFrame, path: str | None = None, **options) -> str:
    """Write ``shuffled(docs)`` as one Parquet folder per shard, rows in slot
    order within each file. Returns the folder: ``path``, which must not exist
    yet, or a new one in the shared folder."""
    path = path or new_run_dir(docs.sparkSession, "shards")
    shuffled(docs, **options).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return path
