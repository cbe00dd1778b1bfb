"""Tables maintained by the streaming jobs: versioned and keyed Parquet tables.

``VersionedTable`` replaces its whole content by writing a new version
folder and then moving a ``_current`` pointer to it, so a reader always sees
a complete version and never a missing table.

``StagedTable`` changes whole partitions, batch by batch, each batch once.

``SilverTable`` is the keyed article table. It is partitioned by the UTC
publication date and a hash bucket of the url, both functions of the key, so
a key never changes partition and an upsert only rewrites the partitions a
batch touches. A hidden ``_ingested`` stamp lets the newest delivery of a feed
win whatever order batches arrive in; ``_feed`` names the feed.

``NamedTable`` is a versioned table that SQL reads by its name.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.times import utc_date
from newslake.operators.dedupe import has_key, latest_per_key
from newslake.schemas import SILVER, SILVER_COLUMNS
from newslake.sources import storage

KEY = ["url", "published_at"]
INGESTED = "_ingested"
FEED = "_feed"
PUB_DATE = "pub_date"
BUCKET = "key_bucket"
# Who wrote a folder: the merge of keyed rows, or the batch that added keyless ones.
ADDED_BY = "added_by"
MERGED = "merge"
# Feed of the row that stands in a folder whose rows were taken down: replacing
# a folder takes at least one row. The next upsert there drops it.
REMOVED = "removed"
PARTITIONS = [PUB_DATE, BUCKET, ADDED_BY]
# Rows of a folder that one task merges; more are dealt to several by url.
MERGE_ROWS = 200_000
# Bodies take about a third less room than with Spark's default, and every
# upsert writes whole folders, twice.
COMPRESSION = "zstd"
# Folder name Spark gives the partition of a NULL value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SILVER_STORAGE = T.StructType(
    SILVER.fields
    + [
        T.StructField(INGESTED, T.TimestampType()),
        T.StructField(FEED, T.StringType()),
        T.StructField(PUB_DATE, T.DateType()),
        T.StructField(BUCKET, T.IntegerType()),
        T.StructField(ADDED_BY, T.StringType()),
    ]
)


class VersionedTable:
    """A table whose every write is a new version behind a ``_current`` pointer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def pointer(self) -> str:
        return f"{self.path}/_current"

    def current_version(self) -> str | None:
        text = storage.read_text(self.pointer)
        return text.strip() if text else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.path} has no published version")
        return self.spark.read.parquet(f"{self.path}/{version}")

    def publish(self, df: DataFrame, version: str) -> int:
        """Write ``df`` to a new folder named after ``version`` and point
        readers at it; returns its row count. Nothing existing is replaced."""
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        target = f"{self.path}/{folder}"
        df.write.mode("errorifexists").parquet(target)
        storage.write_text(self.pointer, folder)
        return self.spark.read.parquet(target).count()

    def current_is(self, version: str) -> bool:
        """Whether the published folder was written for ``version``."""
        current = self.current_version()
        return current is not None and current.startswith(f"{version}-")


class NamedTable(VersionedTable):
    """A versioned table with a name in the catalog.

    Each version replaces the one before as a whole: the name moves to the new
    folder, while queries that have started keep reading the old one. A name
    that belongs to a table whose files the catalog manages is refused."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, path)
        self.name = name

    def publish(self, df: DataFrame, version: str | None = None) -> int:
        catalog = self.spark.catalog
        exists = catalog.tableExists(self.name)
        if exists and catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} is not a published table")
        rows = super().publish(df, version or "v")
        folder = f"{self.path}/{self.current_version()}"
        if exists and self.spark.table(self.name).schema == self.read().schema:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
        else:
            # Only the name goes; the files of an external table stay.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            catalog.createTable(self.name, folder, "parquet")
        catalog.refreshTable(self.name)
        return rows


class StagedTable:
    """A partitioned Parquet table that changes in batches, each applied once.

    A batch is written aside; ``_pending`` then names that stage, its folders
    replace those of the table, and a marker records the batch. Whoever comes
    next first finishes a pending batch, so one writer never publishes over
    another's changes. A batch id must differ from all others of the table,
    whoever writes them: see ``with_own_ids``. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partitions: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage_schema = schema
        self.partitions = partitions

    @property
    def data(self) -> str:
        return f"{self.path}/data"

    def marker(self, batch_id: int | str) -> str:
        return f"{self.path}/_batches/{batch_id}"

    def create_if_missing(self) -> None:
        if not storage.exists(self.data):
            empty = self.spark.createDataFrame([], self.storage_schema)
            empty.write.mode("errorifexists").partitionBy(*self.partitions).parquet(self.data)

    def read_storage(self) -> DataFrame:
        return self.content(self.spark.read.schema(self.storage_schema).parquet(self.data))

    def content(self, stored: DataFrame) -> DataFrame:
        """``stored`` without rows that only keep a folder in place."""
        return stored

    def read_folders(self, folders: list[str]) -> DataFrame:
        """The stored rows of those partition folders that exist; no other
        folder is listed or read."""
        paths = storage.existing([f"{self.data}/{folder}" for folder in folders])
        if not paths:
            return self.spark.createDataFrame([], self.storage_schema)
        return self.content(self.spark.read.schema(self.storage_schema).option("basePath", self.data).parquet(*paths))

    def by_folder(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt so that a folder gets one file, or several where it
        is large."""
        return rows.hint("rebalance", *[F.col(p) for p in self.partitions])

    def apply(
        self,
        batch_id: int | str,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        on_change: Callable[[DataFrame, DataFrame, str], None] | None = None,
    ) -> bool:
        """Replace the partitions in ``merge(rows)`` by its rows, once per
        ``batch_id``; ``merge`` brings the rows of a folder together (see
        ``by_folder``). ``on_change(old, new, batch_id)`` sees these partitions
        before and after; it may be called again for a batch that was
        interrupted. Returns False if the batch had been applied before."""
        self.create_if_missing()
        if self._finish_pending(on_change) == str(batch_id):
            return True
        if storage.exists(self.marker(batch_id)):
            return False
        # A fresh folder per attempt: what an interrupted one left stays alone.
        staging = f"{self.path}/_staging/{batch_id}-{uuid.uuid4().hex[:12]}"
        rows = rows.persist()
        try:
            merge(rows).write.mode("errorifexists").partitionBy(*self.partitions).parquet(staging, compression=COMPRESSION)
        finally:
            rows.unpersist()
        storage.write_text(f"{self.path}/_pending", json.dumps({"batch": str(batch_id), "staging": staging}))
        self._finish_pending(on_change)
        storage.remove_tree(staging)
        return True

    def _finish_pending(self, on_change) -> str | None:
        """Publish the pending batch, if there is one; returns its id."""
        text = storage.read_text(f"{self.path}/_pending")
        pending = json.loads(text) if text else None
        if pending is None or storage.exists(self.marker(pending["batch"])):
            return None
        staging = pending["staging"]
        staged = self.spark.read.schema(self.storage_schema).parquet(staging)
        if on_change is not None:
            folders = [""]
            for _ in self.partitions:
                folders = [f"{f}{name}/" for f in folders for name in storage.list_dirs(f"{staging}/{f}") if "=" in name]
            on_change(self.read_folders([f.rstrip("/") for f in folders]), self.content(staged), pending["batch"])
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions)
            .parquet(self.data, compression=COMPRESSION)
        )
        storage.write_text(self.marker(pending["batch"]), "done")
        return pending["batch"]


def with_own_ids(checkpoint_dir: str, apply: Callable[[DataFrame, str], object]) -> Callable[[DataFrame, int], None]:
    """``apply`` as a ``foreachBatch`` function whose batch ids no other query
    uses. Every new checkpoint counts its batches from 0; the query id that it
    holds tells them apart and stays the same over restarts."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(storage.read_text(f"{checkpoint_dir}/metadata"))["id"]
        apply(batch, f"{query_id}-{batch_id}")

    return apply_batch


def day_folder(column: str, day: dt.date | None) -> str:
    return f"{column}={NULL_PARTITION if day is None else day.isoformat()}"


class SilverTable(StagedTable):
    """Keyed Silver table on Parquet with batch-idempotent upserts.

    ``key_buckets`` splits each publication day into that many url-hash
    buckets; size it so that one (day, bucket) folder stays around a few
    hundred megabytes (one bucket suits small tables, hundreds suit a
    table of many terabytes), since an upsert rewrites whole folders. It is
    fixed when the table is created: later values are ignored.

    Rows without a key never match, so each batch adds its own in a folder of
    their own and leaves earlier ones alone.

    Urls that were taken down are listed beside the data and never come back.
    """

    def __init__(self, spark: SparkSession, path: str, key_buckets: int = 1):
        super().__init__(spark, path, SILVER_STORAGE, PARTITIONS)
        self.withdrawn = VersionedTable(spark, f"{self.path}/_withdrawn")
        stored = storage.read_text(f"{self.path}/_key_buckets")
        self.key_buckets = int(stored) if stored else key_buckets

    def create_if_missing(self) -> None:
        """Create the empty table with its fifteen columns (plus storage columns)."""
        stored = storage.read_text(f"{self.path}/_key_buckets")
        if stored:
            self.key_buckets = int(stored)
        else:
            storage.write_text(f"{self.path}/_key_buckets", str(self.key_buckets))
        super().create_if_missing()

    def read(self) -> DataFrame:
        """The fifteen Silver columns."""
        return self.read_storage().select(*SILVER_COLUMNS)

    def publish_view(self, name: str) -> None:
        """Let SQL read the fifteen columns as ``name``. The view always shows
        the stored rows of the moment; only one made while the table is empty
        has to be made again."""
        if storage.list_dirs(self.data):
            source = f"SELECT {', '.join(SILVER_COLUMNS)} FROM parquet.`{self.data}` WHERE NOT {FEED} <=> '{REMOVED}'"
        else:
            source = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SILVER.fields) + " WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {source}")

    def with_storage_columns(self, enriched: DataFrame, batch_id: int | str, feed: str = "bronze") -> DataFrame:
        """Silver rows (with ``ingestion_tms``) in storage layout."""
        keyed = has_key(KEY)
        return enriched.select(
            *SILVER_COLUMNS,
            F.col("ingestion_tms").alias(INGESTED),
            F.lit(feed).alias(FEED),
            F.when(keyed, utc_date(F.col("published_at"))).alias(PUB_DATE),
            F.when(keyed, F.pmod(F.xxhash64("url"), F.lit(self.key_buckets))).cast("int").alias(BUCKET),
            F.when(keyed, F.lit(MERGED)).otherwise(F.lit(f"batch-{batch_id}")).alias(ADDED_BY),
        )

    def _merged(self, batch: DataFrame, feed: str) -> DataFrame:
        """The batch's keyed rows merged with the folders they touch, and its
        keyless rows. The list of folders is bounded by days times buckets.
        Stored rows of another feed are older than any row of the batch.

        A key never leaves its folder, so rows are dealt by folder once, both
        to find the latest of each key and to write them."""
        keyed = batch.where(F.col(ADDED_BY) == MERGED)
        folder = lambda r: f"{day_folder(PUB_DATE, r[PUB_DATE])}/{BUCKET}={r[BUCKET]}/{ADDED_BY}={MERGED}"
        stored = self.read_folders([folder(r) for r in keyed.select(PUB_DATE, BUCKET).distinct().collect()])
        comparable = F.coalesce(F.col(FEED), F.lit("bronze")) == feed
        rows = stored.unionByName(keyed).withColumn("__order", F.struct(comparable, INGESTED))
        # Rows are counted from the files' footers and the cached batch.
        largest = rows.groupBy(PUB_DATE, BUCKET).count().agg(F.max("count")).first()[0] or 0
        rows = rows.withColumn("__part", F.pmod(F.xxhash64("url"), F.lit(1 + largest // MERGE_ROWS)))
        place = [*PARTITIONS, "__part"]
        latest = latest_per_key(rows.repartition(*place), [*KEY, *place], "__order").drop("__order", "__part")
        return latest.unionByName(self.by_folder(batch.where(F.col(ADDED_BY) != MERGED)))

    def upsert(
        self,
        enriched_batch: DataFrame,
        batch_id: int | str,
        on_change: Callable[[DataFrame, DataFrame, str], None] | None = None,
        feed: str = "bronze",
    ) -> bool:
        """Merge one batch of enriched rows (with ``ingestion_tms``) by key.

        A key present in both keeps the newer delivery, whole, NULLs included;
        keyless rows are inserted. Stamps of different feeds don't compare: a
        batch replaces what another ``feed`` stored. Only touched partitions
        are rewritten, and a batch id is applied once (see
        ``StagedTable.apply``).
        """
        self.create_if_missing()
        rows = self.with_storage_columns(self._admitted(enriched_batch), batch_id, feed)
        return self.apply(batch_id, rows, lambda batch: self._merged(batch, feed), on_change)

    def content(self, stored: DataFrame) -> DataFrame:
        return stored.where(~F.col(FEED).eqNullSafe(REMOVED))

    def _admitted(self, rows: DataFrame) -> DataFrame:
        """``rows`` whose url has not been taken down; those without one stay."""
        return rows.join(self.withdrawn.read(), "url", "left_anti") if self.withdrawn.exists() else rows

    def take_down(self, urls: DataFrame, on_change: Callable[[DataFrame, DataFrame, str], None] | None = None) -> None:
        """Remove every row with a ``url`` in ``urls``, whatever its other
        columns, and keep later deliveries of it out, replays included.

        The list is stored before any row goes, so a call that was interrupted
        is completed by repeating it; a repeat after that changes nothing. Only
        folders that hold a listed url are rewritten. No upsert may run at the
        same time."""
        self.create_if_missing()
        self._finish_pending(on_change)
        listed = urls.select("url").where(F.col("url").isNotNull()).distinct()
        new = self._admitted(listed)
        if not new.isEmpty():
            self.withdrawn.publish(self.withdrawn.read().union(new) if self.withdrawn.exists() else new, "urls")
        if not self.withdrawn.exists():
            return
        held = self.read_storage().join(self.withdrawn.read(), "url", "left_semi").select(*PARTITIONS).distinct()
        # Bounded by days times buckets, and batches that brought keyless rows.
        folders = held.collect()
        if not folders:
            return
        part = lambda name, value: f"{name}={NULL_PARTITION if value is None else value}"
        rest = self._admitted(self.read_folders(["/".join(part(p, row[p]) for p in PARTITIONS) for row in folders]))
        places = self.spark.createDataFrame(folders, held.schema).withColumn(FEED, F.lit(REMOVED))
        self.apply(f"takedown-{uuid.uuid4().hex[:12]}", places, lambda rows: self.by_folder(rest.unionByName(rows, allowMissingColumns=True)), on_change)


class DailyKeyedTable(StagedTable):
    """A result table keyed by ``keys`` and partitioned by the UTC day of a
    time column, for streaming aggregates in update mode.

    Each micro-batch replaces the rows of the keys it updated and rewrites
    only the days it touches, so the table never outgrows its result.
    """

    DAY = "day"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], time_col: str):
        super().__init__(spark, path, T.StructType(schema.fields + [T.StructField(self.DAY, T.DateType())]), [self.DAY])
        self.schema = schema
        self.keys = keys
        self.time_col = time_col

    def read(self) -> DataFrame:
        if not storage.exists(self.data):
            return self.spark.createDataFrame([], self.schema)
        return self.read_storage().drop(self.DAY)

    def stored_days(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the days that ``rows`` touch."""
        days = [r[0] for r in rows.select(self.DAY).distinct().collect()]
        return self.read_folders([day_folder(self.DAY, day) for day in days])

    def without_keys_of(self, rows: DataFrame, others: DataFrame) -> DataFrame:
        """``rows`` whose key is not in ``others``. Keys may be NULL (an unknown
        outlet is a group too), so they are matched NULL-safely."""
        keys = others.select(*[F.col(k).alias(f"__u_{k}") for k in self.keys])
        same_key = reduce(and_, [rows[k].eqNullSafe(keys[f"__u_{k}"]) for k in self.keys])
        return rows.join(keys, same_key, "left_anti")

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, utc_date(F.col(self.time_col)).alias(self.DAY))

    def replace(self, updates: DataFrame, batch_id: int | str) -> None:
        """Let ``updates`` take the place of the rows with their keys."""
        self.apply(batch_id, self._with_day(updates),
                   lambda rows: self.by_folder(self.without_keys_of(self.stored_days(rows), rows).unionByName(rows)))

    def add_new(self, rows: DataFrame, batch_id: int | str) -> None:
        """Add the rows whose keys the table does not hold yet."""

        def merge(new: DataFrame) -> DataFrame:
            stored = self.stored_days(new)
            return self.by_folder(stored.unionByName(self.without_keys_of(new, stored)))

        self.apply(batch_id, self._with_day(rows), merge)
