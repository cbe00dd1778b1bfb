"""Drawing documents so that they resemble a target collection."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.text import map_rows
from newslake.workspace import ensure_checkpoint_dir

# Word n-grams are counted in so many buckets.
BUCKETS = 10_000
# Rows of a sorted run, and runs at most; the splitters' sample holds one row
# for each pair of runs.
RUN, RUNS = 50_000, 1_000

# A-Z become lower case; ASCII other than letters and digits parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words.

    The checksum of a run continues the checksum of the run without its last
    word, so no run is ever put together."""
    tokens = text.translate(_FOLD).split()
    if not tokens:
        return 0, np.zeros(0, np.int64)
    spaced = [b" " + w for w in tokens]
    ones = [*map(crc32, tokens)]
    twos = [*map(crc32, spaced[1:], ones)]
    threes = [*map(crc32, spaced[2:], twos)]
    return len(tokens), np.array(ones + twos + threes, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks send one
    count for each bucket, however many texts they read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the source, in
    thousandths, rounded down; every bucket counts one feature more."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Seeded Gumbel noise in thousandths: the documents with the highest
    weights plus noise are a draw without replacement by weight."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def scored(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def start():
        def each(batch: dict) -> dict:
            found = [feature_buckets(text) for text in batch["text"]]
            weight = [int(gain[buckets].sum()) for _, buckets in found]
            return {"doc_id": batch["doc_id"], "n_words": [n for n, _ in found], "n_features": [len(b) for _, b in found],
                    "weight": weight, "score": [w + noise(i, seed) for w, i in zip(weight, batch["doc_id"], strict=True)]}

        return each

    return map_rows(docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")), start, SCORED)


def ranked(rows: DataFrame, draw: int, run: int = RUN) -> DataFrame:
    """Add ``rank`` to the ``draw`` rows with the highest ``score`` (ties to
    the smaller ``doc_id``, NULL last): 1, 2, 3 and so on; NULL for all others.

    Parallel sorting by regular sampling. Every run is sorted where it lies,
    and rows at regular places in it are its sample; the sample's own regular
    places split all runs into segments of at most twice the mean size. Counts
    of the segments before give a segment's first rank. Only segments that the
    draw reaches are exchanged and merged, by Spark's sort, which can spill."""
    total = rows.count()
    runs = max(1, min(RUNS, total // run))
    step = max(1, total // runs**2)
    key = lambda score, doc_id: (-score, doc_id is None, doc_id or 0)

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(range(-(seen + 1) % step, len(batch), step), pa.int64()))
            seen += len(batch)

    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    sample = rows.select("score", "doc_id").coalesce(runs).sortWithinPartitions(*order).mapInArrow(regular, "score long, doc_id long")
    sample = sorted(key(*r) for r in sample.collect())
    splitters = sample[runs - 1 :: runs]

    def start():
        def each(batch: dict) -> dict:
            return batch | {"segment": [bisect_right(splitters, key(*r)) for r in zip(batch["score"], batch["doc_id"], strict=True)]}

        return each

    placed = map_rows(rows, start, f"{SCORED}, segment int").checkpoint()
    sizes = dict(placed.groupBy("segment").count().collect())
    before = dict(zip(sorted(sizes), accumulate((sizes[s] for s in sorted(sizes)), initial=0)))
    reached = [s for s in before if before[s] < draw]
    if not reached:
        return placed.drop("segment").withColumn("rank", F.lit(None).cast("long"))
    first = F.create_map(*(F.lit(x).cast(t) for s in reached for x, t in ((s, "int"), (before[s], "long"))))
    place = first[F.col("segment")] + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    merged = placed.where(F.col("segment") <= max(reached)).withColumn("rank", place)
    merged = merged.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return merged.unionByName(placed.where(F.col("segment") > max(reached)), allowMissingColumns=True).drop("segment")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document.

    Features are runs of one to three words (letters and digits, with A-Z in
    lower case). A document's ``weight`` is the log ratio of its features'
    shares in ``target`` and in ``docs``; ``score`` adds seeded noise. Of the
    documents with ``least_words`` or more, ``percent`` with the highest scores
    are drawn and ranked. NULL and empty texts have weight 0 and are never
    drawn; repeated rows are documents of their own. An empty table gives no
    rows, and an empty target is like one that holds every bucket once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = scored(docs, target, seed).checkpoint()
    long = rows.where(F.col("n_words") >= least_words)
    found = ranked(long, long.count() * percent // 100)
    found = found.unionByName(rows.where(F.col("n_words") < least_words), allowMissingColumns=True)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents themselves, with the columns of ``docs``."""
    drawn = importance_ranks(docs, target, **options).where("rank IS NOT NULL").select(F.col("doc_id").alias("__drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("__drawn")), "left_semi")
