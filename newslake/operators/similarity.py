"""Similarity jobs: near-duplicate bodies, story clusters, outlet similarity.

None of them compares all pairs. Near-duplicates are found by MinHash
banding (Broder, "On the resemblance and containment of documents", 1997;
Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", ch. 3): only
articles sharing a band signature become candidates, and every candidate's
exact Jaccard similarity is computed before it is kept. Stories link only
consecutive articles within a shared keyword set, which yields the same
connected components as linking every close pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.text import word_tokens
from newslake.operators.graph import connected_components
from newslake.workspace import ensure_checkpoint_dir

# Shingle length (words), MinHash bands and rows per band. With 20 bands of
# 5 rows a pair with Jaccard 0.8 becomes a candidate with probability 0.9996.
SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5


def shingles(words, k: int = SHINGLE_WORDS):
    """Distinct runs of ``k`` consecutive words, joined by spaces."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - k),
            lambda i: F.array_join(F.slice(words, i + 1, k), " "),
        )
    )


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that all bits depend on all input bits."""
    for _ in range(2):
        codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(32))


def shingle_codes(words: np.ndarray, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit codes of all runs of ``k`` words, given the words' codes."""
    n = max(0, len(words) - k + 1)
    codes = np.zeros(n, np.uint64)
    for i in range(k):
        codes = _mixed(codes + words[i : i + n])
    return np.unique(codes)


def band_signatures(codes: np.ndarray, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One code per band, made of ``rows`` MinHash values, each the minimum of
    a seeded hash over the shingles."""
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(codes), 4096):
        least = np.minimum(least, _mixed(codes[at : at + 4096] ^ seeds).min(axis=1))
    signature = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        signature = _mixed(signature + row)
    return signature


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles and band signatures of bodies given as word codes."""
    for batch in batches:
        words = batch["words"]
        ends, values = words.offsets.to_numpy(), words.values.to_numpy().view(np.uint64)
        codes = [shingle_codes(values[start:end]) for start, end in zip(ends, ends[1:])]
        lists = [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (codes, map(band_signatures, codes))]
        yield pa.RecordBatch.from_arrays([batch["body"], *lists], ["body", "sh", "bands"])


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicates(silver: DataFrame, threshold: float = 0.8, min_words: int = 50) -> DataFrame:
    """Url pairs (``url_a < url_b``) whose bodies have shingle Jaccard
    similarity at least ``threshold``; the greatest value per url pair.

    Bodies are compared once each, however many urls carry them; pairs of
    bodies are then expanded to pairs of urls. Words and shingles are 64-bit
    codes from the start, so no text is shuffled or compared."""
    ensure_checkpoint_dir(silver.sparkSession)
    words = silver.where(F.col("url").isNotNull() & F.col("content").isNotNull()).select("url", word_tokens(F.col("content")).alias("__w"))
    articles = words.select(
        "url", F.sha2(F.array_join("__w", " "), 256).alias("body"), F.transform("__w", lambda w: F.xxhash64(w)).alias("words")
    ).checkpoint().where(F.size("words") >= min_words)
    urls = articles.select("url", "body").distinct()
    docs = articles.groupBy("body").agg(F.first("words").alias("words"))
    docs = docs.mapInArrow(_shingled, "body string, sh array<long>, bands array<long>").checkpoint()
    keys = docs.select("body", F.posexplode("bands").alias("band", "sig"))
    a, b = keys.alias("a"), keys.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.sig") == F.col("b.sig")))
        .where(F.col("a.body") < F.col("b.body"))
        .select(F.col("a.body").alias("body_a"), F.col("b.body").alias("body_b"))
        .distinct()
    )
    da = docs.select(F.col("body").alias("body_a"), F.col("sh").alias("sh_a"))
    db = docs.select(F.col("body").alias("body_b"), F.col("sh").alias("sh_b"))
    similar = (
        candidates.join(da, "body_a").join(db, "body_b")
        .select("body_a", "body_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    shared = urls.groupBy("body").count().where("count > 1")
    equal = shared.select(F.col("body").alias("body_a"), F.col("body").alias("body_b"), F.lit(1.0).alias("jaccard"))
    ua = urls.select(F.col("body").alias("body_a"), F.col("url").alias("a"))
    ub = urls.select(F.col("body").alias("body_b"), F.col("url").alias("b"))
    pairs = similar.unionByName(equal).join(ua, "body_a").join(ub, "body_b")
    # Two different bodies can meet in either order of their urls.
    pairs = pairs.where((F.col("a") < F.col("b")) | ((F.col("body_a") != F.col("body_b")) & (F.col("a") > F.col("b"))))
    return pairs.groupBy(F.least("a", "b").alias("url_a"), F.greatest("a", "b").alias("url_b")).agg(F.max("jaccard").alias("jaccard"))


def keyword_subsets(keywords, k: int = 4):
    """All ``k``-keyword subsets of a set of at most ``k + 1`` keywords, as
    sorted ``|``-joined keys (one or ``k + 1`` subsets)."""
    kw = F.array_sort(F.array_distinct(keywords))
    n = F.size(kw)
    drop_one = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.array_join(F.filter(kw, lambda x, j: j != i), "|"),
    )
    return F.when(n == k, F.array(F.array_join(kw, "|"))).when(n == k + 1, drop_one).otherwise(
        F.array().cast("array<string>")
    )


def story_links(silver: DataFrame, shared: int = 4, hours: int = 24) -> DataFrame:
    """Url links ``src, dst`` spanning the same components as linking every
    two articles that share ``shared`` keywords within ``hours`` hours.

    Within each keyword set, articles sorted by time are linked to their
    predecessor when close enough; a close pair is then always joined by a
    chain of such links. Chains run per (keyword set, day), and each day's
    first article is linked to the previous day's last one, so no window
    holds more than one day of one keyword set.
    """
    gap = F.expr(f"INTERVAL {hours} HOURS")
    rows = silver.where(F.col("url").isNotNull() & F.col("published_at").isNotNull()).select(
        "url", "published_at", F.explode(keyword_subsets(F.col("top_keywords"), shared)).alias("kset")
    )
    rows = rows.withColumn("__day", F.floor(F.unix_micros("published_at") / 86_400_000_000))
    in_day = Window.partitionBy("kset", "__day").orderBy("published_at", "url")
    within = (
        rows.withColumn("__prev_url", F.lag("url").over(in_day))
        .withColumn("__prev_at", F.lag("published_at").over(in_day))
        .where(F.col("__prev_url").isNotNull() & (F.col("published_at") <= F.col("__prev_at") + gap))
        .select(F.col("__prev_url").alias("src"), F.col("url").alias("dst"))
    )
    ends = rows.groupBy("kset", "__day").agg(
        F.min_by(F.struct("published_at", "url"), F.struct("published_at", "url")).alias("first"),
        F.max_by(F.struct("published_at", "url"), F.struct("published_at", "url")).alias("last"),
    )
    by_day = Window.partitionBy("kset").orderBy("__day")
    across = (
        ends.withColumn("__prev_last", F.lag("last").over(by_day))
        .where(
            F.col("__prev_last").isNotNull()
            & (F.col("first.published_at") <= F.col("__prev_last.published_at") + gap)
        )
        .select(F.col("__prev_last.url").alias("src"), F.col("first.url").alias("dst"))
    )
    return within.unionByName(across).where(F.col("src") != F.col("dst")).distinct()


def story_clusters(silver: DataFrame) -> DataFrame:
    """``url, story_id, story_size``: connected stories of two or more urls;
    the id is the smallest url of the story."""
    comp = connected_components(story_links(silver), "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("story_size"))
    # Sorted rather than sent to every executor through the driver.
    return comp.join(sizes.hint("merge"), "component").select(
        F.col("node").alias("url"), F.col("component").alias("story_id"), "story_size"
    )


def source_similarity(silver: DataFrame, min_rows: int = 50, n: int = 5) -> DataFrame:
    """For each outlet with at least ``min_rows`` articles, the ``n`` most
    similar such outlets by cosine of keyword-article counts (ties by name).

    Dot products come from joining outlet vectors on keyword, so only
    outlets sharing a keyword are paired; outlets with fewer than ``n``
    such partners are completed with zero-similarity outlets in name
    order, taken from the ``n + 1`` first names only.
    """
    rows = silver.where(F.col("source_name").isNotNull())
    qualified = rows.groupBy("source_name").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_rows)
    vec = (
        rows.join(qualified.select("source_name"), "source_name", "left_semi")
        .select("source_name", F.explode(F.array_distinct("top_keywords")).alias("kw"))
        .groupBy("source_name", "kw")
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
    )
    norms = vec.groupBy("source_name").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("norm"))
    a = vec.select(F.col("source_name").alias("s"), "kw", F.col("c").alias("ca"))
    b = vec.select(F.col("source_name").alias("o"), "kw", F.col("c").alias("cb"))
    dots = a.join(b, "kw").where(F.col("s") != F.col("o")).groupBy("s", "o").agg(
        F.sum(F.col("ca") * F.col("cb")).alias("dot")
    )
    na = norms.select(F.col("source_name").alias("s"), F.col("norm").alias("na"))
    nb = norms.select(F.col("source_name").alias("o"), F.col("norm").alias("nb"))
    cos = dots.join(na, "s").join(nb, "o").select("s", "o", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine"))
    first_names = [r[0] for r in qualified.select("source_name").orderBy("source_name").limit(n + 1).collect()]
    fill = (
        qualified.select(F.col("source_name").alias("s"), F.explode(F.array(*[F.lit(x) for x in first_names])).alias("o"))
        .where(F.col("s") != F.col("o"))
        .select("s", "o", F.lit(0.0).alias("cosine"))
    ) if first_names else None
    best = (cos.unionByName(fill) if fill is not None else cos).groupBy("s", "o").agg(F.max("cosine").alias("cosine"))
    w = Window.partitionBy("s").orderBy(F.col("cosine").desc(), F.col("o"))
    return (
        best.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(F.col("s").alias("source_name"), "rank", F.col("o").alias("other_source"), "cosine")
    )


def story_timeline(silver: DataFrame, stories: DataFrame) -> DataFrame:
    """Per story of ``story_clusters``: distinct urls, first and last
    publication, and its outlets in the order they joined (ties by name)."""
    rows = silver.where(F.col("published_at").isNotNull()).join(stories.select("url", "story_id").hint("merge"), "url")
    # One row for each outlet of a story; urls are counted apart from them.
    joined = rows.groupBy("story_id", "source_name").agg(F.min("published_at").alias("first"), F.max("published_at").alias("last"))
    outlet = F.when(F.col("source_name").isNotNull(), F.struct("first", "source_name"))
    spans = joined.groupBy("story_id").agg(
        F.min("first").alias("first_published"), F.max("last").alias("last_published"),
        F.transform(F.array_sort(F.collect_list(outlet)), lambda o: o["source_name"]).alias("outlets"))
    sizes = rows.groupBy("story_id").agg(F.countDistinct("url").alias("articles"))
    return sizes.join(spans.hint("merge"), "story_id").select("story_id", "articles", "first_published", "last_published", "outlets")
