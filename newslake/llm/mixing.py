"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.text import words
from newslake.workspace import ensure_checkpoint_dir

# Hash ranges into which a source's documents are dealt to find its cut.
BINS = 1024


def fill(sizes: Sequence[float], weights: Sequence[float], max_epochs: float) -> list[float]:
    """Share ``sum(sizes)`` out by weight; no share exceeds ``max_epochs``
    times its size. What a capped source cannot take is shared by weight among
    the others, until none is above its cap."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while free:
        level = left / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * level > max_epochs * sizes[i]}
        for i in over or free:
            targets[i] = float(max_epochs * sizes[i]) if over else weights[i] * level
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0,
        seed: int = 17, into: str = "mix") -> DataFrame:
    """Add how often the mixture repeats each document.

    The sources, by code point with NULL last, weigh ``weights`` in turn,
    repeating. The mixture has as many words as all documents together. Column
    ``into`` (one of that name is replaced) holds ``size`` (words),
    ``source_size``, ``target`` (words of the source in the mixture) and
    ``copies``.

    A source's target is so many whole repetitions of it and a fraction. Every
    document is taken the whole number of times; those with the smallest
    seeded hashes are taken once more until the fraction is filled, so a
    source misses its target by half a document at most, and reruns agree.
    Repeated equal rows share a hash and are taken alike. Documents without
    words get the copies that their hash says. An empty table gives an empty
    table.

    Only one row per source reaches the driver, and from there all tasks, so
    texts are never shuffled. The cut is found among a
    source's hash ranges and then inside one of them, so a source that holds
    most of the corpus is never sorted as a whole.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.drop(into)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = docs.select("source", draw.alias("draw"), F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()

    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in found]
    targets = fill(sizes, [weights[i % len(weights)] for i in range(len(found))], max_epochs)
    plan = []
    for r, target in zip(found, targets, strict=True):
        whole = int(target // r["size"]) if r["size"] else 0
        plan.append((r["source"], r["size"], target, whole, target - whole * r["size"]))
    sources = spark.createDataFrame(plan, "s string, source_size long, target double, whole int, rest double")

    here = F.col("source").eqNullSafe(F.col("s"))
    bin_ = F.shiftright("draw", 64 - BINS.bit_length() + 1).alias("bin")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("size")
    bins = sized.groupBy("source", bin_).agg(F.sum("size").alias("size")).withColumn("before", before)
    cut = bins.join(sources, here).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
    cut = cut.select("s", F.col("bin").alias("cut_bin"), "before", "rest")

    inside = sized.join(cut, here & (bin_ == F.col("cut_bin"))).groupBy("s", "cut_bin", "before", "rest", "draw").agg(F.sum("size").alias("size"))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("draw")) - F.col("size") / 2
    last = inside.withColumn("middle", middle).groupBy("s").agg(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last_draw"),
        F.min("draw").alias("first_draw"),
    )
    last = {r["s"]: r["first_draw"] - 1 if r["last_draw"] is None else r["last_draw"] for r in last.collect()}
    # Whole repetitions alone leave nothing to draw, not even documents without words.
    plan = [(*p, last.get(p[0]) if p[4] > 0 else None) for p in plan]
    sources = F.broadcast(spark.createDataFrame(plan, "s string, source_size long, target double, whole int, rest double, last_draw long"))

    size = F.size(words(F.col("text"))).cast("long")
    extra = F.coalesce((draw <= F.col("p.last_draw")).cast("int"), F.lit(0))
    taken = F.struct(size.alias("size"), F.col("p.source_size"), F.col("p.target"), (F.col("p.whole") + extra).alias("copies"))
    joined = docs.alias("d").join(sources.alias("p"), F.col("d.source").eqNullSafe(F.col("p.s")))
    return joined.select("d.*", taken.alias(into))


def repeated(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as often as ``mix`` says."""
    names = docs.columns
    mixed = mix(docs, into="__mix", **options).where(F.col("__mix.copies") > 0)
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mix.copies")))).select(*names)
