"""Iterative graph algorithms on edge DataFrames.

Both algorithms iterate joins and aggregates until they converge. Each round's
table is written to the shared folder and read again, so a lost executor
recomputes at most one round. ``DataFrame.checkpoint()`` would not do: it keeps
the plan's estimated size, a product over all joins so far, and with it the
driver's memory doubles every round. Tables of nodes are joined by sorting:
long node names compress so well in files that Spark would take tables of many
times its limit for small, and send each through the driver to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.sources import storage
from newslake.workspace import new_run_dir


class _Rounds:
    """Tables of one iteration; those of earlier rounds are dropped."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: list[str] = []

    def write(self, table: DataFrame) -> DataFrame:
        path = new_run_dir(self.spark, "graph")
        table.write.parquet(path)
        self.written.append(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop_all_but_last(self) -> None:
        for path in self.written[:-1]:
            storage.remove_tree(path)
        del self.written[:-1]


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``a > b``."""
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    moved = links.join(least.hint("merge"), "b", "left").select("a", F.coalesce("m", "b").alias("b"))
    moved = moved.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    ends = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ends.where("a != b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where ``component`` is the smallest node of its
    connected component; nodes are those that appear in ``edges``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014). Every edge points from its
    greater node to its smaller one. The first step moves an edge's smaller
    end on to the least neighbour of that end, the second links a node and its
    smaller neighbours to the least of them. Chains halve each round, edges
    never grow in number, and in the end each node points to its component's
    smallest one.
    """
    rounds = _Rounds(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = rounds.write(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        # A table that a round leaves as it was has the same count and sum of hashes.
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = rounds.write(_star_round(links))
        rounds.drop_all_but_last()
    smallest = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank: ``node, rank`` summing to 1.

    ``edges`` holds directed ``src, dst, weight``; a node passes its rank to
    its out-neighbours in proportion to weight; nodes without out-edges
    spread theirs evenly over all nodes; the teleport share is
    ``(1 - damping) / N``. Iterates until the total change over
    ``check_every`` rounds is below ``tol``. Each round is one job: the
    dangling mass is a one-row aggregate joined into the round's plan.
    """
    spark: SparkSession = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    share = _Rounds(spark).write(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    tables = _Rounds(spark)
    ranks = tables.write(nodes.select("node", F.lit(1.0 / n).alias("rank")).join(has_out, "node", "left"))
    rounds = 0
    previous = ranks
    while True:
        rounds += 1
        dangling = ranks.where(F.col("has_out").isNull()).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling")
        ).withColumn("__one", F.lit(1))
        flow = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        rank = (
            F.lit((1.0 - damping) / n)
            + F.lit(damping) * F.col("dangling") / F.lit(float(n))
            + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
        )
        ranks = tables.write(
            ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left")
            .withColumn("__one", F.lit(1))
            .join(F.broadcast(dangling), "__one")
            .select("node", rank.alias("rank"), "has_out")
        )
        if rounds % check_every == 0:
            delta = ranks.join(previous.select("node", F.col("rank").alias("old")), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("old")))
            ).collect()[0][0]
            previous = ranks
            tables.drop_all_but_last()
            if delta < tol:
                return ranks.select("node", "rank")
