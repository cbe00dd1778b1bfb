"""Exact nearest vectors, pruned by segment means and deviations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block: those searched at once, and queries.
ROWS, QUERIES = 4096, 1024
# Segments of a vector at each resolution, coarse to fine.
RESOLUTIONS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled by the root of its length.

    The squared distance of two rows' statistics is never above that of the
    rows, and the statistics keep a row's norm, so the inner product of two
    rows' statistics is never below that of the rows."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * math.sqrt(p.shape[1]) for p in parts]
    return np.stack(means + [p.std(axis=1) * math.sqrt(p.shape[1]) for p in parts], axis=1)


def best_of_block(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the rows of the block that can be among its ``k`` best
    of all rows, by inner product, ties to smaller ids.

    The other queries are rows too: the k-th best of them is a floor that the
    bounds of a row must reach at each resolution before its exact score is
    computed."""
    among = queries @ queries.T
    np.fill_diagonal(among, -np.inf)
    floors = np.partition(among, -k, axis=1)[:, -k] if len(queries) > k else np.full(len(queries), -np.inf)
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0))
    levels = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in RESOLUTIONS]
    bounds = levels[0][0] @ levels[0][1].T
    found = []
    for i, query in enumerate(queries):
        left = np.flatnonzero(bounds[i] >= floors[i] - slack[i])
        for of_queries, of_rows in levels[1:]:
            left = left[of_rows[left] @ of_queries[i] >= floors[i] - slack[i]]
        scores = rows[left] @ query
        # One more than k: the query itself may be among them.
        best = np.lexsort((ids[left], -scores))[: k + 1]
        found.append(left[best[scores[best] >= floors[i]]])
    return found


def nearest(vectors: DataFrame, k: int = 20, query_every: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest
    inner product for every query, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become
    ``floor(scale * x)``. Queries are the rows whose id is divisible by
    ``query_every``; every row but the query itself competes, a repeated row
    once for each time. Vectors that are NULL, without an id or with a NULL or
    non-finite component take no part; vectors of different lengths never
    meet. Scores are exact while they stay below 2**53.

    Blocks of queries meet blocks of rows, each pair in one task of bounded
    memory; only what can still be among the best leaves a block.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select("vec_id", codes.alias("codes")).groupBy("vec_id", "codes").agg(F.count("*").alias("copies"))
    rows = rows.withColumns({"length": F.size("codes"), "mark": F.xxhash64("vec_id", "codes")})

    n, n_queries = usable.select(F.count("*"), F.count(F.when(F.col("vec_id") % query_every == 0, 1))).first()
    row_blocks, query_blocks = max(1, math.ceil(n / ROWS)), max(1, math.ceil(n_queries / QUERIES))
    everywhere = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    home = lambda blocks: F.pmod("mark", F.lit(blocks)).cast("int")
    pair = ["length", "row_block", "query_block"]
    candidates = rows.withColumn("row_block", home(row_blocks)).withColumn("query_block", everywhere(query_blocks))
    queries = rows.where(F.col("vec_id") % query_every == 0)
    queries = queries.withColumn("query_block", home(query_blocks)).withColumn("row_block", everywhere(row_blocks))

    names = ["query_id", "query_mark", "times", "vec_id", "score", "copies"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: np.array(t["codes"].combine_chunks().flatten(), float).reshape(len(t), -1)
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        q, x = matrix(left), matrix(right)
        if not q.shape[1]:
            q, x = np.zeros((len(left), 1)), np.zeros((len(right), 1))
        column = lambda t, name: np.array(t[name])
        ids, copies, marks = column(right, "vec_id"), column(right, "copies"), column(right, "mark")
        out = []
        for i, found in enumerate(best_of_block(q, x, ids, k)):
            query_id, mark, times = (left[c][i].as_py() for c in ("vec_id", "mark", "copies"))
            others = copies[found] - ((ids[found] == query_id) & (marks[found] == mark))
            part = np.stack([ids[found], (x[found] @ q[i]).astype(np.int64), others])[:, others > 0]
            out.append(np.vstack([np.tile([[query_id], [mark], [times]], part.shape[1]), part]))
        return pa.table(dict(zip(names, map(pa.array, np.hstack(out)), strict=True)))

    schema = ", ".join(f"{n} long" for n in names)
    found = queries.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInArrow(search, schema)

    order = Window.partitionBy("query_id", "query_mark").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    best = best.withColumn("before", F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("copies"))
    ranks = F.sequence(F.col("before") + 1, F.least(F.col("before") + F.col("copies"), F.lit(k)))
    ranked = best.where(F.col("before") < k).withColumn("rank", F.explode(ranks))
    ranked = ranked.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
