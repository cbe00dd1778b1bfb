"""Groups of documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newslake.llm.text import map_rows
from newslake.operators.graph import connected_components
from newslake.workspace import ensure_checkpoint_dir

SEED = 42
# A fingerprint is a ring of four segments of 16 bits.
SEGMENTS, WIDTH = 4, 16
# Fingerprints of a bucket, of a block of one segment value at least, and pairs
# compared at once.
BUCKET, BLOCK, PAIRS = 1 << 15, 1 << 11, 1 << 20

# Row b holds the bits of byte b, the highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACES = np.arange(8) * 256


def fingerprint(tokens: list[bytes], width: int = 3) -> int:
    """SimHash of a text's words: bit by bit what more than half of its
    shingles' hashes hold. A shorter text is one shingle; no words give 0."""
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(width))) if len(tokens) >= width else [tokens]
    n = max(1, len(tokens) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8", n)
    counts = np.zeros(8 * 256, np.int64)
    for at in range(0, n, PAIRS):
        counts += np.bincount((hashes[at : at + PAIRS].view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=8 * 256)
    ones = counts.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > n).tobytes(), "big")


def _pairs(a: np.ndarray, b: np.ndarray, budget: int):
    """Places of pairs from ``a`` and ``b`` with equal first segments, whose
    second ones differ in ``budget`` bits at most (0 or 1), a bounded number
    at a time."""
    start = lambda x: x >> np.uint64(64 - 2 * WIDTH)
    order = np.argsort(b)
    values = start(b[order])
    for flip in [0, *(1 << i for i in range(WIDTH))][: None if budget else 1]:
        sought = start(a) ^ np.uint64(flip)
        first = np.searchsorted(values, sought, "left")
        ends = np.cumsum(np.searchsorted(values, sought, "right") - first)
        total = int(ends[-1]) if len(ends) else 0
        for at in range(0, total, PAIRS):
            k = np.arange(at, min(at + PAIRS, total))
            i = np.searchsorted(ends, k, "right")
            yield i, order[first[i] + k - np.where(i > 0, ends[i - 1], 0)]


def chain_links(a: np.ndarray, b: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Enough pairs of places in ``a`` and ``b`` within ``distance`` bits to
    connect all that are linked by a chain from their first segment on.

    Pigeonring: if a ring of segments differs in ``distance`` bits, then from
    some segment on every chain of ``k`` consecutive ones differs in at most
    ``k / SEGMENTS`` of them. Chains grow one segment at a time, and only
    pairs within all budgets get the full check."""
    shift = 0 if a is b else len(a)
    groups = np.concatenate([np.arange(len(a)), np.arange(len(b)) + shift])
    found: list[tuple[int, int]] = []
    for i, j in _pairs(a, b, 2 * distance // SEGMENTS):
        fresh = groups[i] != groups[len(a) + j]
        i, j = i[fresh], j[fresh]
        differing = a[i] ^ b[j]
        for k in range(3, SEGMENTS + 1):
            near = np.bitwise_count(differing >> np.uint64(64 - k * WIDTH)) <= k * distance // SEGMENTS
            i, j, differing = i[near], j[near], differing[near]
        while len(i):
            # Link every group to the least group it meets, then look again.
            x, y = groups[i], groups[len(a) + j]
            lower, upper = np.minimum(x, y), np.maximum(x, y)
            _, at = np.unique(upper, return_index=True)
            found += zip(i[at].tolist(), j[at].tolist(), strict=True)
            parent = np.arange(len(groups))
            parent[upper[at]] = lower[at]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            groups = parent[groups]
            apart = groups[i] != groups[len(a) + j]
            i, j = i[apart], j[apart]
    return found


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``src, dst``: links that connect all of the distinct ``fingerprint``
    values within ``distance`` (3 at most) bits of each other.

    Fingerprints meet where they share a segment. Segment values are dealt to
    buckets of bounded size. One shared by far more than usual is cut into
    blocks, and each pair of blocks is a bucket of its own."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")
    total = prints.count()
    block = max(BLOCK, total >> (WIDTH - 2))
    value = F.col("fingerprint")
    turned = lambda i: value if i == 0 else F.shiftleft(value, i * WIDTH).bitwiseOR(F.shiftrightunsigned(value, 64 - i * WIDTH))
    met = prints.select(F.posexplode(F.array(*map(turned, range(SEGMENTS)))).alias("turn", "ring"))
    met = met.withColumn("segment", F.shiftrightunsigned("ring", 64 - WIDTH))
    large = met.groupBy("turn", "segment").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    # At most SEGMENTS * total / block values are that large, so the list is short.
    met = met.join(F.broadcast(large), ["turn", "segment"], "left").withColumn("home", F.coalesce(F.pmod(F.xxhash64("ring"), "blocks").cast("int"), F.lit(0)))
    bucket = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("segment"), F.lit(1 + total // BUCKET))).otherwise(-1 - F.col("segment"))
    meeting = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1), lambda j: F.struct(F.least("home", j).alias("a"), F.greatest("home", j).alias("b")))
    met = met.select("turn", bucket.alias("bucket"), F.explode(meeting).alias("m"), "home", "ring").select("turn", "bucket", "m.*", "home", "ring")

    def link(group: pa.Table) -> pa.Table:
        turn, a, b = (group[name][0].as_py() for name in ("turn", "a", "b"))
        home, rings = group["home"].to_numpy(), group["ring"].to_numpy().view(np.uint64)
        left = rings[home == a]
        right = left if a == b else rings[home == b]
        found = np.array(chain_links(left, right, distance), np.int64).reshape(-1, 2)
        back = lambda x: (x if turn == 0 else (x >> np.uint64(turn * WIDTH)) | (x << np.uint64(64 - turn * WIDTH))).view(np.int64)
        return pa.table({"src": back(left[found[:, 0]]), "dst": back(right[found[:, 1]])})

    return met.groupBy("turn", "bucket", "a", "b").applyInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    The fingerprint (16 hexadecimal digits) is the SimHash of the text's runs
    of ``width`` words, with A-Z in lower case and repeats counted. Documents
    whose fingerprints differ in ``distance`` bits or fewer link, and
    ``component_id`` is the smallest id that links reach. NULL and empty texts
    have fingerprint 0 and link like any other; a NULL id names a component
    only if there is no other. An empty table gives no rows.

    Equal fingerprints count once in the search, however many copies there are.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def start():
        def each(batch: dict) -> dict:
            prints = [fingerprint(t.lower().split(), width) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.uint64).view(np.int64)}

        return each

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = map_rows(docs.select("doc_id", text), start, "doc_id long, fingerprint long").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    groups = connected_components(near_fingerprints(prints, distance)).withColumnRenamed("node", "fingerprint")
    groups = groups.join(prints, "fingerprint")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(smallest, "component").select("fingerprint", "component_id")
    copied = prints.where("n > 1").join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    found = rows.join(linked.unionByName(copied), "fingerprint", "left")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))
