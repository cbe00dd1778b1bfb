"""Groups of documents whose word n-gram sets are nearly the same."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.text import WordCodes, map_rows, mixed, shingles
from newslake.operators.graph import connected_components
from newslake.workspace import ensure_checkpoint_dir

# Chance that two documents just at the threshold never meet.
MISS = 1e-7
# Min-hashes in a key, documents of a block in a large group, and leaf size.
KEY_HASHES, BLOCK, LEAF = 2, 1024, 32
# Bits of a signature at most; smaller vocabularies have a bit for each n-gram.
MAX_BITS = 1 << 16


def meeting_keys(grams: np.ndarray, keys: int) -> np.ndarray:
    """Keys under which documents meet, each from two min-hashes of the set."""
    seeds = mixed(np.arange(1, keys * KEY_HASHES + 1, dtype=np.uint64))
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1 << 14):
        part = grams[at : at + (1 << 14), None] ^ seeds
        least = np.minimum(least, (part * (seeds | np.uint64(1))).min(axis=0))
    pairs = mixed(least).reshape(keys, KEY_HASHES)
    return mixed(mixed(pairs[:, 0]) + pairs[:, 1] + np.arange(keys, dtype=np.uint64)).view(np.int64)


class SignatureTree:
    """Sets under nodes that hold the OR of their bitmaps and their sizes'
    range. ``links`` joins the tree with itself and returns enough pairs of
    overlapping sets to connect all that are linked, directly or not."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, gram, count = np.unique(np.concatenate(self.sets), return_inverse=True, return_counts=True)
        shared = count > 1
        gram, owner = (np.cumsum(shared) - 1)[gram[shared[gram]]], owner[shared[gram]]
        width = min(MAX_BITS, max(64, int(shared.sum())))
        self.exact = width >= shared.sum()
        self.bits = np.zeros((len(sets), -(-width // 64)), np.uint64)
        np.bitwise_or.at(self.bits, (owner, gram % width // 64), np.uint64(1) << (gram % width % 64).astype(np.uint64))
        # N-grams that share a bit with another one of their set.
        self.slack = np.bincount(owner, minlength=len(sets)) - np.bitwise_count(self.bits).sum(axis=1).astype(int)
        self.group = np.arange(len(sets))
        self.found: list[tuple[int, int]] = []
        self.nodes: dict[tuple[int, int], np.ndarray] = {}

    def signature(self, node: tuple[int, int]) -> np.ndarray:
        if node not in self.nodes:
            lo, hi = node
            halves = self.halves(node)
            self.nodes[node] = np.bitwise_or.reduce(self.bits[lo:hi]) if len(halves) == 1 else self.signature(halves[0]) | self.signature(halves[1])
        return self.nodes[node]

    @staticmethod
    def halves(node: tuple[int, int]) -> list[tuple[int, int]]:
        lo, hi = node
        return [node] if hi - lo <= LEAF else [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)]

    def enough(self, overlap, total):
        return overlap * (100 + self.percent) >= self.percent * total

    def may_link(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether two nodes are not yet one group and the largest overlap
        that their signatures and sizes allow is enough."""
        groups = self.group[a[0] : a[1]], self.group[b[0] : b[1]]
        if (groups[0] == groups[0][0]).all() and (groups[1] == groups[0][0]).all():
            return False
        slack = min(self.slack[a[0] : a[1]].max(), self.slack[b[0] : b[1]].max())
        overlap = int(np.bitwise_count(self.signature(a) & self.signature(b)).sum()) + slack
        overlap = min(overlap, self.sizes[a[1] - 1], self.sizes[b[1] - 1])
        return self.enough(overlap, self.sizes[a[0]] + self.sizes[b[0]])

    def compare(self, i: int, others: np.ndarray) -> None:
        others = others[self.group[others] != self.group[i]]
        overlap = np.bitwise_count(self.bits[others] & self.bits[i]).sum(axis=1).astype(int)
        overlap += np.minimum(self.slack[others], self.slack[i])
        for j in others[self.enough(overlap, self.sizes[others] + self.sizes[i])]:
            if self.group[i] == self.group[j]:
                continue
            if self.exact or self.enough(len(np.intersect1d(self.sets[i], self.sets[j], True)), self.sizes[i] + self.sizes[j]):
                self.found.append((self.order[i], self.order[j]))
                self.group[self.group == self.group[j]] = self.group[i]

    def links(self) -> list[tuple[int, int]]:
        n = len(self.sets)
        # The set nearest to all others first: it often links most of a group.
        common = np.unpackbits(self.bits.view(np.uint8), axis=1, count=None).sum(axis=0) if n > LEAF else None
        if common is not None:
            weight = [common[np.unpackbits(b.view(np.uint8)).astype(bool)].sum() for b in self.bits]
            self.compare(int(np.argmax(np.array(weight) / self.sizes)), np.arange(n))
        left = [((0, n), (0, n))]
        while left:
            a, b = left.pop()
            if not self.may_link(a, b):
                continue
            ha, hb = self.halves(a), self.halves(b)
            if len(ha) == len(hb) == 1:
                for i in range(*a):
                    self.compare(i, np.arange(max(b[0], i + 1) if a == b else b[0], b[1]))
            elif a == b:
                left += [(ha[0], ha[1]), (ha[0], ha[0]), (ha[1], ha[1])]
            else:
                left += [(x, y) for x in ha for y in hb]
        return self.found


def _classes(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """One row per document (``doc_id, text_key, n_shingles``) and one per
    text with its component (``text_key, component, component_id, keeper``)."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("text_key", F.md5("text"))
    keys = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** KEY_HASHES))

    def start():
        codes = WordCodes()

        def each(batch: dict) -> dict:
            sets = [np.unique(shingles(codes.of(t.lower().split()), width)) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in sets],
                    "keys": [meeting_keys(s, keys) if len(s) else [] for s in sets]}

        return each

    rows = map_rows(docs, start, "doc_id long, text_key string, n_shingles long, keys array<long>").checkpoint()
    texts = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))

    # Texts that share a key form a group; of groups with the same texts, one is enough.
    met = texts.select("text_key", "doc_id", F.explode("keys").alias("key"))
    of = lambda *more: F.bit_xor(F.xxhash64("text_key", *more))
    groups = met.groupBy("key").agg(F.count("*").alias("n"), of().alias("a"), of(F.lit(1)).alias("b")).where("n > 1")
    groups = groups.groupBy("n", "a", "b").agg(F.min("key").alias("key"))

    # A large group is cut into blocks, and each pair of blocks is one task's work.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    member = met.join(groups, "key").select("text_key", "doc_id", "key", blocks.alias("blocks"), F.pmod(F.xxhash64("text_key", "key"), blocks).cast("int").alias("home"))
    pair = lambda j: F.struct(F.col("key").alias("key"), F.least("home", j).alias("a"), F.greatest("home", j).alias("b"))
    pairs = F.filter(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair), lambda p: (F.col("blocks") == 1) | (p["a"] < p["b"]))
    wanted = member.select("text_key", "doc_id", F.explode(pairs).alias("task")).groupBy("text_key", "doc_id").agg(F.collect_list("task").alias("tasks"))
    same = (F.col("d.text_key") == F.col("w.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
    sent = docs.alias("d").join(wanted.alias("w"), same).select("d.text_key", "d.text", F.explode("w.tasks").alias("task")).select("text_key", "text", "task.*")

    def link(group: pa.Table) -> pa.Table:
        codes = WordCodes()
        texts = dict(zip(group["text_key"].to_pylist(), group["text"].to_pylist(), strict=True))
        names = sorted(texts)
        found = SignatureTree([np.unique(shingles(codes.of(texts[n].lower().split()), width)) for n in names], percent).links()
        return pa.table({"src": pa.array([names[i] for i, _ in found], pa.string()), "dst": pa.array([names[j] for _, j in found], pa.string())})

    links = sent.groupBy("key", "a", "b").applyInArrow(link, "src string, dst string")
    components = connected_components(links).withColumnRenamed("node", "text_key")
    texts = texts.select("text_key", "doc_id", "n_shingles").join(components, "text_key", "left")
    texts = texts.withColumn("component", F.coalesce("component", "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("keeper")
    keepers = texts.groupBy("component").agg(first)
    return rows.drop("keys"), texts.select("text_key", "component").join(keepers, "component")


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    A document's set holds its runs of ``width`` words, with A-Z in lower
    case; a shorter text is one run. Two documents link when their sets'
    overlap is ``percent`` of their union or more, and ``component_id`` is the
    smallest id that links reach. Documents without words have no set and link
    with nothing, not even with each other; nor do NULL ids ever name a
    component that has another id. Repeated rows are linked like copies.

    Equal texts are one text. Texts meet under keys made of min-hashes; a pair
    just at the threshold meets with a chance of 1 - 1e-7, closer pairs more
    surely. Those that meet are joined exactly by signature trees. Texts leave
    their place only if they meet another one.
    """
    rows, texts = _classes(docs, width, percent)
    component = F.when(F.col("n_shingles") > 0, F.col("keeper.doc_id")).otherwise(F.col("doc_id"))
    return rows.join(texts, "text_key").select("doc_id", "n_shingles", component.alias("component_id"))


def _row_key(doc_id: Column, text_key: Column) -> Column:
    return F.concat_ws(":", text_key, F.coalesce(doc_id.cast("string"), F.lit("")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, one of each group of near duplicates: the one with the
    smallest id. Documents without words all stay.

    Rows are dropped by id and text together, so that the many rows of one
    copied text spread over tasks."""
    rows, texts = _classes(docs, width, percent)
    keeper = _row_key(F.col("keeper.doc_id"), F.col("keeper.text_key"))
    worded = rows.where("n_shingles > 0").join(texts, "text_key").withColumn("__key", _row_key(F.col("doc_id"), F.col("text_key")))
    dropped = worded.where(F.col("__key") != keeper).select("__key").distinct()

    text = F.coalesce("text", F.lit(""))
    kept = docs.withColumn("__key", _row_key(F.col("doc_id"), F.md5(text.cast("binary")))).join(dropped, "__key", "left_anti")
    time = F.row_number().over(Window.partitionBy("__key").orderBy("doc_id"))
    return kept.withColumn("__time", time).where((F.col("__time") == 1) | ~text.rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
