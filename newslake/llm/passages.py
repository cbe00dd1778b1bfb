"""Passages that several documents share, nearly word for word."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.text import WordCodes, mixed, shingles, words
from newslake.workspace import ensure_checkpoint_dir

# Chance that two passages just at the threshold never meet.
MISS = 1e-3
# Pairs of passages that one task compares.
PAIRS = 2_000
# Texts of a block in a large group.
BLOCK = 1024
# Words of texts whose windows are found at once.
WORDS = 200_000
# Counts of common shingles that a task holds at once.
COUNTS = 2_000_000
# What a stretch is in the search of its group.
MEMBER, ASKING, BOTH = 0, 1, 2


def _slide(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values."""
    best = np.minimum if least else np.maximum
    pad = -len(values) % width
    grid = np.concatenate([values, np.full(pad, np.iinfo(np.uint64).max if least else 0, np.uint64)]).reshape(-1, width)
    ahead = best.accumulate(grid, axis=1).ravel()
    behind = best.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def compact_windows(values: np.ndarray, width: int, texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``from, at, to`` of every compact window: all runs between ``from`` and
    ``to`` that hold ``at`` have their smallest value there, and some run has
    ``width`` values or more (or all, if there are fewer).

    These are the large subtrees of the Cartesian tree over the values. Their
    roots are the minima of runs of ``width`` values, about two in ``width``
    places, so only those go through the tree's stack. ``texts`` are the places
    where texts begin, if there are several of ``width`` values or more each;
    no window goes beyond its text."""
    width, texts = min(width, len(values)), np.zeros(1, np.int64) if texts is None else texts
    edge, least = np.zeros(width - 1, np.uint64), _slide(values, width, True)
    least[(texts[1:, None] - np.arange(1, width)).ravel()] = 0
    at = np.flatnonzero(values == _slide(np.concatenate([edge, least, edge]), width, False))
    text = np.searchsorted(texts, at, "right") - 1
    starts, ends = texts[text].tolist(), (np.append(texts[1:], len(values))[text] - 1).tolist()
    heights, places, owner, stack = values[at].tolist(), at.tolist(), text.tolist(), []
    for i, height in enumerate(heights):
        if stack and owner[stack[-1]] != owner[i]:
            stack = []
        while stack and heights[stack[-1]] > height:
            ends[stack.pop()] = places[i] - 1
        if stack:
            starts[i] = places[stack[-1]] + 1
        stack.append(i)
    return np.array(starts, np.int64), at, np.array(ends, np.int64)


def longest_match(found: np.ndarray, percent: int) -> tuple[int, int]:
    """Longest run in which so many places are found that two sets of one size
    with that overlap have a Jaccard similarity of ``percent``, without missing
    places at its ends."""
    height = np.concatenate([[0], np.cumsum(np.where(found, 100 - percent, -2 * percent))])
    first = np.searchsorted(-np.minimum.accumulate(height), -height)
    best = int(np.argmax(np.arange(len(height)) - first))
    places = np.flatnonzero(found[first[best] : best]) + int(first[best])
    return (int(places[0]), int(places[-1]) + 1) if len(places) else (0, 0)


def _cut(a: np.ndarray, b: np.ndarray) -> int:
    """Where to part a run: between two pieces that lie farthest from where
    they would follow each other in ``b``, else at the widest gap."""
    values, first = np.unique(b, return_index=True)
    at = np.flatnonzero(np.isin(a, b))
    shift = first[np.searchsorted(values, a[at])] - at
    link = lambda x: (x[:-1].astype(np.uint64) << np.uint64(32)) | x[1:]
    ends = np.flatnonzero((np.diff(at) > 1) | ~np.isin(link(a), link(b))[np.minimum(at[:-1], len(a) - 2)]) + 1
    if not len(ends):
        return len(a) // 2
    middle = np.array([np.median(piece) for piece in np.split(shift, ends)])
    jumps, gaps = np.abs(np.diff(middle)), at[ends] - at[ends - 1]
    return int(at[ends[np.lexsort((gaps, jumps))[-1]]])


def _held(a: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``a`` are among the sorted ``values``."""
    return values[np.minimum(np.searchsorted(values, a), len(values) - 1)] == a


def _may_hold(found: np.ndarray, least: int, percent: int) -> bool:
    """Whether some run of ``least`` places has as many found as any passage
    that is ``percent`` similar has in its best run of that length."""
    total = np.concatenate([[0], np.cumsum(found)])
    return len(found) >= least and 100 * int((total[least:] - total[:-least]).max()) >= percent * least


def may_reach(found: np.ndarray, places: np.ndarray, least: int, percent: int) -> np.ndarray:
    """For each row of ``found``, whether a run of ``least`` places or more
    that ``longest_match`` could give holds one of ``places``."""
    rows, n = found.shape
    if n < least:
        return np.zeros(rows, bool)
    height = np.zeros((rows, n + 1), np.int64)
    np.cumsum(np.where(found, 100 - percent, -2 * percent), axis=1, out=height[:, 1:])
    # The highest point from each place on: a run ends there or later.
    top = np.maximum.accumulate(height[:, ::-1], axis=1)[:, ::-1]
    able = np.zeros(rows, bool)
    for place in places:
        start = np.arange(min(place, n - least) + 1)
        able |= (top[:, np.maximum(start + least, place + 1)] >= height[:, start]).any(axis=1)
    return able


def shared_passages(a: np.ndarray, b: np.ndarray, least: int, percent: int, values: np.ndarray | None = None) -> list[tuple[int, int]]:
    """``(from, to)`` of every passage of ``a`` that is ``percent`` similar to
    one of ``b``. A run that isn't similar as a whole is parted and searched
    on. ``values`` are those of ``b`` in order, if known."""
    if len(a) < least or len(b) < least:
        return []
    free = _held(a, np.unique(b) if values is None else values)
    if not _may_hold(free, least, percent):
        return []
    found, left = [], [(0, len(a))]
    while left:
        start, end = left.pop()
        if end - start < least:
            continue
        i, j = (start + x for x in longest_match(free[start:end], percent))
        if j - i < least:
            continue
        k, m = longest_match(_held(b, np.unique(a[i:j])), percent)
        both = len(np.intersect1d(a[i:j], b[k:m]))
        if m - k >= least and 100 * both >= percent * len(np.union1d(a[i:j], b[k:m])):
            found.append((i, j))
            left += [(start, i), (j, end)]
        else:
            cut = i + _cut(a[i:j], b)
            left += [(start, cut), (cut, end)]
    return found


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of a text as one."""
    order = Window.partitionBy("mark").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    spans = spans.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("mark", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))


def _alike(members: list[dict], asking: list[dict], least: int, percent: int) -> Iterator[tuple[dict, list[dict]]]:
    """Stretches that ask for partners, each with the members of its task that
    hold enough of its shingles for a passage, most alike first."""
    names = {task: i for i, task in enumerate({r["task"] for r in members})}
    asking = [r for r in asking if r["task"] in names]
    if not asking:
        return

    def index(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(r["grams"]) for r in rows]
        tasks = np.repeat(np.array([names[r["task"]] for r in rows], np.uint64), sizes)
        return (tasks << np.uint64(32)) | np.concatenate([r["grams"] for r in rows]), np.repeat(np.arange(len(rows)), sizes)

    values, owners = index(members)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1]))
    values, owners = values[first], owners[first]
    asked, askers = index(asking)
    lo = np.searchsorted(values, asked)
    size = np.searchsorted(values, asked, "right") - lo
    marks = np.array([r["mark"] for r in members])
    # As many at a time as memory for their counts allows.
    load = np.cumsum(np.bincount(askers, size, len(asking)) + len(members)) // COUNTS
    for part in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(load)) + 1):
        own = slice(*np.searchsorted(askers, [part[0], part[-1] + 1]))
        n = size[own]
        at = np.repeat(lo[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        same = np.bincount(np.repeat(askers[own] - part[0], n) * len(members) + owners[at], minlength=len(part) * len(members)).reshape(len(part), -1)
        enough = same * (100 + percent) >= 2 * percent * least
        for i in np.flatnonzero(enough.any(axis=1)):
            able = np.flatnonzero(enough[i] & (marks != asking[part[i]]["mark"]))
            if len(able):
                yield asking[part[i]], [members[j] for j in able[np.argsort(-same[i][able], kind="stable")]]


def partners(members: list[dict], asking: list[dict], least: int, percent: int) -> Iterator[tuple[dict, dict, list, list]]:
    """For each asking stretch, members of its task with passages like those
    at all its ``places`` that have any, and the passages of both sides."""
    sets: dict[int, np.ndarray] = {}
    for r, others in _alike(members, asking, least, percent):
        grams, places = r["grams"], r["places"]
        for o in others:
            if id(o) not in sets:
                sets[id(o)] = np.unique(o["grams"])
        held = np.array([_held(grams, sets[id(o)]) for o in others])
        for i in np.flatnonzero(may_reach(held, places, least, percent)):
            o = others[i]
            here = shared_passages(grams, o["grams"], least, percent, sets[id(o)])
            met = np.any([(j <= places) & (places < k) for j, k in here], axis=0) if here else np.zeros(len(places), bool)
            if met.any():
                yield r, o, here, shared_passages(o["grams"], grams, least, percent)
                places = places[~met]
                if not len(places):
                    break


def group_parts(texts: DataFrame) -> DataFrame:
    """``mark, part``: the stretches that the search of groups needs, from
    ``key, mark, places, alone, blocks`` of each text in a group.

    A text is a member of one block of its group and asks all blocks for
    partners at the places it has ``alone``. Where those are all its places,
    its own block gets the stretch once, for both purposes."""
    part = lambda block, side, places: F.struct(F.xxhash64("key", block).alias("task"), side.alias("side"), F.col(places).alias("places")).alias("part")
    home = F.pmod(F.xxhash64("mark", "key"), F.col("blocks")).cast("int")
    both = F.size("alone") == F.size("places")
    members = texts.select("mark", part(home, F.when(both, BOTH).otherwise(MEMBER), "places"))
    asking = texts.where(F.size("alone") > 0).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asking = asking.where(~both | (F.col("block") != home))
    return members.unionByName(asking.select("mark", part(F.col("block"), F.lit(ASKING), "alone")))


def repeated(docs: DataFrame, passage: int = 50, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, start, end, other_id``: every stretch of words of a document
    that another one has too, the end exclusive; overlapping ones are merged.
    ``other_id`` is the id of a document that shares part of it, the smallest
    of those it was compared with.

    Two passages of ``passage`` words or more count as the same if their sets
    of ``width``-word shingles (A-Z in lower case) have a similarity of
    ``percent``. Documents with equal texts share their whole text; a passage
    that only one text repeats is not reported. Shorter, empty and NULL texts
    and an empty table give no rows.

    For each of several hash functions, compact windows group all runs of
    shingles that share their minimum. Two similar passages agree under each
    function with a chance of their similarity; at the threshold all miss with
    a chance of 0.03 %, and exact copies never do. Texts with windows of one
    minimum are a group. Each is compared with the one before it where they
    agree more than once; where a text has found no partner around a minimum,
    it is compared with all others of the group, in blocks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    least = passage - width + 1
    seeds = mixed(np.arange(1, 1 + math.ceil(math.log(MISS) / math.log(1 - percent / 100)), dtype=np.uint64))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("mark"), F.size(words(text)).alias("n_words")).where(F.col("n_words") >= passage).checkpoint()
    docs = docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("mark"))
    texts = rows.groupBy("mark").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"))

    def windows(marks: list[int], grams: list[np.ndarray]) -> pa.RecordBatch:
        begins = np.cumsum([0] + [len(g) for g in grams[:-1]])
        joined = np.concatenate(grams)
        hashed = [mixed(joined ^ seed) for seed in seeds]
        found = [compact_windows(values, least, begins)[1] for values in hashed]
        values, at = np.concatenate([v[i] for v, i in zip(hashed, found, strict=True)]), np.concatenate(found)
        text = np.searchsorted(begins, at, "right") - 1
        order = np.lexsort((at, values, text))
        values, at, text = values[order], at[order], text[order]
        first = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1])))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(at - begins[text], pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(values[first].view(np.int64)), pa.array(np.array(marks)[text[first]]), lists], ["key", "mark", "places"])

    def choose(batches):
        codes, marks, grams, size = WordCodes(), [], [], 0
        for batch in batches:
            for mark, body in zip(batch["mark"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = body.lower().split()
                if len(found) < passage:
                    continue
                marks.append(mark)
                grams.append(shingles(codes.of(found), width))
                size += len(grams[-1])
                if size >= WORDS:
                    yield windows(marks, grams)
                    marks, grams, size = [], [], 0
        if marks:
            yield windows(marks, grams)

    met = docs.select("mark", "text").mapInArrow(choose, "key long, mark long, places array<int>")
    order = Window.partitionBy("key").orderBy("mark")
    met = met.withColumn("last", F.lag("mark").over(order)).where("last is null or last != mark").drop("last")
    ends = F.struct("mark", F.array_min("places").alias("lo"), F.array_max("places").alias("hi"))
    met = met.select("*", F.lag(ends).over(order).alias("b"), F.lead("mark").over(order).alias("after"))
    met = met.where("b is not null or after is not null").drop("after").checkpoint()

    pairs = met.where("b is not null").groupBy("mark", F.col("b.mark").alias("b_mark")).agg(
        F.min(F.array_min("places")).alias("lo"), F.max(F.array_max("places")).alias("hi"), F.min("b.lo").alias("b_lo"), F.max("b.hi").alias("b_hi"), F.count("*").alias("keys"))
    # One key in common is often a phrase; such pairs are left to the search of the group.
    pairs = pairs.where("keys > 1").drop("keys").withColumn("pair", F.xxhash64("mark", "b_mark")).checkpoint()
    buckets = 1 + pairs.count() // PAIRS

    def sent(asked: DataFrame) -> DataFrame:
        """The text of each mark with what is asked of it."""
        asked = asked.groupBy("mark").agg(F.collect_list("part").alias("parts")).join(texts.select("mark", F.col("first_id").alias("doc_id")), "mark")
        same = (F.col("d.mark") == F.col("a.mark")) & F.col("d.doc_id").eqNullSafe(F.col("a.doc_id"))
        return docs.alias("d").join(asked.alias("a"), same).select("d.mark", "d.text", "a.parts")

    side = lambda n, mark, lo, hi: pairs.select(F.col(mark).alias("mark"), F.struct(
        F.col("pair").alias("task"), F.lit(n).alias("side"), F.array(lo, hi).alias("places")).alias("part"))

    def cut(batches, apart: bool):
        """The stretch around the asked places, as far as a passage there may
        reach; ``apart`` gives places that lie far from each other their own."""
        codes, reach = WordCodes(), 2 * least
        for batch in batches:
            out = []
            for mark, body, parts in zip(*(batch[n].to_pylist() for n in ("mark", "text", "parts")), strict=True):
                grams = (shingles(codes.of(body.lower().split()), width) >> np.uint64(32)).astype(np.uint32)
                for p in parts:
                    places = np.array(p["places"], np.int32)
                    for near in np.split(places, np.flatnonzero(np.diff(places) > reach) + 1) if apart else [places]:
                        lo = max(0, int(near[0]) - reach)
                        out.append((p["task"], p["side"], mark, lo, near.tobytes(), grams[lo : near[-1] + reach].tobytes()))
            names = ["task", "side", "mark", "lo", "places", "grams"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 6, types, strict=True)], names)

    def spans_of(out: list[tuple]) -> pa.Table:
        names, types = ["mark", "start", "end", "other"], [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 4, types, strict=True)], names)

    def stretches(bucket: pa.Table) -> list[dict]:
        rows = {(r["task"], r["side"], r["mark"], r["lo"]): r for r in bucket.drop_columns("bucket").to_pylist()}  # a repeated row counts once
        return [r | {"grams": np.frombuffer(r["grams"], np.uint32), "places": np.frombuffer(r["places"], np.int32) - r["lo"]} for r in rows.values()]

    def spans_at(r: dict, found: list, other: dict) -> list[tuple]:
        return [(r["mark"], r["lo"] + i, r["lo"] + j + width - 1, other["mark"]) for i, j in found]

    def compare(bucket: pa.Table) -> pa.Table:
        out, sides = [], {}
        for r in stretches(bucket):
            sides.setdefault(r["task"], []).append(r)
        for a, b in sides.values():
            for x, y in ((a, b), (b, a)):
                out += spans_at(x, shared_passages(x["grams"], y["grams"], least, percent), y)
        return spans_of(out)

    def search(bucket: pa.Table) -> pa.Table:
        out, rows = [], stretches(bucket)
        members, asking = ([r for r in rows if r["side"] != other] for other in (ASKING, MEMBER))
        for r, o, here, there in partners(members, asking, least, percent):
            out += spans_at(r, here, o) + spans_at(o, there, r)
        return spans_of(out)

    def found_by(asked: DataFrame, work, buckets: int, apart: bool) -> DataFrame:
        parts = sent(asked).mapInArrow(lambda batches: cut(batches, apart), "task long, side int, mark long, lo int, places binary, grams binary")
        spans = parts.withColumn("bucket", F.pmod("task", F.lit(buckets))).groupBy("bucket").applyInArrow(work, "mark long, start int, end int, other long")
        return spans.join(texts.select(F.col("mark").alias("other"), F.col("first_id").alias("other_id")), "other").select("mark", "start", "end", "other_id")

    spans = _merged(found_by(side(0, "mark", "lo", "hi").unionByName(side(1, "b_mark", "b_lo", "b_hi")), compare, buckets, False)).drop("part").checkpoint()

    # Places without a partner yet, in groups with anyone to compare them with.
    known = spans.groupBy("mark").agg(F.collect_list(F.struct("start", "end")).alias("known"))
    alone = F.filter("places", lambda p: ~F.exists(F.coalesce("known", F.array()), lambda s: (s["start"] <= p) & (p < s["end"])))
    left = met.select("key", "mark", "places").join(known, "mark", "left").select("key", "mark", "places", alone.alias("alone"))
    groups = left.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.size("alone")).alias("n_alone")).where("n > 1 and n_alone > 0")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    left = left.join(groups.select("key", blocks.alias("blocks")), "key").checkpoint()
    spans = spans.unionByName(found_by(group_parts(left), search, 1 + left.count() // BLOCK, True))
    copies = texts.where("copies > 1").select("mark", F.lit(0).alias("start"), F.col("n_words").alias("end"), F.lit(None).cast("long").alias("other_id"))

    merged = _merged(spans.unionByName(copies))
    copy = F.when(F.col("copies") > 1, F.when(F.col("doc_id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")))
    found = rows.select("doc_id", "mark").join(merged, "mark").join(texts.select("mark", "first_id", "last_id", "copies"), "mark")
    return found.select("doc_id", "start", "end", F.least("other_id", copy).alias("other_id"))
