"""Secrets in texts: fixed patterns and strings that look random.

Everything here is a DataFrame expression; texts never leave the JVM. Spans
are counted in code points from 0, the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.text import words

# Patterns of the known kinds. A match of ``assign`` counts if its value has 8
# characters or more; one that fails still uses up its characters.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]
# Strings that may be secrets of no known kind.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"

# Documents whose strings train the character models.
SAMPLE_DOCS = 20_000
# Mean log-likelihood ratio of a character, in nats, above which a string is random.
THRESHOLD = 0.7
# Matches that are placed together.
BLOCK = 256
# Codes of ASCII characters.
CHARS = 128


def _before(items: Column, value: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes of the values before each item, from 0. Works in
    blocks, so that no list as long as ``items`` is copied at each of them."""
    block = lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK))
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.size(items) / BLOCK).cast("int") - 1, F.lit(0)))
    totals = F.transform(numbers, lambda k: F.aggregate(block(k), F.lit(0), lambda acc, x: add(acc, value(x))))

    def listed(values: Column, start: Column, of: Callable[[Column], Column], entry: Callable[[Column, Column], Column], kind: str) -> Column:
        def step(acc: Column, x: Column) -> Column:
            return F.struct(add(acc["sum"], of(x)).alias("sum"), F.concat(acc["out"], F.array(entry(acc["sum"], x))).alias("out"))

        return F.aggregate(values, F.struct(start.alias("sum"), F.array().cast(kind).alias("out")), step, lambda acc: acc["out"])

    starts = listed(totals, F.lit(0), lambda x: x, lambda total, x: total, "array<int>")
    return F.transform(F.array(starts), lambda at: F.flatten(F.transform(numbers, lambda k: listed(
        F.transform(block(k), value), F.get(at, k), lambda x: x, lambda total, x: total, "array<int>"))))[0]


def located(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as ``(from, to, hit)``.

    What lies between the matches, from ``split``, gives their places. Texts
    without a match are read once.
    """
    def places(parts: Column) -> Column:
        pairs = F.arrays_zip(parts.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
        pairs = F.filter(pairs, lambda p: p["hit"].isNotNull())
        length = lambda p: F.length(p["gap"]) + F.length(p["hit"])

        def place(p: Column, before: Column) -> Column:
            at = before + F.length(p["gap"])
            return F.struct(at.alias("from"), (at + F.length(p["hit"])).alias("to"), p["hit"].alias("hit"))

        found = F.transform(F.array(pairs), lambda p: F.zip_with(p, _before(p, length, lambda a, b: a + b), place))[0]
        return F.when(F.size(parts) > 1, found).otherwise(F.array().cast("array<struct<from:int,to:int,hit:string>>"))

    return F.transform(F.array(F.split(text, pattern)), places)[0]


def _of_kind(spans: Column, kind: str) -> Column:
    k = KINDS.index(kind)
    return F.transform(spans, lambda s: F.struct(s["from"].alias("from"), F.lit(k).alias("kind"), s["to"].alias("to")))


def _assigned(text: Column) -> Column:
    return F.filter(located(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 8)


def _pairs(value: Column) -> Column:
    """Index of each pair of neighbouring characters in the weight table."""
    code = lambda c: F.least(F.ascii(c), F.lit(CHARS - 1))
    return F.transform(F.array(F.split(value, "")), lambda c: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(c) - 1, F.lit(1))), lambda i: code(F.get(c, i - 1)) * CHARS + code(F.coalesce(F.get(c, i), F.lit(" ")))))[0]


def labelled_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``value, secret``: the values that the fixed patterns find (true) and
    the words of eight letters or more and the numbers (false), in the
    documents whose hashes fall in the share that ``sample_docs`` is."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)).select(text.alias("text"))
    values = F.concat(
        F.transform(_assigned(F.col("text")), lambda s: F.regexp_extract(s["hit"], ASSIGN, 2)),
        F.transform(located(F.col("text"), ACCESS), lambda s: s["hit"]), F.transform(located(F.col("text"), HEX), lambda s: s["hit"]))
    secret = chosen.select(F.explode(values).alias("value"), F.lit(True).alias("secret"))
    # Headlines write ordinary words in upper case.
    plain = chosen.select(F.explode(words(F.col("text"))).alias("value"), F.lit(False).alias("secret"))
    plain = plain.select(F.explode(F.array("value", F.upper("value"))).alias("value"), "secret")
    return secret.unionByName(plain.where(F.col("value").rlike(r"^([A-Za-z_/+=-]{8,}|[0-9]{4,})$")))


def character_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters: a first-order Markov
    model of random strings against one of ordinary ones, from labelled
    ``value, secret`` rows. Unseen pairs are smoothed; without samples of both
    labels all weights are 0. Only the pair counts reach the driver."""
    counts = {True: {}, False: {}}
    for r in samples.select("secret", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("secret", "pair").count().collect():
        counts[r["secret"]][r["pair"]] = r["count"]
    if not all(counts.values()):
        return [0.0] * (CHARS * CHARS)

    def logs(found: dict[int, int]) -> list[float]:
        first, after = [0] * CHARS, [0] * CHARS
        for pair, n in found.items():
            first[pair // CHARS] += n
            after[pair % CHARS] += n
        total = sum(after)
        share = [(n + 0.5) / (total + 0.5 * CHARS) for n in after]
        return [math.log((found.get(a * CHARS + b, 0) + 20 * share[b]) / (first[a] + 20)) for a in range(CHARS) for b in range(CHARS)]

    return [a - b for a, b in zip(logs(counts[True]), logs(counts[False]), strict=True)]


def with_secrets(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD, into: str = "secrets") -> DataFrame:
    """Add the secrets of each whole text as an array of ``(from, kind, to)``
    in column ``into`` (one of that name is replaced), by start and then kind.

    Kinds 0 to 2 are the fixed patterns, each without overlaps; kind 3 are
    other strings of 16 characters or more whose mean log-likelihood ratio is
    above ``threshold`` and that touch no span of the fixed kinds. NULL and
    empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    known = F.concat(*(_of_kind(s, k) for k, s in (
        ("assign", _assigned(text)), ("access", located(text, ACCESS)), ("hex", located(text, HEX)))))

    def ratio(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.length(value)

    def all_spans(base: Column) -> Column:
        free = lambda s: ~F.exists(base, lambda b: (b["from"] < s["to"]) & (s["from"] < b["to"]))
        other = F.filter(located(text, CANDIDATE), lambda s: (ratio(s["hit"]) > threshold) & free(s))
        return F.array_sort(F.concat(base, _of_kind(other, "random")))

    return docs.withColumn(into, F.transform(F.array(known), all_spans)[0])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["from"], s["to"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by ``mask``."""
    def cut(spans: Column) -> Column:
        """The text from one block's first gap on is cut out once, as finding a
        place takes longer the further back it lies."""
        covered = _before(spans, lambda s: s["to"], F.greatest)
        fresh = F.filter(F.zip_with(spans, covered, lambda s, to: F.struct(to.alias("to"), s["from"].alias("from"))), lambda g: g["from"] >= g["to"])
        return F.transform(F.array(fresh), pieces)[0]

    def pieces(gaps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.ceil(F.size(gaps) / BLOCK).cast("int") - 1)

        def joined_block(k: Column) -> Column:
            block = F.slice(gaps, k * BLOCK + 1, F.lit(BLOCK))
            start, end = F.get(block, F.lit(0))["to"], F.element_at(block, -1)["from"]
            return F.transform(F.array(F.substring(text, start + 1, end - start)), lambda part: F.array_join(
                F.transform(block, lambda g: F.concat(F.substring(part, g["to"] - start + 1, g["from"] - g["to"]), F.lit(mask))), ""))[0]

        return F.array_join(F.transform(numbers, joined_block), "")

    end = F.array_max(F.transform(spans, lambda s: s["to"]))
    rest = F.substring(text, end + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.transform(F.array(spans), cut)[0], rest)).otherwise(text)
