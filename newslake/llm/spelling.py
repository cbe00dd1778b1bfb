"""Spelling variants of words: which frequent word a rare one stands for."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.workspace import ensure_checkpoint_dir

# Runs of letters, in text whose A-Z are lower case.
LETTERS = r"[a-zÀ-ÿ]"
# Words counted in a task before it hands its counts on.
BATCH = 200_000
# Trie nodes are numbered below this prime.
PRIME, BASE = (1 << 61) - 1, 1_000_003


def typo(doc_id: int | None, word: str, every: int) -> str:
    """The word, or for about one in ``every`` words of a document the word
    without one letter: the same one each time."""
    h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if h % every:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame, least: int = 7, every: int | None = None) -> DataFrame:
    """``word, n``: the words of ``least`` letters or more that occur twice or
    more, in all texts together. With ``every``, ``typo`` is applied first."""
    runs = re.compile(f"{LETTERS}{{{least},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def handed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = Counter(runs.findall(text.lower().decode()))
                if every:
                    for word, n in found.items():
                        counts[typo(doc_id, word, every)] += n
                else:
                    counts.update(found)
                if len(counts) > BATCH:
                    yield handed()
        yield handed()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").where(F.length("word") >= least)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")


def trie_nodes(letters: Iterable[int]) -> list[int]:
    """Numbers of the trie nodes on a word's path, the root first. A node's
    number follows from its parent's and its letter, so every task numbers
    the same trie alike without holding it."""
    node, path = 0, [0]
    for letter in letters:
        node = (node * BASE + letter + 1) % PRIME
        path.append(node)
    return path


def node_pairs(word: str) -> Iterator[tuple[int, int, int, bool]]:
    """``(prefix node, suffix node, letter, again)`` of every cut of a word:
    between two letters (``letter`` is -1), and with one letter skipped.
    ``again`` marks a skip that leaves the same word as the skip before."""
    codes = [*map(ord, word)]
    ahead, back = trie_nodes(codes), trie_nodes(reversed(codes))[::-1]
    for i, node in enumerate(ahead):
        yield node, back[i], -1, False
        if i < len(codes):
            yield node, back[i + 1], codes[i], i > 0 and codes[i - 1] == codes[i]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all ordered pairs of different words that are
    one inserted, deleted or replaced letter apart, from ``word, n`` rows.

    A dictionary from pairs of trie nodes to words: two words meet if one is
    cut where the other skips a letter, or both skip a letter at the same
    place. One pair of nodes holds at most one word for each letter of the
    alphabet and one without it, so no group is large. Node numbers could
    collide, so pairs are checked by their words."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(*pair, word, n) for word, n in zip(*(batch[c].to_pylist() for c in ("word", "n")), strict=True) for pair in node_pairs(word)]
            columns = zip(*out, strict=True) if out else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["prefix", "suffix", "letter", "again", "word", "n"])

    met = words.select("word", "n").mapInArrow(pairs, "prefix long, suffix long, letter int, again boolean, word string, n long")
    entry = F.collect_list(F.struct("letter", "again", "word", "n")).alias("entries")
    groups = met.groupBy("prefix", "suffix").agg(entry).where(F.size("entries") > 1)
    both = groups.select(F.explode("entries").alias("a"), "entries").select("a", F.explode("entries").alias("b"))
    return both.where(_one_letter_apart(F.col("a"), F.col("b"))).select(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def _one_letter_apart(a: Column, b: Column) -> Column:
    """Whether two words of a node pair are near, told once for each pair: a
    skip that repeats another one is left to that one."""
    replaced = (a["letter"] >= 0) & (b["letter"] >= 0) & (a["letter"] != b["letter"]) & (F.length(a["word"]) == F.length(b["word"]))
    longer = lambda x, y: (x["letter"] >= 0) & ~x["again"] & (y["letter"] < 0) & (F.length(x["word"]) == F.length(y["word"]) + 1)
    return (replaced | longer(a, b) | longer(b, a)) & (F.levenshtein(a["word"], b["word"], 1) == 1)


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends.

    Each round follows twice as many forms as the one before. A form is at
    least ten times as frequent as its word, so chains are short."""
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(docs: DataFrame, least: int = 7, times: int = 10, every: int | None = None) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``least``
    letters or more that occurs twice or more.

    Words are runs of Latin letters, with A-Z in lower case. ``form`` is the
    most frequent word one letter away (ties: the smallest by code point) if
    it occurs ``times`` as often, else NULL; ``root`` is the last word that
    forms lead to, or the word itself. NULL and empty texts have no words;
    repeated rows count again; an empty table gives no rows. ``every`` plants
    misspellings (see ``typo``) to measure what is found.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, least, every).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    frequent = -F.col("best.less") >= times * F.col("n")
    forms = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"))
    return with_roots(forms.checkpoint()).select("word", "form", "root", "n", "n_near", "form_n")
