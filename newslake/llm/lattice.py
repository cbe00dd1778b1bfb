"""Probability of texts under a subword model, over all segmentations."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.text import map_rows
from newslake.workspace import ensure_checkpoint_dir

VOCABULARY = "piece_bpe_32k.model"
# Frequent words whose scores every task holds; others are joined.
HEAD_WORDS = 200_000
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
START = "▁"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Lattice:
    """Log probability of a word: the sum over all ways to cut it into pieces.

    The first piece carries the word-start mark. A character that may not be in
    the vocabulary can also be spelled in its bytes, so every word has a
    probability, and those of all texts sum to 1 at most.

    A word of the training text is also a piece of its own. Of ``tokens``
    training tokens, ``distinct`` were new when they came; that share of the
    probability goes to the vocabulary's pieces, the rest to whole words."""

    def __init__(self, pieces: dict[str, float], spelled: dict[int, float], tokens: int = 0, distinct: int = 0):
        self.first = {p[1:]: w for p, w in pieces.items() if p[0] == START and START not in p[1:]}
        self.inner = {p: w for p, w in pieces.items() if START not in p}
        self.bytes = spelled
        self.longest = max(map(len, pieces), default=1)
        self.tokens, self.distinct = tokens, distinct

    def with_whole(self, cut: float, times: int) -> float:
        """Log probability of a token seen ``times`` times in training, from
        that of its cuts into pieces of the vocabulary."""
        if not self.tokens:
            return cut
        cut += math.log(self.distinct / (self.tokens + self.distinct))
        if not times:
            return cut
        whole = math.log(times / (self.tokens + self.distinct))
        return max(cut, whole) + math.log1p(math.exp(-abs(cut - whole)))

    def log_probability(self, word: str, times: int = 0) -> float:
        logs = [self.first[""]]  # the mark alone, then pieces without it
        for end in range(1, len(word) + 1):
            terms = [logs[end - 1] + sum(self.bytes[b] for b in word[end - 1].encode())]
            if end < self.longest and (w := self.first.get(word[:end])) is not None:
                terms.append(w)
            for at in range(max(0, end - self.longest), end):
                if (w := self.inner.get(word[at:end])) is not None:
                    terms.append(logs[at] + w)
            top = max(terms)
            logs.append(top + math.log(sum(math.exp(t - top) for t in terms)) if len(terms) > 1 else top)
        return self.with_whole(logs[-1], times)


def word_counts(docs: DataFrame, training: str) -> DataFrame:
    """``word, n``: every distinct word (A-Z in lower case) of ``docs`` and how
    often the rows where column ``training`` is true hold it."""
    def count(batches):
        found: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text, use in zip(batch["text"].to_pylist(), batch[training].to_pylist(), strict=True):
                words = (text or b"").lower().split()
                if use:
                    found.update(words)
                else:
                    for word in words:
                        found.setdefault(word, 0)
                if len(found) > COUNTED_WORDS:
                    yield flush()
                    found.clear()
        yield flush()

    rows = docs.select(F.col("text").cast("binary").alias("text"), training)
    return rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame, documents: int, tokens: int, distinct: int, vocabulary: str | None = None) -> tuple[Lattice, float]:
    """A lattice over the pieces of an existing vocabulary and the log
    probability of a text's end, from ``tokens`` training tokens, ``distinct``
    of them different.

    A piece's score is its share of the pieces that the training words are cut
    into, smoothed. The counts of all pieces, not the words, reach the driver.
    """
    import sentencepiece

    with open(vocabulary or default_vocabulary(), "rb") as file:
        model = file.read()

    def cut(batches):
        pieces, found = sentencepiece.SentencePieceProcessor(model_proto=model), Counter()
        for batch in batches:
            words = [w.decode() for w in batch["word"].to_pylist()]
            for ids, n in zip(pieces.encode(words, num_threads=1), batch["n"].to_pylist(), strict=True):
                for i in ids:
                    found[i] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])

    seen = dict(counts.where("n > 0").mapInArrow(cut, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect())
    table = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(table.get_piece_size()) if not (table.is_control(i) or table.is_unknown(i))]
    total = math.log(sum(seen.get(i, 0) + 0.1 for i in ids) + documents + 0.1)
    logs = {i: math.log(seen.get(i, 0) + 0.1) - total for i in ids}
    spelled = {int(table.id_to_piece(i)[3:5], 16): w for i, w in logs.items() if table.is_byte(i)}
    pieces = {table.id_to_piece(i): w for i, w in logs.items() if not table.is_byte(i)}
    lattice = Lattice(pieces, spelled, tokens, distinct)
    return lattice, lattice.with_whole(math.log(documents + 0.1) - total, documents)


def _head(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at most: all above a count."""
    level = F.floor(16 * F.log2(F.col("n"))).cast("int")
    least, total = None, 0
    for r in words.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > most:
            break
        least = r["level"]
    return words.where(F.lit(False) if least is None else (F.col("n") > 0) & (level >= least))


def scored(docs: DataFrame, training: str, vocabulary: str | None = None, head_words: int = HEAD_WORDS) -> DataFrame:
    """``doc_id``, ``training`` and the log10 probabilities of each whole text.

    Tokens are words and one end. ``base_score`` sums
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over them, from the counts in
    the ``N`` training tokens, ``V`` of them distinct; ``n_known`` tokens have
    been seen. ``score`` is the lattice's log10 probability of the words and
    the end. NULL and empty texts are an end alone.

    The vocabulary grows with the corpus and is never sent whole. Tasks hold a
    bounded number of frequent words; documents' other words are joined to
    their scores, and as each of those is rare, no key of that join is large.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = word_counts(docs, training).checkpoint()
    trained = docs.where(F.col(training)).count()
    total, distinct = counts.select(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, distinct = total + trained, distinct + bool(trained)
    lattice, end = fit(counts, trained, total, distinct, vocabulary)

    def start():
        return lambda b: b | {"score": [lattice.log_probability(w.decode(), n) for w, n in zip(b["word"], b["n"], strict=True)]}

    words = map_rows(counts, start, "word binary, n long, score double").checkpoint()
    head = {bytes(r["word"]): (r["n"], math.log10(r["n"] + 0.1), r["score"]) for r in _head(words, head_words).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def look_up():
        known = shared.value

        def each(batch: dict) -> dict:
            out: dict[str, list] = {n: [] for n in ("n_tokens", "n_known", "base", "score", "rare")}
            for doc_id, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"], strict=True):
                tokens = (text or b"").lower().split()
                seen, base, score, rare = int(trained > 0), math.log10(trained + 0.1), end, Counter()
                for word in tokens:
                    if (w := known.get(word)) is None:
                        rare[word] += 1
                    else:
                        seen += 1
                        base += w[1]
                        score += w[2]
                # The document's own part travels under a key that is no word.
                own = b" %d %d" % (doc_id or 0, mark)
                for name, value in zip(out, (len(tokens) + 1, seen, base, score, [(own, 0), *rare.items()]), strict=True):
                    out[name].append(value)
            return {"doc_id": batch["doc_id"], training: batch[training], "mark": batch["mark"]} | out

        return each

    sums = ["n_tokens", "n_known", "base", "score"]
    schema = f"doc_id long, {training} boolean, mark long, n_tokens long, n_known long, base double, score double, rare array<struct<word: binary, times: long>>"
    rows = map_rows(docs.select("doc_id", training, F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text")), look_up, schema)
    parts = rows.select("doc_id", training, "mark", *sums, F.explode("rare").alias("r")).select(
        "doc_id", training, "mark", F.col("r.word").alias("word"), F.col("r.times").alias("times"),
        *(F.when(F.col("r.times") == 0, F.col(c)).otherwise(0).alias(c) for c in sums))
    joined = parts.join(words.select("word", "n", F.col("score").alias("of_word")), "word", "left")
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    found = joined.groupBy("doc_id", training, "mark").agg(
        F.count(F.when(times == 0, 1)).alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(n + 0.1)).alias("base"),
        F.sum(F.col("score") + times * F.coalesce("of_word", F.lit(0.0))).alias("score"),
    )
    # Repeated equal rows have been summed up together.
    one = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", training, *((F.col(c) / F.col("copies")).alias(c) for c in sums))
    unseen = math.log10(total + 0.1 * (distinct + 1))
    return one.select(
        "doc_id", training, F.round("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * unseen).alias("base_score"),
        (F.col("score") / math.log(10)).alias("score"))
