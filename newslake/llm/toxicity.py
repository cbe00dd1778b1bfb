"""Toxicity scores by logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.text import WordCodes, mixed

# Feature hashes; the weights of a model fit in 4 MB.
BITS = 20
# Labelled documents that a model is fitted on.
MAX_EXAMPLES = 20_000


def features(text: bytes | None, codes: WordCodes, bits: int = BITS) -> np.ndarray:
    """The distinct hashed words, word pairs and pairs that skip a word of the
    whole text, in lower case and without punctuation around words."""
    words = codes.of([w.strip(b".,;:!?\"'()*") for w in (text or b"").lower().split()])
    pairs = mixed(words[:-1]) + words[1:]
    skips = mixed(words[:-2] + np.uint64(1)) + words[2:]
    return np.unique(mixed(np.concatenate([words, pairs, skips])) >> np.uint64(64 - bits)).astype(np.int64)


class FtrlProximal:
    """Logistic regression by follow-the-regularized-leader with a learning
    rate for each coordinate; ``l1`` keeps rarely useful weights at zero."""

    def __init__(self, bits: int = BITS, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 1.0):
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)  # the last is the bias
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        free = np.where(at == len(self.z) - 1, 0.0, self.l1)
        w = -(z - np.sign(z) * free) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= free, 0.0, w)

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, len(self.z) - 1)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, bits: int = BITS) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) and ``labels`` (doc_id,
    toxic 0/1), the bias last.

    At most ``max_examples`` labels are used, those with the smallest hashes
    of their ids; labels or ids that are NULL are left out. The examples
    stream through one task in the order of another hash, so its memory is
    that of the weights. Without examples every text scores 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    examples = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = [features(t, codes, bits).astype(np.int32) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array([f.tobytes() for f in found], pa.binary())], ["doc_id", "toxic", "found"]
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FtrlProximal(bits)
        for batch in batches:
            for found, label in zip(batch["found"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                model.learn(np.frombuffer(found, np.int32).astype(np.int64), label)
        w = model.weights(np.arange(len(model.z)))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["at", "weight"])

    stream = examples.mapInArrow(hashed, "doc_id long, toxic int, found binary").repartition(1)
    ordered = stream.sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "toxic", "found")
    out = np.zeros((1 << bits) + 1)
    for row in ordered.mapInArrow(learn, "at long, weight double").collect():
        out[row["at"]] = row["weight"]
    return out


def scored(docs: DataFrame, weights: np.ndarray, into: str = "toxicity") -> DataFrame:
    """Add the probability that the whole text is toxic, as column ``into``
    (one of that name is replaced). NULL and empty texts get the bias alone."""
    bits = (len(weights) - 1).bit_length() - 1
    at = np.flatnonzero(weights)
    kept, size = (at, weights[at]), len(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes, w = WordCodes(), np.zeros(size)
        w[kept[0]] = kept[1]
        for texts in batches:
            total = np.array([w[features(t, codes, bits)].sum() for t in texts], float) + w[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))))


    return docs.withColumn(into, score(F.col("text").cast("binary")))
