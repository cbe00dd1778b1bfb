"""Importance resampling against a plain statement of its sums."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from newslake.llm import resampling


def features(text):
    fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", fold)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(9)
    text = lambda i: " ".join(f"{draw.choice(['Árvore', 'word', 'TOPIC', 'x-ray'])}{draw.integers(3 + i % 40)}" for _ in range(draw.integers(5, 60)))
    return [(i, text(i)) for i in range(200)] + [(300, None), (301, ""), (302, "?!\x00"), (303, "éa " * 30_000), (None, "a b " * 15)]


def test_ranks_match_the_plain_sums(spark, rows):
    target = [(1, "word1 word2 TOPIC3"), (2, None), (3, "árvore")]
    docs = spark.createDataFrame([(*r, "old", 1) for r in rows], "doc_id long, text string, score string, rank int")
    found = resampling.importance_ranks(docs, spark.createDataFrame(target, "item_id long, text string"), percent=20)
    sets = [features(text) for _, text in rows]
    s, t = Counter(b for _, f in sets for b in f), Counter(b for _, text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scores = []
    for (doc_id, _), (n_words, f) in zip(rows, sets, strict=True):
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        scores.append((doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    order = sorted((r for r in scores if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: i for i, r in enumerate(order[: len(order) // 5], 1)}
    assert Counter(map(tuple, found.collect())) == Counter((*r[:4], rank.get(r[0])) for r in scores)

    drawn = resampling.resampled(docs, docs, percent=20)
    assert drawn.columns == docs.columns and drawn.count() == len(order) // 5
    assert resampling.importance_ranks(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("draw", [0, 1, 137, 1000, 3000])
def test_ranks_of_many_runs(spark, draw):
    """Many equal scores, and ids in no order, over many short runs."""
    random = np.random.default_rng(draw)
    ids = random.permutation(2000).tolist()
    scores = [(i, 20, 1, 1, 7 if i % 3 else int(random.integers(12))) for i in ids]
    found = resampling.ranked(spark.createDataFrame(scores, resampling.SCORED).repartition(13), draw, run=100).collect()
    order = sorted(scores, key=lambda r: (-r[4], r[0]))
    assert {r["doc_id"]: r["rank"] for r in found} == {r[0]: i if i <= draw else None for i, r in enumerate(order, 1)}
