"""Fingerprint groups against all pairs compared bit by bit."""

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from newslake.llm import simhash

WORDS = ["alpha", "beta", "gamma", "delta", "Été", "x"]


def plain_fingerprint(text):
    fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", fold)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Group number of each fingerprint, by linking all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, copies, and long texts with a few changed words."""
    draw = np.random.default_rng(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One two"), (5, "a b c"), (6, "a b c"), (None, "A B C"), (None, None), (6, "a b c"), (7, "y" * 40_000)]
    for group in range(6):
        words = [f"{draw.choice(WORDS)}{draw.integers(900)}" for _ in range(300)]
        for copy in range(8):
            changed = list(words)
            for at in draw.integers(0, len(words), copy):
                changed[at] = "changed"
            rows.append((100 * group + copy + 10, " ".join(changed)))
    return rows


def test_groups_match_all_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, "old", 1) for r in rows], "doc_id long, text string, fingerprint string, component_id int")
    prints = [plain_fingerprint(text) for _, text in rows]
    group = plain_groups(prints, 3)
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert len(set(group)) < len(set(prints))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, distance):
    """A crowd around one fingerprint and some of its own, cut into many blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 40)
    draw = np.random.default_rng(distance)
    bits = lambda n: sum(1 << int(b) for b in draw.choice(64, n, replace=False))
    prints = sorted({0x0123456789ABCDEF ^ bits(draw.integers(0, 6)) for _ in range(250)} | {bits(32) for _ in range(50)})
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    place = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}
    group = list(range(len(prints)))
    for r in simhash.near_fingerprints(frame, distance).collect():
        a, b = place[r["src"]], place[r["dst"]]
        assert (prints[a] ^ prints[b]).bit_count() <= distance
        group = [group[a] if g == group[b] else g for g in group]
    same = lambda g: {frozenset(i for i, x in enumerate(g) if x == k) for k in g}
    assert same(group) == same(plain_groups(prints, distance))
