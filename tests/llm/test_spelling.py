"""Spelling variants against plain comparisons of all words."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from newslake.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows, least, times, every):
    n = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if every and h % every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            n[word] += 1
    n = {word: count for word, count in n.items() if len(word) >= least and count > 1}
    form, around = {}, {}
    for word in n:
        around[word] = sorted((other for other in n if near(word, other)), key=lambda w: (-n[w], w))
        if around[word] and n[around[word][0]] >= times * n[word]:
            form[word] = around[word][0]

    def root(word):
        return root(form[word]) if word in form else word

    return Counter((w, form.get(w), root(w), n[w], len(around[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("every", [None, 3])
def test_variants_match_all_pairs(spark, every):
    """Made-up words of few letters, so that many are near each other."""
    draw = np.random.default_rng(5)
    word = lambda: "".join(draw.choice(list("abÉx"), draw.integers(3, 7)))
    common = [word() for _ in range(12)]
    rows = [(i, " ".join(str(draw.choice(common)) if draw.random() < 0.9 else word() for _ in range(150))) for i in range(20)]
    rows += [(90, None), (91, ""), (92, "12 !? ab"), (None, "aaaa AAAA, aaaab"), rows[0], (93, f"{'z' * 3000} {'z' * 3001} " * 2)]
    chain = [(94, "lettera " * 2 + "letterb " * 20 + "lettebb " * 200)]
    docs = spark.createDataFrame([(*r, "old", 0) for r in rows + chain], "doc_id long, text string, word string, n int")
    found = spelling.variants(docs, least=4, every=every).collect()
    assert Counter(map(tuple, found)) == expected(rows + chain, 4, 10, every)
    if every is None:
        assert {r["word"]: r["root"] for r in found}["lettera"] == "lettebb"
    assert spelling.variants(docs.limit(0)).count() == 0


def test_a_pair_of_nodes_holds_one_word_for_each_letter():
    words = {a + b + c for a in "abc" for b in "abc" for c in "abc"} | {"ab", "aab"}
    entries = Counter((prefix, suffix, letter) for w in words for prefix, suffix, letter, _ in spelling.node_pairs(w))
    assert set(entries.values()) == {1}
