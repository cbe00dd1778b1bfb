"""The analysis jobs against brute-force versions over all pairs, on sf0.01."""

import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from newslake.functions.text import word_tokens
from newslake.operators.similarity import SHINGLE_WORDS, shingles
from newslake.plans import analysis, common


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_near_duplicates_are_exact_and_complete(spark, tables_dir):
    docs = (
        common.silver(spark, tables_dir, ["url", "content"])
        .where(F.col("url").isNotNull() & F.col("content").isNotNull())
        .select("url", word_tokens(F.col("content")).alias("w"))
        .where(F.size("w") >= 50)
        .select("url", shingles(F.col("w"), SHINGLE_WORDS).alias("sh"))
        .collect()
    )
    best = {}
    for a, b in itertools.combinations(docs, 2):
        if a["url"] == b["url"]:
            continue
        sa, sb = set(a["sh"]), set(b["sh"])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            pair = tuple(sorted((a["url"], b["url"])))
            best[pair] = max(best.get(pair, 0.0), j)
    got = {(r["url_a"], r["url_b"]): r["jaccard"] for r in analysis.near_duplicate_articles(spark, tables_dir).collect()}
    assert set(got) <= set(best)
    assert len(got) >= 0.95 * len(best)
    assert all(math.isclose(got[p], best[p]) for p in got)


def test_many_identical_bodies_are_compared_once(spark):
    from newslake.operators.similarity import near_duplicates

    # Bodies made up for the test: 40 urls with one body, 2 with nearly the same, one other.
    body = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"term{i}" for i in range(200))
    rows = [(f"u{i:02}", body) for i in range(40)] + [("a", body + " more"), ("z", body + " more"), ("x", other), ("x", None), (None, body)]
    got = near_duplicates(spark.createDataFrame(rows, "url string, content string")).collect()
    urls = sorted({u for u, text in rows if u and u != "x"})
    assert sorted((r["url_a"], r["url_b"]) for r in got) == list(itertools.combinations(urls, 2))
    near = 196 / 197
    for r in got:
        mixed = len({r["url_a"], r["url_b"]} & {"a", "z"}) == 1
        assert math.isclose(r["jaccard"], near if mixed else 1.0)


def test_bodies_are_compared_by_codes_of_their_words():
    """Signatures agree about as often as shingle sets do, band by band."""
    import numpy as np
    from newslake.operators.similarity import BANDS, ROWS_PER_BAND, band_signatures, shingle_codes

    draw = np.random.default_rng(5)
    met = expected = 0.0
    for _ in range(60):
        words = draw.integers(0, 2**63, 9_000 if _ == 0 else 300, dtype=np.uint64)
        changed = words.copy()
        changed[draw.integers(0, len(words), 4)] = 1
        a, b = shingle_codes(words), shingle_codes(changed)
        assert len(a) == len(words) - 4
        met += (band_signatures(a) == band_signatures(b)).sum()
        expected += BANDS * (len(np.intersect1d(a, b)) / len(np.union1d(a, b))) ** ROWS_PER_BAND
    assert abs(met / expected - 1) < 0.1
    assert len(shingle_codes(words[:4])) == 0
    assert len(shingle_codes(np.tile(words[:3], 40))) == 3


def test_topic_clusters_cover_every_article_with_text(spark, tables_dir):
    from newslake.functions.text import keyword_tokens
    from newslake.operators.trends import TOPIC_TERMS, TOPICS

    s = common.silver(spark, tables_dir, ["url", "title", "description"])
    stop = common.stop_words(spark, tables_dir)
    with_text = s.where(F.size(keyword_tokens(F.concat_ws(" ", "title", "description"), stop)) > 0).count()
    rows = analysis.topic_clusters(spark, tables_dir).collect()
    assert len(rows) == with_text
    assert all(0 <= r["topic"] < TOPICS and 0 < r["topic_weight"] <= 1 for r in rows)
    assert all(len(r["topic_terms"]) == TOPIC_TERMS and len(set(r["topic_terms"])) == TOPIC_TERMS for r in rows)
