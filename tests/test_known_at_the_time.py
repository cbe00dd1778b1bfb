"""Figures as known earlier, relevance and schema drift, against plain Python
on made-up rows."""

import datetime as dt
import json
import math
import random
import re
from collections import Counter

import pytest
from tests.conftest import bronze_row

from newslake.operators.asof import feature_table, monthly_restatement
from newslake.operators.drift import schema_drift
from newslake.operators.relevance import rank_by_relevance
from newslake.schemas import ARTICLE

SCORES = {"bom": 0.7, "ruim": -0.7, "ótimo": 1.0, None: 0.0, "nada": 0.0}
ZERO = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def deliveries():
    """Deliveries of 60 articles by two outlets and unnamed ones over 80 days,
    with corrected outlets, authors and texts, and exact repeats. No two
    different deliveries of an article share a stamp."""
    rng = random.Random(5)
    rows = {}
    for i in range(60):
        published = ZERO + dt.timedelta(hours=rng.randrange(24 * 80))
        for _ in range(rng.randrange(1, 5)):
            stamp = published + dt.timedelta(hours=rng.randrange(-5, 24 * 30))
            rows[f"u{i}", published, stamp] = (rng.choice(["Alfa", "Alfa", "Beta", None]), rng.choice(["Ana", "Rui", None]), rng.choice(list(SCORES)))
    return rows


@pytest.fixture(scope="module")
def bronze(deliveries, bronze_df):
    rows = [bronze_row(source, author, description=text, url=url, published=published.isoformat() + "Z", stamp=stamp)
            for (url, published, stamp), (source, author, text) in deliveries.items()]
    return bronze_df(rows + rows[:9] + [bronze_row("Alfa", description="bom", url="x"), bronze_row("Alfa", published="2025-01-05")])


def state(deliveries, instant):
    """The newest delivery of each article before ``instant``."""
    known = {}
    for (url, published, stamp), fields in sorted(deliveries.items(), key=lambda d: d[0][2]):
        if stamp < instant:
            known[url, published] = fields
    return known


def test_monthly_figures_then_and_now(deliveries, bronze, lexicon):
    def figures(known, month):
        scores = {}
        for (_, published), (source, _, text) in known.items():
            if source is not None and published.month == month:
                scores.setdefault(source, []).append(SCORES[text])
        return scores

    expected = {}
    for month in (1, 2, 3):
        then, now = figures(state(deliveries, dt.datetime(2025, month + 1, 1)), month), figures(state(deliveries, dt.datetime.max), month)
        for source in then | now:
            pair = [s for side in (then, now) for s in (len(side.get(source, [])), pytest.approx(sum(side[source]) / len(side[source]), abs=1e-4) if source in side else None)]
            expected[source, f"2025-0{month}"] = pair
    found = {(r["source_name"], r["pub_month"]): list(r)[2:] for r in monthly_restatement(bronze, lexicon).collect()}
    assert found == expected
    assert monthly_restatement(bronze.limit(0), lexicon).count() == 0


def test_features_know_nothing_of_the_future(spark, deliveries, bronze, lexicon):
    current = state(deliveries, dt.datetime.max)
    articles = [(url, published, source, author, "Neutro") for (url, published), (source, author, _) in current.items()]
    # The very instant at which another article's span begins or ends.
    articles += [("edge", published + dt.timedelta(days=d), "Alfa", "Ana", "Positivo") for (_, published) in list(current)[:8] for d in (0, 28)]
    expected = Counter()
    for url, at, source, author, label in articles:
        history = [(a, SCORES[text]) for (_, published), (s, a, text) in state(deliveries, at).items()
                   if s is not None and s == source and at - dt.timedelta(days=28) <= published < at]
        mean = round(sum(s for _, s in history) / len(history), 6) + 0.0 if history else None
        expected[url, at, label, len(history), mean, sum(a == author and a is not None for a, _ in history)] += 1
    table = spark.createDataFrame(articles, "url string, published_at timestamp, source_name string, author string, label string")
    found = [tuple(r) for r in feature_table(table, bronze, lexicon).collect()]
    assert Counter((*r[:4], None if r[4] is None else round(r[4], 6) + 0.0, r[5]) for r in found) == expected


def test_relevance_is_bm25(spark):
    day = lambda n: ZERO + dt.timedelta(days=n)
    texts = {("a", day(1)): ("Chip novo", "chip de IA", None), ("b", day(2)): ("CHIP", None, "texto " * 30), ("c", day(2)): (None, None, None),
             ("d", day(3)): ("nuvem ia", "", "x"), ("e", day(4)): ("nuvem ia", "", "x"), ("f", day(4)): ("nuvem ia", "", "x")}
    terms = ["chip IA", "Chip ia", "nuvem", "ausente", "?", None]
    words = {k: re.findall(r"\w+", " ".join(t or "" for t in v).lower()) for k, v in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    expected = []
    for term in terms:
        scores = {}
        for w in set(re.findall(r"\w+", (term or "").lower())):
            n = sum(w in ws for ws in words.values())
            for k, ws in words.items():
                if f := ws.count(w):
                    scores[k] = scores.get(k, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(ws) / mean)
        best = sorted(scores, key=lambda k: (-round(scores[k], 9), -k[1].timestamp(), k[0]))[:4]
        expected += [(term, i, *k, pytest.approx(scores[k])) for i, k in enumerate(best, 1)]
    rows = [(*k, *v) for k, v in texts.items()] + [(None, day(1), "chip", None, None), ("g", None, "chip", None, None)]
    articles = spark.createDataFrame(rows, "url string, published_at timestamp, title string, description string, content string")
    found = rank_by_relevance(articles, spark.createDataFrame([(t,) for t in terms * 2], "query_term string"), n=4)
    assert [tuple(r) for r in found.orderBy("query_term", "rank").collect()] == sorted(expected, key=lambda r: r[:2])
    assert rank_by_relevance(articles.limit(0), found.select("query_term")).count() == 0


def test_drift_lists_fields_of_any_depth(spark):
    """Lines made up for the test, broken ones among them."""
    deep = {"title": 12, "source": {"name": "A", "id": None, "owner": {"name": True}}, "tags": [{"x": 1}]}
    files = [(json.dumps(deep) + "\n\n" + json.dumps({"title": "t", "Title": "t"}), 1), (json.dumps([{"title": 1.5}, {"source": "A"}]), 3),
             ('{"title": "cut', 4), ('[{"title": 1}, 2]', 5), ("7", 6), ("", 7), ("{}", 8), ('{"\\ud800": 1}', 2)]
    table = spark.createDataFrame([(body, ZERO + dt.timedelta(days=d)) for body, d in files], "body string, modified_at timestamp")
    found = {(r["field"], r["json_type"]): ((r["articles"], (r["first_seen"] - ZERO).days, (r["last_seen"] - ZERO).days), r["declared"])
             for r in schema_drift(table, ARTICLE).collect()}
    once = (1, 1, 1)
    assert found == {
        ("title", "number"): ((2, 1, 3), True), ("title", "string"): (once, True), ("Title", "string"): (once, False),
        ("source", "object"): (once, True), ("source", "string"): ((1, 3, 3), True), ("source.name", "string"): (once, True),
        ("source.id", "null"): (once, False), ("source.owner", "object"): (once, False), ("source.owner.name", "boolean"): (once, False),
        ("tags", "array"): (once, False), ("?", "number"): ((1, 2, 2), False)}
