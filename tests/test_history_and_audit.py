"""Article versions, audits of stored Silver and standard spellings, against
plain Python on made-up rows."""

import datetime as dt
from collections import Counter

import pytest
from tests.conftest import TEST_STOP_WORDS, bronze_row

from newslake.operators.audit import audit_silver
from newslake.operators.dedupe import dedupe_latest
from newslake.operators.digest import daily_digest
from newslake.operators.enrich import enrich
from newslake.operators.history import article_history, count_completeness
from newslake.operators.similarity import story_timeline
from newslake.operators.standardize import standardize

DAY = "2025-03-02T10:00:00Z"


def at(hours):
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hours)


def test_versions_of_an_article(bronze_df):
    """A live blog delivered 200 times over many days, in no order, with
    changes, repeats and returns to an earlier title; and single deliveries."""
    titles = ["A" if i % 7 < 3 else None if i % 7 == 3 else f"B{i // 50}" for i in range(200)]
    rows = [bronze_row("Alfa", title=t, url="live", published=DAY, stamp=at(5 * i)) for i, t in enumerate(titles)]
    expected, last = [], object()
    for i, t in enumerate(titles):
        if t != last:
            expected.append((at(5 * i), t))
            last = t
    others = [bronze_row("Alfa", title="once", url="u1", published=DAY), bronze_row(title="no url", published=DAY),
              bronze_row(title="no time", url="u2", published="ontem"), bronze_row(None, url="u3", published="2025-03-02"),
              bronze_row("", url="u3", published="2025-03-02T00:00:00+00:00", stamp=at(900))]
    found = article_history(bronze_df(rows[::-1] + rows[:20] + others)).orderBy("version").collect()
    live = [r for r in found if r["url"] == "live"]
    assert [(r["valid_from"], r["title"]) for r in live] == expected
    assert [r["valid_to"] for r in live] == [start for start, _ in expected[1:]] + [None]
    assert [r["version"] for r in live] == list(range(1, len(expected) + 1))
    assert [(r["version"], r["source_name"], r["valid_to"]) for r in found if r["url"] == "u3"] == [(1, None, at(900)), (2, "", None)]
    assert Counter(r["url"] for r in found if r["url"] != "live") == {"u1": 1, "u3": 2}
    assert article_history(bronze_df([])).count() == 0


def test_one_of_several_deliveries_with_one_stamp_counts(bronze_df):
    rows = [bronze_row(title=t, url="u", published=DAY, stamp=at(h)) for h, t in [(1, "a"), (2, "b"), (2, "c"), (3, "b")]]
    found = article_history(bronze_df(rows)).orderBy("version").collect()
    assert [r["title"] for r in found] in (["a", "b"], ["a", "c", "b"]) and found[-1]["valid_to"] is None


def test_counts_settle(bronze_df):
    rows = [bronze_row(url=u, published="2025-03-02T23:00:00Z", stamp=s) for u, s in [
        ("early", at(0)), ("same", at(47)), ("same", at(900)), ("next", at(48)), ("week", at(24 * 9 - 1)), ("late", at(24 * 9))]]
    found = count_completeness(bronze_df(rows + rows[:2])).collect()
    assert [tuple(r) for r in found] == [(dt.date(2025, 3, 2), 5, 2, 3, 4, dt.date(2025, 3, 10))]


def test_audit_finds_each_fault(bronze_df, lexicon):
    deliver = lambda url, title, hour: bronze_row("Alfa", title=title, url=url, published=DAY, stamp=at(hour))
    bronze = bronze_df([deliver("right", "x", 1), deliver("right", "x", 1), deliver("tied", "a", 5), deliver("tied", "b", 5),
                        deliver("old", "x", 1), deliver("old", "y", 2), deliver("missing", "x", 1), deliver("twice", "x", 1), bronze_row(title="x")])
    stored = bronze_df([deliver("right", "x", 1), deliver("tied", "a", 5), deliver("old", "x", 1), deliver("twice", "x", 1),
                        deliver("twice", "z", 1), deliver("orphan", "x", 1), bronze_row(title="y")])
    silver = enrich(stored, lexicon, TEST_STOP_WORDS)
    assert [tuple(r) for r in audit_silver(silver, bronze, lexicon, TEST_STOP_WORDS).collect()] == [(dt.date(2025, 3, 2), 5, 1, 1, 1, 1)]
    current = enrich(dedupe_latest(bronze), lexicon, TEST_STOP_WORDS)
    assert [tuple(r)[1:] for r in audit_silver(current, bronze, lexicon, TEST_STOP_WORDS).collect()] == [(5, 0, 0, 0, 0)]


@pytest.mark.parametrize("given,wanted", [
    ("PORTAL MEGABYTE ", "Portal Megabyte"), (" Desconhecido", "Desconhecido"), ("  ", None), (None, None)])
def test_outlets_take_the_spelling_of_the_registry(spark, bronze_df, given, wanted):
    registry = spark.createDataFrame([("Portal Megabyte",), ("Outro",)], "name string")
    row = bronze_row(given, author=" ", title="<b>Mem&#39;ória</b>  nova", description="\n", url=" u ", published=DAY, content="")
    found = standardize(bronze_df([row]), registry).first()
    assert (found["source"]["name"] if found["source"] else None) == wanted
    assert (found["title"], found["author"], found["description"], found["url"], found["content"]) == ("Mem'ória nova", None, None, " u ", "")


def test_digest_of_local_days(bronze_df, lexicon):
    """Accents in two encodings, a late evening in Brazil, and a tie of hours."""
    rows = bronze_df([bronze_row(s, title=t, description="bom", url=str(i), published=p) for i, (s, t, p) in enumerate([
        ("A", "Inovação web3", "2025-07-02T01:30:00Z"), ("B", "INOVAÇÃO no chip", "2025-07-01T12:00:00Z"), (None, None, "2025-07-02T04:00:00Z")])])
    silver = enrich(rows, lexicon, TEST_STOP_WORDS)
    found = daily_digest(silver, TEST_STOP_WORDS, "America/Sao_Paulo").orderBy("local_date").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2025, 7, 1), 2, 2, 0.7, 9, ["inovação", "chip"]), (dt.date(2025, 7, 2), 1, 0, 0.7, 1, [])]


def test_timeline_orders_outlets_by_when_they_joined(spark):
    silver = spark.createDataFrame(
        [("a", at(3), "Z"), ("a", at(9), "Z"), ("b", at(3), "B"), ("c", at(1), "Q"), ("c", None, "X"), ("d", at(2), None), ("e", at(0), "E")],
        "url string, published_at timestamp, source_name string")
    stories = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")], "url string, story_id string")
    found = {r["story_id"]: tuple(r)[1:] for r in story_timeline(silver, stories).collect()}
    assert found == {"a": (3, at(1), at(9), ["Q", "B", "Z"]), "d": (1, at(2), at(2), [])}
