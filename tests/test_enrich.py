import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslake.functions.text import clean_headline, keyword_tokens, top_terms
from newslake.functions.times import parse_instant, utc_day_of_week, utc_hour
from newslake.operators import marts
from newslake.operators.enrich import enrich
from tests.conftest import EDGE_ARTICLES, TEST_STOP_WORDS

EXPECTED_SILVER = {
    # id: score, label, latency, hour, day of week, complexity, keywords
    1: (0.7, "Positivo", 93600, 10, 1, "Curta", ["chip", "novo", "nuvem"]),
    2: (-0.35, "Negativo", 90001, 10, 1, "Média", []),
    3: (0.0, "Neutro", 34200, 2, 2, "Média", ["omega", "zeta", "beta", "alfa", "gama"]),
    4: (0.1, "Neutro", 216000, 0, 7, "Longa", ["guarda", "chuva"]),
    5: (0.0, "Indeterminado", -30, 12, 2, "Curta", []),
    6: (0.0, "Indeterminado", None, None, None, "Desconhecido", []),
    7: (0.0, "Neutro", 91800, 10, 1, "Curta", []),
    8: (1.0, "Positivo", None, None, None, "Curta", ["dados", "rede"]),
}


@pytest.fixture(scope="module")
def silver_rows(edge_bronze, lexicon):
    rows = enrich(edge_bronze, lexicon, TEST_STOP_WORDS).collect()
    return {EDGE_ARTICLES[i][0]: r for i, r in enumerate(sorted(rows, key=lambda r: _order(r)))}


def _order(row):
    titles = [a[2] for a in EDGE_ARTICLES]
    descriptions = [a[3] for a in EDGE_ARTICLES]
    for i, (t, d) in enumerate(zip(titles, descriptions)):
        if row["title"] == t and row["description"] == d:
            return i
    raise AssertionError(row)


def test_enrich_keeps_every_row(edge_bronze, lexicon):
    assert enrich(edge_bronze, lexicon, TEST_STOP_WORDS).count() == len(EDGE_ARTICLES)


def test_marts_match_hand_computed(edge_bronze, lexicon):
    silver = enrich(edge_bronze, lexicon, TEST_STOP_WORDS)
    by_source = {(r[0], r[1]): (r[2], r[3]) for r in marts.sentiment_by_source(silver).collect()}
    assert by_source == {
        ("Alfa", "Positivo"): (2, 0.85),
        ("Beta", "Neutro"): (2, 0.05),
        ("Alfa", "Indeterminado"): (1, 0.0),
        ("Alfa", "Negativo"): (1, -0.35),
        ("Alfa", "Neutro"): (1, 0.0),
    }
    by_time = {(r[0], r[1]): (r[2], r[3]) for r in marts.sentiment_by_time(silver).collect()}
    assert by_time == {(1, 10): (3, 0.1167), (2, 2): (1, 0.0), (2, 12): (1, 0.0), (7, 0): (1, 0.1)}
    by_hour = {(r[0], r[1]): (r[2], r[3]) for r in marts.source_by_hour(silver).collect()}
    assert by_hour == {("Alfa", 10): (3, 0.1167), (None, 12): (1, 0.0), ("Beta", 0): (1, 0.1), ("Beta", 2): (1, 0.0)}
    dash = marts.dashboard_view(silver)
    top = [r["link_original"] for r in marts.dashboard_top5(dash, n=7).collect()]
    assert top == ["u5", "u3", "u2", None, "u1", "u4", "u8"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-02T23:30:00-03:00", dt.datetime(2025, 3, 3, 2, 30)),
        ("2025-07-04", dt.datetime(2025, 7, 4)),
        ("2025-07-04 10:00:00", dt.datetime(2025, 7, 4, 10)),
        ("2025-05-01T05:29:31.000Z", dt.datetime(2025, 5, 1, 5, 29, 31)),
        ("2025-05-01T05:29:31.1234567Z", dt.datetime(2025, 5, 1, 5, 29, 31, 123456)),
        ("2025-05-01T19:24:28+01:00", dt.datetime(2025, 5, 1, 18, 24, 28)),
        ("ontem", None),
        ("32/13/2025", None),
        ("2025-13-01T00:00:00Z", None),
        ("2025-02-30", None),
        ("2025", None),
        ("2025-7-4", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_instant(F.col("t")).alias("ts")).collect()[0]
    assert row["ts"] == expected


def test_time_features_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-02T23:30:00-03:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = df.select(utc_hour(parse_instant(F.col("t"))), utc_day_of_week(parse_instant(F.col("t")))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(r) == (2, 2)


def test_keyword_tokens_and_ties(spark):
    df = spark.createDataFrame(
        [("B a b c A d e f",), ("Inovação web3 foo_bar guarda-chuva",), ("",), (None,)], "t string"
    )
    out = df.select(
        keyword_tokens(F.col("t"), ["aaa"]).alias("tok"),
    ).withColumn("top", top_terms(F.col("tok"), 5)).collect()
    assert out[1]["tok"] == ["guarda", "chuva"]
    assert out[2]["tok"] == [] and out[3]["tok"] == [] and out[3]["top"] == []


def test_top_terms_order(spark):
    df = spark.createDataFrame([(["zeta", "beta", "omega", "beta", "alfa", "omega", "gama", "delta"],)], "tok array<string>")
    assert df.select(top_terms(F.col("tok"), 5)).collect()[0][0] == ["beta", "omega", "zeta", "alfa", "gama"]


def test_clean_headline(spark):
    # Headlines made up for the test, with markup and a decomposed accent.
    rows = [("  <b>Chip</b> &amp;lt; novo \t rede  ",), ("Informação &quot;já&#39;",), ("",)]
    out = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_headline(F.col("t"))).collect()]
    assert out == ["Chip &lt; novo rede", "Informação \"já'", ""]


def test_lexicon_coverage_join_path_equals_inline(spark, edge_bronze, lexicon, lexicon_df):
    from newslake.operators.keywords import lexicon_coverage

    silver = edge_bronze.select(F.col("source.name").alias("source_name"), "description")
    inline = sorted(tuple(r) for r in lexicon_coverage(silver, sorted(lexicon.polar)).collect())
    joined = sorted(tuple(r) for r in lexicon_coverage(silver, lexicon_df.where(F.col("kind") == "polar")).collect())
    assert inline == joined and inline == [("Alfa", 4, 3, 0.75), ("Beta", 2, 2, 1.0)]


def test_marts_from_one_scan_equal_separate_marts(edge_bronze, lexicon):
    silver = enrich(edge_bronze, lexicon, TEST_STOP_WORDS)
    split = marts.sentiment_marts(silver)
    for name, separate in [("by_source", marts.sentiment_by_source(silver)),
                           ("by_time", marts.sentiment_by_time(silver)),
                           ("by_hour", marts.source_by_hour(silver))]:
        assert sorted(map(tuple, split[name].collect()), key=str) == sorted(map(tuple, separate.collect()), key=str)
