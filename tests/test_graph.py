"""Connected components against chains whose groups are known."""

import datetime as dt
import random

import pytest

from newslake.operators import graph, similarity
from newslake.operators.graph import connected_components


def test_long_chains_stay_small_for_the_planner(spark):
    """Two chains, numbered at random; what the planner thinks the result
    weighs must not grow with the rounds that it took."""
    order = list(range(80))
    random.Random(5).shuffle(order)
    chains = order[:50], order[50:]
    edges = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == sorted((node, min(chain)) for chain in chains for node in chain)
    assert int(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 40


@pytest.fixture()
def silver(spark):
    """Two stories and an article of its own."""
    at = dt.datetime(2025, 7, 1)
    rows = [(f"u{i}", at, "Outlet", [f"{'abc'[i // 2]}{k}" for k in range(4)]) for i in range(5)]
    return spark.createDataFrame(rows, "url string, published_at timestamp, source_name string, top_keywords array<string>")


def test_story_tables_do_not_pass_through_the_driver(silver, capsys):
    stories = similarity.story_clusters(silver)
    assert sorted(map(tuple, stories.collect())) == [("u0", "u0", 2), ("u1", "u0", 2), ("u2", "u2", 2), ("u3", "u2", 2)]
    links = silver.selectExpr("url AS a", "source_name AS b")
    for table in (stories, graph._star_round(links)):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_story_timelines_do_not_pass_through_the_driver(silver, capsys):
    timeline = similarity.story_timeline(silver, silver.selectExpr("url", "'u0' AS story_id"))
    timeline.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r["story_id"], r["articles"]) for r in timeline.collect()] == [("u0", 5)]
