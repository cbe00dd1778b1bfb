"""The approximate jobs stay within their stated bounds of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from newslake.functions.times import parse_instant, utc_date
from newslake.plans import common, quality


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_urls_within_bound(spark, tables_dir):
    b = common.bronze(spark, tables_dir)
    pa = parse_instant(F.col("publishedAt"))
    exact = {
        (r[0], r[1]): r[2]
        for r in b.where(F.col("url").isNotNull() & pa.isNotNull())
        .groupBy(F.col("source.name"), F.date_format(utc_date(pa), "yyyy-MM"))
        .agg(F.countDistinct("url"))
        .collect()
    }
    got = {(r["source_name"], r["pub_month"]): r["distinct_urls"] for r in quality.distinct_articles_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_latency_quantiles_within_rank_window(spark, tables_dir):
    rows = common.silver(spark, tables_dir, ["source_name", "latency_seconds"]).where(
        F.col("latency_seconds").isNotNull()
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["source_name"], []).append(r["latency_seconds"])
    got = {r["source_name"]: r for r in quality.latency_quantiles_approx(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for source, values in groups.items():
        values.sort()
        n = len(values)
        assert got[source]["articles"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[source][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (source, q)
