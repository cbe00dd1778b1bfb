"""Physical-plan checks: the properties that keep the jobs cheap at scale."""

import os

import pytest

from newslake.plans import gold, outlets, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_mart_scans_bronze_once_without_bodies(spark, tables_dir):
    plan = physical(gold.sentiment_by_source(spark, tables_dir))
    assert plan.count("FileScan parquet") == 1
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "content" not in read_schema
    assert not any(node in plan for node in PYTHON_NODES)


def test_marts_aggregate_partially_before_shuffle(spark, tables_dir):
    plan = physical(gold.source_by_hour(spark, tables_dir))
    assert "partial_count" in plan and "partial_avg" in plan


def test_top5_is_a_top_k_not_a_sort(spark, tables_dir):
    plan = gold.dashboard_top5(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan  # bodies of few keys are moved


def test_per_outlet_top_n_limits_before_shuffle(spark, tables_dir):
    plan = gold.latest_by_source(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_quality_report_has_no_python(spark, tables_dir):
    plan = physical(quality.quality_report(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rolling_windows_run_over_daily_rows(spark, tables_dir):
    plan = outlets.sentiment_daily_by_source(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window [")
    assert "Aggregate [" in plan[window_at:]
