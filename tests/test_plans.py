"""Physical plans: pushdown, pruning, map-side reduction, no Python in the core path."""

import pytest

from obslayers import jobs
from obslayers.operators.reports import top_k_per_continent
from obslayers.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return Tables(spark, sf01)


def test_silver_scan_pushes_filters_and_prunes_fields(tables):
    plan = plan_text(jobs.silver_of(tables))
    assert "IsNotNull(metadata.city)" in plan
    assert "IsNotNull(current.temperature_2m)" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("generationtime_ms", "timezone_abbreviation", "utc_offset_seconds", "interval"):
        assert unused not in read_schema


def test_dedup_and_latest_reduce_before_the_shuffle(tables):
    plan = plan_text(jobs.summary_of(tables))
    assert plan.count("partial_max(struct") >= 2
    assert "partial_avg" in plan


def test_core_plans_have_no_python(tables):
    for df in (jobs.silver_of(tables), jobs.latest_of(tables), jobs.summary_of(tables)):
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_per_group_limits_before_the_shuffle(tables):
    plan = plan_text(top_k_per_continent(jobs.latest_of(tables)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
