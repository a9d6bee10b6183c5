"""Physical plans: no Cartesian or nested-loop joins, no Python evaluation, filters pushed down."""

import inspect

import pytest

from slicewise.plans import queries as q

READ_ONLY = sorted(
    name
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cross_join_or_python(spark, small_dir, name):
    plan = getattr(q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    ranking = q.runner_rating_ranking(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(runner_id), IsNotNull(rating)]" in ranking
    assert "ReadSchema: struct<runner_id:bigint,rating:int>" in ranking
    lines_only = q.hourly_volume(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in lines_only


@pytest.mark.parametrize("name", ["deliveries_per_runner", "runner_success_rate", "cancellation_breakdown"])
def test_delivery_outcomes_need_no_order_lines(spark, small_dir, name):
    files = getattr(q, name)(spark, small_dir).inputFiles()
    assert files and not any("customer_orders" in f for f in files)
