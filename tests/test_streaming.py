"""Streams against the batch computation, with files arriving out of order and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slicewise.sources.raw import read_raw
from slicewise.streaming import jobs as sj
from slicewise.streaming import runtime
from tests.oracle import assert_matches

STREAMED = ("customer_orders", "runner_orders", "rating_submissions", "delivery_fixes")
STATIC = ("runners", "pizza_names", "pizza_recipes", "pizza_toppings", "runner_rating", "menu_changes")


@pytest.fixture(scope="module")
def shuffled_source(spark, odd_dir):
    """A copy of the odd tables where each streamed table is a folder of files.

    The files hold month ranges written newest first, so old (late) rows arrive
    after newer ones.
    """
    # One micro-batch per file, so the late files really arrive after the newer ones.
    root = tempfile.mkdtemp(prefix="slicewise-stream-src-")
    for name in STATIC:
        read_raw(spark, odd_dir, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    time_col = {
        "customer_orders": "order_time",
        "rating_submissions": "submitted_at",
        "delivery_fixes": "fixed_at",
        "runner_orders": None,
    }
    for name in STREAMED:
        df = read_raw(spark, odd_dir, name)
        col = time_col[name]
        bucket = (F.month(col) % 4) if col else (F.col("order_id") % 4)
        path = os.path.join(root, f"{name}.parquet")
        for b in (3, 1, 2, 0):
            df.where(bucket == b).coalesce(1).write.mode("append").parquet(path)
    return root


CASES = {
    "stream_hourly_volume": (sj.stream_hourly_volume, sj.STREAM_HOURLY_VOLUME_SQL),
    "stream_rating_ingest": (sj.stream_rating_ingest, sj.STREAM_RATING_INGEST_SQL),
    "stream_rating_quarantine": (sj.stream_rating_quarantine, sj.STREAM_RATING_QUARANTINE_SQL),
    "stream_fix_merge": (sj.stream_fix_merge, sj.STREAM_FIX_MERGE_SQL),
    "stream_cancellation_alerts": (sj.stream_cancellation_alerts, sj.STREAM_CANCELLATION_ALERTS_SQL),
    "stream_undispatched_orders": (sj.stream_undispatched_orders, sj.STREAM_UNDISPATCHED_ORDERS_SQL),
    "stream_runner_daily_kpis": (sj.stream_runner_daily_kpis, sj.STREAM_RUNNER_DAILY_KPIS_SQL),
    "stream_ingredient_consumption_daily": (
        sj.stream_ingredient_consumption_daily,
        sj.STREAM_INGREDIENT_CONSUMPTION_DAILY_SQL,
    ),
    "stream_new_customers_daily": (sj.stream_new_customers_daily, sj.STREAM_NEW_CUSTOMERS_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch(spark, shuffled_source, odd_dir, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, shuffled_source, max_files=1), sql, odd_dir)


@pytest.mark.parametrize("name", ["stream_hourly_volume", "stream_rating_quarantine", "stream_fix_merge"])
def test_restart_gives_the_same_result(spark, shuffled_source, odd_dir, name):
    fn, sql = CASES[name]
    fn(spark, shuffled_source, max_files=1).collect()
    assert_matches(fn(spark, shuffled_source, max_files=1), sql, odd_dir)


def test_alerts_move_hourly_counts_and_no_windows(spark):
    # Made-up deliveries: two runners, hours a few apart.
    deliveries = spark.range(50).selectExpr(
        "id % 2 AS runner_id", "if(id % 3 = 0, 'cancelled', NULL) AS cancellation",
        "timestamp_ntz'2021-01-01 00:30:00' + make_dt_interval(0, cast(id * 5 AS int)) AS order_start",
    )
    plan = sj.cancellation_alerts(deliveries, 0.25)._jdf.queryExecution().executedPlan().toString()
    moved = plan[plan.index("Exchange"):]
    assert "Generate" in plan and "Generate" not in moved and "Expand" not in moved


def test_large_batches_get_more_tasks(spark, shuffled_source, odd_dir, monkeypatch):
    monkeypatch.setattr(sj, "LARGE_BATCH_ORDERS", 10)
    monkeypatch.setattr(sj, "ORDERS_PER_TASK", 20)
    orders = spark.range(5000).withColumnRenamed("id", "order_id")
    assert sj._dealt_out(orders).rdd.getNumPartitions() >= 250
    monkeypatch.setattr(sj, "ORDERS_PER_TASK", 1000)
    monkeypatch.setattr(sj, "stream_dir", lambda spark, source, name: f"{tempfile.mkdtemp(prefix='slicewise-stream-')}/{name}")
    assert_matches(sj._current_deliveries(spark, shuffled_source, 64).drop("order_start"), sj.STREAM_FIX_MERGE_SQL, odd_dir)


def test_large_batches_move_only_rows_near_their_orders(spark, monkeypatch):
    monkeypatch.setattr(sj, "LARGE_BATCH_ORDERS", 10)
    orders = spark.sql("SELECT id AS order_id FROM range(-50, 50) UNION ALL SELECT 900000")
    # Made-up rows: two for each id, some without one.
    rows = spark.range(-100_000, 1_000_000, 10).selectExpr("if(id % 1000 = 0, NULL, id) AS order_id", "explode(array(1, 2)) AS n")
    log, fixes, lines = sj._touched_rows(orders, rows, rows, rows)
    wanted = sorted((i, n) for i in range(-50, 50, 10) if i for n in (1, 2))
    assert sorted(map(tuple, log.collect())) == wanted
    for df in (fixes, lines):
        near = {tuple(r) for r in df.collect()}
        assert near.issuperset(wanted) and len(near) < 200 and None not in {i for i, _ in near}
        plan = df.groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning(order_id") == 1 and "SortMergeJoin" not in plan


def test_large_batches_one_after_another_give_the_clean_deliveries(spark, shuffled_source, odd_dir, monkeypatch):
    monkeypatch.setattr(sj, "LARGE_BATCH_ORDERS", 10)
    monkeypatch.setattr(sj, "stream_dir", lambda spark, source, name: f"{tempfile.mkdtemp(prefix='slicewise-stream-')}/{name}")
    for orders_per_task in (10_000, 100):
        monkeypatch.setattr(sj, "ORDERS_PER_TASK", orders_per_task)
        current = sj._current_deliveries(spark, shuffled_source, 2).drop("order_start")
        assert_matches(current, sj.STREAM_FIX_MERGE_SQL, odd_dir)


def test_large_changelogs_are_read_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    path = f"{tempfile.mkdtemp(prefix='slicewise-stream-')}/changelog"
    runtime.write_batch(spark.range(3000).selectExpr("id AS order_id", "'old' AS state"), path, 0)
    runtime.write_batch(spark.range(1000).selectExpr("id AS order_id", "'new' AS state"), path, 1)
    current = runtime.latest_by_key(spark, path, "order_id bigint, state string", ["order_id"])
    assert current.rdd.getNumPartitions() == 40
    assert {tuple(r) for r in current.groupBy("state").count().collect()} == {("old", 2000), ("new", 1000)}
