"""Jobs and streams that run again after their input changed or a run left nothing behind."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slicewise.plans import jobs, queries
from slicewise.sources.raw import read_raw
from slicewise.sources.storage import dataset_dir
from slicewise.streaming import jobs as streams
from tests.oracle import assert_matches

TABLES = ("customer_orders", "runner_orders", "runners", "pizza_names", "pizza_recipes", "pizza_toppings", "runner_rating",
          "delivery_fixes", "menu_changes")

GROWING = ("customer_orders", "runner_orders", "delivery_fixes")


@pytest.fixture
def source(spark, small_dir, tmp_path):
    """The small tables with room for rating submissions of the test's own."""
    for name in TABLES:
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def submit(spark, source, small_dir, rows):
    """Adds a file of made-up submissions (id, order, runner, rating, day of the month)."""
    schema = read_raw(spark, small_dir, "rating_submissions").schema
    made = [dict(submission_id=i, order_id=o, runner_id=r, customer_id=1, rating=n, submitted_at=dt.datetime(2022, 5, d))
            for i, o, r, n, d in rows]
    frame = spark.createDataFrame([tuple(m[f.name] for f in schema) for m in made], schema)
    frame.coalesce(1).write.mode("append").parquet(os.path.join(source, "rating_submissions.parquet"))


def known(spark, small_dir):
    row = read_raw(spark, small_dir, "runner_rating").where("runner_id is not null").first()
    return row.order_id, row.runner_id


def test_stream_goes_on_after_a_file_without_invalid_rows(spark, source, small_dir):
    order, runner = known(spark, small_dir)
    submit(spark, source, small_dir, [(1, order, runner, 4, 1)])
    assert streams.stream_rating_quarantine(spark, source).count() == 0
    submit(spark, source, small_dir, [(2, order, runner, 9, 2), (3, order, runner, 5, 3)])
    assert [r.submission_id for r in streams.stream_rating_quarantine(spark, source).collect()] == [2]
    assert [r.rating for r in streams.stream_rating_ingest(spark, source).collect()] == [5]


def test_rejected_batch_leaves_the_ratings_table(spark, source, small_dir):
    order, runner = known(spark, small_dir)
    raw = read_raw(spark, small_dir, "runner_rating").count()
    submit(spark, source, small_dir, [(1, order, runner, 4, 1)])
    jobs.append_ratings(spark, source)
    assert jobs.ratings_table(spark, source).count() == raw + 1
    submit(spark, source, small_dir, [(2, order, runner, 9, 1)])
    jobs.append_ratings(spark, source)
    assert jobs.ratings_table(spark, source).count() == raw


def test_deliveries_follow_every_input_that_grows(spark, small_dir, tmp_path):
    """One order after the other, and parts of each order's rows, arrive between the runs."""
    for part in range(3):
        for at, name in enumerate(GROWING):
            rows = read_raw(spark, small_dir, name).where(F.pmod(F.hash("order_id") + at, F.lit(3)) == part)
            rows.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        merged = streams.stream_fix_merge(spark, str(tmp_path))
        batch = queries.clean_deliveries(spark, str(tmp_path))
        assert merged.exceptAll(batch).isEmpty() and batch.exceptAll(merged).isEmpty()
    assert_matches(streams.stream_runner_daily_kpis(spark, str(tmp_path)), streams.STREAM_RUNNER_DAILY_KPIS_SQL, small_dir)


def stored_equals_clean(spark, folder):
    base = f"{dataset_dir(spark, folder)}/incremental"
    for name, clean in (("lines", queries.clean_order_lines), ("deliveries", queries.clean_deliveries)):
        now = clean(spark, folder)
        stored = spark.read.parquet(f"{base}/{name}").select(*now.columns)
        assert stored.exceptAll(now).isEmpty() and now.exceptAll(stored).isEmpty()


def test_incremental_refresh_follows_moved_orders_and_emptied_months(spark, small_dir, tmp_path):
    for name in ("runner_orders", "delivery_fixes"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    lines = read_raw(spark, small_dir, "customer_orders")
    month, a_year = F.month("order_time"), F.expr("INTERVAL 1 YEAR")
    moved = F.when(month == 5, F.col("order_time") - a_year).otherwise(F.col("order_time"))
    for version in (lines, lines.withColumn("order_time", moved), lines.where(month != 7), lines):
        version.write.mode("overwrite").parquet(str(tmp_path / "customer_orders.parquet"))
        jobs.incremental_clean_refresh(spark, str(tmp_path), months=[dt.date(2021, 3, 1)])
        stored_equals_clean(spark, str(tmp_path))


def test_incremental_refresh_goes_on_after_a_stop_between_tables(spark, source, monkeypatch):
    digests, calls = jobs._month_digests, []

    def stop_at_second_table(table):
        calls.append(table)
        if len(calls) == 2:
            raise InterruptedError
        return digests(table)

    monkeypatch.setattr(jobs, "_month_digests", stop_at_second_table)
    with pytest.raises(InterruptedError):
        jobs.incremental_clean_refresh(spark, source)
    monkeypatch.setattr(jobs, "_month_digests", digests)
    jobs.incremental_clean_refresh(spark, source)
    stored_equals_clean(spark, source)


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    results = {
        "repeated": spark.range(9).selectExpr("if(id < 4, NULL, id % 2) AS n"),
        "grouped": spark.range(9).groupBy(F.expr("id % 4")).count(),
        "empty": spark.range(9).where("id > 10"),
    }
    context = spark.sparkContext
    for name, table in results.items():
        context.setJobGroup(f"write {name}", "")
        counts = jobs._write_results(spark, str(tmp_path), {name: table})
        writes = len(context.statusTracker().getJobIdsForGroup(f"write {name}"))
        context.setJobGroup(f"only write {name}", "")
        table.write.parquet(str(tmp_path / name))
        assert writes == len(context.statusTracker().getJobIdsForGroup(f"only write {name}"))
        assert [tuple(r) for r in counts.collect()] == [(name, table.count())]


def test_menu_items_are_written_as_snapshots(spark, small_dir):
    added = jobs.add_menu_item(spark, small_dir)
    removed = jobs.remove_menu_item(spark, small_dir)
    snapshots = os.listdir(os.path.join(dataset_dir(spark, small_dir), "menu", "snapshots"))
    assert len(snapshots) >= 2
    assert added.count() > removed.count() > 0
