"""Jobs that write tables: what they return, and that reruns replace rather than append."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slicewise.operators import cleaning
from slicewise.plans import jobs
from slicewise.plans import queries as q
from slicewise.plans.workload import CleanWorkload
from slicewise.sources.schemas import RAW_SCHEMAS
from tests.oracle import assert_matches, normalised

CASES = {
    "ingest_raw_tables": (jobs.ingest_raw_tables, jobs.INGEST_RAW_TABLES_SQL),
    "snapshot_raw_tables": (jobs.snapshot_raw_tables, jobs.SNAPSHOT_RAW_TABLES_SQL),
    "apply_delivery_fixes": (jobs.apply_delivery_fixes, cleaning.APPLY_DELIVERY_FIXES_SQL),
    "load_and_clean": (jobs.load_and_clean, jobs.LOAD_AND_CLEAN_SQL),
    "append_ratings": (jobs.append_ratings, jobs.APPEND_RATINGS_SQL),
    "delivery_report_export": (jobs.delivery_report_export, jobs.DELIVERY_REPORT_EXPORT_SQL),
    "incremental_clean_refresh": (jobs.incremental_clean_refresh, jobs.INCREMENTAL_CLEAN_REFRESH_SQL),
    "order_metrics_report": (jobs.order_metrics_report, jobs.ORDER_METRICS_REPORT_SQL),
    "runner_customer_report": (jobs.runner_customer_report, jobs.RUNNER_CUSTOMER_REPORT_SQL),
    "ingredient_report": (jobs.ingredient_report, jobs.INGREDIENT_REPORT_SQL),
    "pricing_ratings_report": (jobs.pricing_ratings_report, jobs.PRICING_RATINGS_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, odd_dir), sql, odd_dir)


def _rows(df):
    return normalised([tuple(r) for r in df.collect()])


def test_rerun_replaces_tables(spark, odd_dir):
    first = _rows(jobs.load_and_clean(spark, odd_dir))
    second = _rows(jobs.load_and_clean(spark, odd_dir))
    assert first == second


def test_appending_batches_twice_changes_nothing(spark, odd_dir):
    jobs.append_ratings(spark, odd_dir)
    once = jobs.ratings_table(spark, odd_dir).count()
    jobs.append_ratings(spark, odd_dir)
    assert jobs.ratings_table(spark, odd_dir).count() == once


def test_export_reads_back_as_the_report(spark, odd_dir):
    jobs.delivery_report_export(spark, odd_dir)
    path = f"{jobs.dataset_dir(spark, odd_dir)}/exports/delivery_report"
    back = spark.read.parquet(path).drop("order_month")
    report = q.delivery_report(spark, odd_dir)
    assert _rows(back.select(*report.columns)) == _rows(report)


def test_incremental_refresh_of_one_month_keeps_the_rest(spark, odd_dir):
    everything = _rows(jobs.incremental_clean_refresh(spark, odd_dir))
    jobs.incremental_clean_refresh(spark, odd_dir, months=[dt.date(2021, 3, 1)])
    path = f"{jobs.dataset_dir(spark, odd_dir)}/incremental/lines"
    lines = spark.read.parquet(path)
    assert lines.count() == q.clean_order_lines(spark, odd_dir).count()
    assert [r for r in everything if r[0] == "lines"] == _rows(
        lines.groupBy(F.lit("lines"), F.col("order_month").cast("date")).count()
    )


def test_clean_tables_hold_the_order_facts_that_reports_read(spark, tmp_path):
    # Made-up lines and deliveries: order 1 has two lines, one line has no order, order 9 has no lines.
    noon = dt.datetime(2021, 1, 2, 12)
    lines = [(1, 7, 1, "", "", noon), (1, 7, 2, "", "", noon - dt.timedelta(hours=1)), (None, 8, 1, "", "", noon)]
    log = [(1, 3, "02-01-2020 12:30:00", "5km", "20 min", None), (9, 3, "02-01-2021 12:30:00", "5km", "20 min", None)]
    tables = {"customer_orders": lines, "pizza_recipes": [(1, "1, 2")], "runner_orders": log, "delivery_fixes": []}
    jobs.write_clean_layer(spark, str(tmp_path), *(spark.createDataFrame(rows, RAW_SCHEMAS[t]) for t, rows in tables.items()))
    w = CleanWorkload(spark, str(tmp_path), str(tmp_path))
    assert "Aggregate" not in w.order_starts._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in w.order_starts.collect()] == [(1, noon - dt.timedelta(hours=1), 7, 2)]
    pickups = {r.order_id: r.pickup_time for r in w.deliveries.collect()}
    assert pickups == {1: dt.datetime(2021, 1, 2, 12, 30), 9: dt.datetime(2021, 1, 2, 12, 30)}
