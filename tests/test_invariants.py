"""Laws that tie queries together, and independence from the session time zone."""

import pytest
from pyspark.sql import functions as F

from slicewise.plans import queries as q


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_volumes_sum_to_pizzas_ordered(spark, odd_dir):
    n = q.pizzas_ordered(spark, odd_dir).first()[0]
    assert total(q.hourly_volume(spark, odd_dir), "no_of_pizzas") == n
    assert total(q.weekday_volume(spark, odd_dir), "no_of_pizzas") == n
    assert total(q.weekday_hour_heatmap(spark, odd_dir), "no_of_pizzas") == n
    assert q.clean_order_lines(spark, odd_dir).count() == n


def test_changes_split_the_picked_up_lines(spark, odd_dir):
    changes = q.changes_per_customer(spark, odd_dir)
    named = total(q.delivered_by_pizza(spark, odd_dir), "no_of_pizzas")
    assert total(changes, "pizzas_without_change") + total(changes, "pizzas_with_change") >= named


def test_labels_and_lists_cover_named_lines(spark, odd_dir):
    labels = q.order_item_labels(spark, odd_dir).count()
    assert q.ingredient_lists(spark, odd_dir).count() == labels
    assert total(q.order_item_label_counts(spark, odd_dir), "pizzas") == labels


def test_money_laws(spark, odd_dir):
    revenue = q.revenue(spark, odd_dir).first()[0]
    with_extras = q.revenue_with_extras(spark, odd_dir).first()[0]
    profit = q.net_profit(spark, odd_dir).first()
    assert profit.total_cost == revenue
    monthly = q.revenue_by_month(spark, odd_dir)
    assert total(monthly, "base_revenue") == pytest.approx(revenue)
    assert total(monthly, "total_revenue") == pytest.approx(with_extras)
    items = q.pizza_profitability(spark, odd_dir)
    assert total(items, "base_revenue") + total(items, "extras_revenue") == pytest.approx(with_extras)
    daily = q.daily_operations_summary(spark, odd_dir)
    assert total(daily, "revenue") == pytest.approx(revenue)
    assert total(daily, "profit") == pytest.approx(profit.balance_available)


def test_ingredient_demand_sums_to_usage(spark, odd_dir):
    usage = dict(q.ingredient_usage(spark, odd_dir).collect())
    by_day = q.ingredient_demand_by_day(spark, odd_dir).groupBy("topping_name").agg(F.sum("quantity"))
    assert dict(by_day.collect()) == usage


def test_cohorts_start_whole(spark, odd_dir):
    first = q.customer_cohort_retention(spark, odd_dir).where("week_offset = 0")
    assert first.where("active_customers != cohort_size").count() == 0


def test_repair_is_idempotent(spark, odd_dir):
    deliveries = q.clean_deliveries(spark, odd_dir)
    starts = q.prep_time_by_order(spark, odd_dir)
    assert deliveries.select("order_id").distinct().count() == deliveries.count()
    assert starts.where("time_diff_seconds < -86400 * 300").count() == 0


@pytest.mark.parametrize("name", [
    "hourly_volume", "weekday_volume", "weekly_signups", "clean_deliveries", "runner_weekly_payouts", "prep_time_by_order",
    "avg_pickup_lag", "delivery_report", "shift_coverage", "runner_utilisation", "late_pickups", "prep_time_by_pizza_count",
    "runner_scorecard", "runner_speed_trend", "size_prep_correlation", "payout_as_known",
    "time_to_next_order", "volume_anomalies",
])
def test_results_do_not_depend_on_the_session_zone(spark, odd_dir, name):
    fn = getattr(q, name)
    before = sorted((tuple(r) for r in fn(spark, odd_dir).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted((tuple(r) for r in fn(spark, odd_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
