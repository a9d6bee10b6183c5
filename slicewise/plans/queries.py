"""Query entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Every
entry point reads whole tables and runs the matching operator; jobs that write
tables live in ``slicewise.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from slicewise.operators import (
    approx,
    cleaning,
    ingredients,
    insights,
    loyalty,
    menu,
    mining,
    orders,
    payouts,
    planning,
    pricing,
    quality,
    ratings,
    requests,
    runners,
    sequences,
    shifts,
)
from slicewise.plans.workload import Workload


# Clean layer
def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).lines


def parse_recipes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).recipes


def clean_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).deliveries


def repair_pickup_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return cleaning.repair_pickup_year(w.raw("runner_orders"), w.lines)


def parse_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.distance_values(Workload(spark, source_dir).raw("runner_orders"))


def parse_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.duration_values(Workload(spark, source_dir).raw("runner_orders"))


# Order metrics
def pizzas_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.pizzas_ordered(Workload(spark, source_dir).lines)


def unique_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.unique_orders(Workload(spark, source_dir).lines)


def deliveries_per_runner(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.deliveries_per_runner(Workload(spark, source_dir).outcomes)


def delivered_by_pizza(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return orders.delivered_by_pizza(w.lines, w.outcomes, w.menu)


def customer_pizza_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return orders.customer_pizza_mix(w.lines, w.menu)


def largest_delivered_order(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return orders.largest_delivered_order(w.lines, w.outcomes)


def changes_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return orders.changes_per_customer(w.lines, w.outcomes)


def delivered_with_both_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return orders.delivered_with_both_changes(w.lines, w.outcomes)


def hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.hourly_volume(Workload(spark, source_dir).lines)


def weekday_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.weekday_volume(Workload(spark, source_dir).lines)


# Runner and customer metrics
def weekly_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    return runners.weekly_signups(Workload(spark, source_dir).runners)


def avg_pickup_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return runners.avg_pickup_lag(w.order_deliveries, w.order_starts)


def prep_time_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return runners.prep_time_by_order(w.order_deliveries, w.order_starts)


def avg_distance_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return runners.avg_distance_per_customer(w.lines, w.deliveries)


def delivery_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return runners.delivery_time_range(Workload(spark, source_dir).deliveries)


def delivery_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    return runners.delivery_speed(Workload(spark, source_dir).deliveries)


def runner_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return runners.runner_success_rate(Workload(spark, source_dir).outcomes)


# Ingredients
def standard_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.standard_ingredients(w.recipes, w.toppings)


def top_extra(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.top_extra(w.lines, w.toppings)


def top_exclusion(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.top_exclusion(w.lines, w.toppings)


def order_item_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.order_item_labels(w.lines, w.menu, w.toppings)


def ingredient_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.ingredient_lists(w.lines, w.menu, w.recipes, w.toppings)


def ingredient_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.ingredient_usage(w.lines, w.outcomes, w.menu, w.recipes, w.toppings)


def ingredient_demand_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.ingredient_demand_by_day(w.lines, w.outcomes, w.menu, w.recipes, w.toppings)


def order_item_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ingredients.order_item_label_counts(w.lines, w.menu, w.toppings)


# Pricing and ratings
def revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return pricing.revenue(w.lines, w.outcomes, w.menu)


def revenue_with_extras(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return pricing.revenue_with_extras(w.lines, w.outcomes, w.menu)


def net_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return pricing.net_profit(w.lines, w.deliveries, w.menu)


def delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ratings.delivery_report(w.order_deliveries, w.order_starts, w.ratings)


def runner_rating_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.runner_rating_ranking(Workload(spark, source_dir).ratings)


def rating_distribution_by_runner(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_distribution_by_runner(Workload(spark, source_dir).ratings)


def rating_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return ratings.rating_consistency(w.ratings, w.outcomes, w.lines)


# Menu
# The item added by default: the next free menu id, with every ingredient.
DEFAULT_NEW_ITEM_NAME = "Supreme Pizza"
# The item removed by default.
DEFAULT_REMOVED_ID = 3


def next_free_menu_id(w: Workload) -> int:
    ids = w.raw("pizza_names").select("pizza_id").unionByName(w.raw("pizza_recipes").select("pizza_id"))
    top = ids.agg(F.max("pizza_id")).first()[0]
    return 1 if top is None else top + 1


def add_menu_item(spark: SparkSession, source_dir: str, pizza_id=None, pizza_name=DEFAULT_NEW_ITEM_NAME,
                  topping_ids=None) -> DataFrame:
    w = Workload(spark, source_dir)
    pid = next_free_menu_id(w) if pizza_id is None else pizza_id
    return menu.add_menu_item(w.raw("pizza_names"), w.recipes, w.raw("pizza_toppings"), pid, pizza_name, topping_ids)


def remove_menu_item(spark: SparkSession, source_dir: str, pizza_id=DEFAULT_REMOVED_ID) -> DataFrame:
    w = Workload(spark, source_dir)
    return menu.remove_menu_item(w.raw("pizza_names"), w.recipes, w.raw("pizza_toppings"), pizza_id)


def menu_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return menu.menu_versions(w.raw("pizza_names"), w.recipes, w.raw("pizza_toppings"), w.raw("menu_changes"))


# Business reports
def runner_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.runner_scorecard(w.runners, w.order_deliveries, w.order_starts, w.ratings)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.customer_profile(w.lines, w.outcomes, w.menu, w.ratings)


def daily_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.daily_operations_summary(w.lines, w.deliveries, w.order_starts, w.menu)


def pizza_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.pizza_profitability(w.lines, w.outcomes, w.menu)


def cancellation_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.cancellation_breakdown(Workload(spark, source_dir).outcomes)


def runner_weekly_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.runner_weekly_payouts(Workload(spark, source_dir).deliveries)


def payout_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.payout_corrections(w.logged_deliveries, w.deliveries)


def runner_speed_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.runner_speed_trend(Workload(spark, source_dir).deliveries)


def runner_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return shifts.runner_utilisation(w.runners, w.raw("runner_shifts"), w.deliveries)


def shift_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return shifts.shift_coverage(w.raw("runner_shifts"), w.order_starts)


def kitchen_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return shifts.kitchen_backlog(w.order_deliveries, w.order_starts)


def ingredient_cost_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return pricing.ingredient_cost_margin(w.lines, w.outcomes, w.menu, w.recipes, w.raw("ingredient_costs"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.customer_cohort_retention(Workload(spark, source_dir).lines)


def runner_cohort_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.runner_cohort_performance(w.runners, w.deliveries)


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.weekday_hour_heatmap(Workload(spark, source_dir).lines)


def prep_time_by_pizza_count(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.prep_time_by_pizza_count(w.order_deliveries, w.order_starts)


def late_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.late_pickups(w.order_deliveries, w.order_starts)


def implausible_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.implausible_deliveries(w.order_deliveries, w.order_starts)


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.revenue_by_month(w.lines, w.outcomes, w.menu)


def top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.top_customers_by_spend(w.lines, w.outcomes, w.menu)


def runner_speed_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.runner_speed_ranking(Workload(spark, source_dir).deliveries)


# Data quality
def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return quality.audit_constraints(
        w.raw("runners"), w.raw("customer_orders"), w.raw("runner_orders"), w.raw("runner_rating"),
        w.raw("pizza_names"), w.raw("pizza_toppings"),
    )


# Approximate aggregates
def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(Workload(spark, source_dir).lines)


def approx_unique_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_unique_orders(Workload(spark, source_dir).lines)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(Workload(spark, source_dir).deliveries)


def approx_top_extras(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_extras(Workload(spark, source_dir).lines)


# Basket mining
def frequent_extra_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return mining.frequent_extra_sets(Workload(spark, source_dir).lines)


def pizza_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return mining.pizza_pair_affinity(w.lines, w.menu)


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return insights.order_funnel(w.order_starts, w.outcomes, w.ratings)


def customer_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.customer_churn(Workload(spark, source_dir).lines)


def size_prep_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return runners.size_prep_correlation(prep_time_by_order(spark, source_dir))


def payout_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return payouts.payout_as_known(w.raw("runner_orders"), w.raw("delivery_fixes"), w.order_starts.select("order_id", "order_start"))


def junk_change_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return requests.junk_change_matches(w.raw("customer_orders"), w.raw("pizza_toppings"))


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return loyalty.time_to_next_order(Workload(spark, source_dir).raw("customer_orders"))


def pizza_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return loyalty.pizza_recommendations(w.raw("customer_orders"), w.menu)


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.volume_anomalies(Workload(spark, source_dir).raw("customer_orders"))


def restock_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.restock_plan(ingredient_demand_by_day(spark, source_dir))


def repeat_order_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.repeat_order_sequences(Workload(spark, source_dir).raw("customer_orders"))
