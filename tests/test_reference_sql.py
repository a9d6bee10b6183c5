"""Each query against its independent DuckDB reference query, on two datasets.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.001`` is a regular
sample.
"""

import pytest

from slicewise.operators import cleaning, ingredients, insights, mining, orders, pricing, quality, ratings, runners
from slicewise.operators import loyalty, requests, shifts
from slicewise.plans import queries as q
from tests.oracle import assert_matches

CASES = {
    "clean_order_lines": (q.clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL),
    "parse_recipes": (q.parse_recipes, cleaning.PARSE_RECIPES_SQL),
    "clean_deliveries": (q.clean_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    "repair_pickup_year": (q.repair_pickup_year, cleaning.REPAIR_PICKUP_YEAR_SQL),
    "parse_distance": (q.parse_distance, cleaning.PARSE_DISTANCE_SQL),
    "parse_duration": (q.parse_duration, cleaning.PARSE_DURATION_SQL),
    "pizzas_ordered": (q.pizzas_ordered, orders.PIZZAS_ORDERED_SQL),
    "unique_orders": (q.unique_orders, orders.UNIQUE_ORDERS_SQL),
    "deliveries_per_runner": (q.deliveries_per_runner, orders.DELIVERIES_PER_RUNNER_SQL),
    "delivered_by_pizza": (q.delivered_by_pizza, orders.DELIVERED_BY_PIZZA_SQL),
    "customer_pizza_mix": (q.customer_pizza_mix, orders.CUSTOMER_PIZZA_MIX_SQL),
    "largest_delivered_order": (q.largest_delivered_order, orders.LARGEST_DELIVERED_ORDER_SQL),
    "changes_per_customer": (q.changes_per_customer, orders.CHANGES_PER_CUSTOMER_SQL),
    "delivered_with_both_changes": (q.delivered_with_both_changes, orders.DELIVERED_WITH_BOTH_CHANGES_SQL),
    "hourly_volume": (q.hourly_volume, orders.HOURLY_VOLUME_SQL),
    "weekday_volume": (q.weekday_volume, orders.WEEKDAY_VOLUME_SQL),
    "weekly_signups": (q.weekly_signups, runners.WEEKLY_SIGNUPS_SQL),
    "avg_pickup_lag": (q.avg_pickup_lag, runners.AVG_PICKUP_LAG_SQL),
    "prep_time_by_order": (q.prep_time_by_order, runners.PREP_TIME_BY_ORDER_SQL),
    "avg_distance_per_customer": (q.avg_distance_per_customer, runners.AVG_DISTANCE_PER_CUSTOMER_SQL),
    "delivery_time_range": (q.delivery_time_range, runners.DELIVERY_TIME_RANGE_SQL),
    "delivery_speed": (q.delivery_speed, runners.DELIVERY_SPEED_SQL),
    "runner_success_rate": (q.runner_success_rate, runners.RUNNER_SUCCESS_RATE_SQL),
    "standard_ingredients": (q.standard_ingredients, ingredients.STANDARD_INGREDIENTS_SQL),
    "top_extra": (q.top_extra, ingredients.TOP_EXTRA_SQL),
    "top_exclusion": (q.top_exclusion, ingredients.TOP_EXCLUSION_SQL),
    "order_item_labels": (q.order_item_labels, ingredients.ORDER_ITEM_LABELS_SQL),
    "order_item_label_counts": (q.order_item_label_counts, ingredients.ORDER_ITEM_LABEL_COUNTS_SQL),
    "ingredient_lists": (q.ingredient_lists, ingredients.INGREDIENT_LISTS_SQL),
    "ingredient_usage": (q.ingredient_usage, ingredients.INGREDIENT_USAGE_SQL),
    "ingredient_demand_by_day": (q.ingredient_demand_by_day, ingredients.INGREDIENT_DEMAND_BY_DAY_SQL),
    "revenue": (q.revenue, pricing.REVENUE_SQL),
    "revenue_with_extras": (q.revenue_with_extras, pricing.REVENUE_WITH_EXTRAS_SQL),
    "net_profit": (q.net_profit, pricing.NET_PROFIT_SQL),
    "delivery_report": (q.delivery_report, ratings.DELIVERY_REPORT_SQL),
    "runner_rating_ranking": (q.runner_rating_ranking, ratings.RUNNER_RATING_RANKING_SQL),
    "rating_distribution_by_runner": (q.rating_distribution_by_runner, ratings.RATING_DISTRIBUTION_BY_RUNNER_SQL),
    "rating_consistency": (q.rating_consistency, ratings.RATING_CONSISTENCY_SQL),
    "runner_scorecard": (q.runner_scorecard, insights.RUNNER_SCORECARD_SQL),
    "customer_profile": (q.customer_profile, insights.CUSTOMER_PROFILE_SQL),
    "daily_operations_summary": (q.daily_operations_summary, insights.DAILY_OPERATIONS_SUMMARY_SQL),
    "pizza_profitability": (q.pizza_profitability, insights.PIZZA_PROFITABILITY_SQL),
    "cancellation_breakdown": (q.cancellation_breakdown, insights.CANCELLATION_BREAKDOWN_SQL),
    "runner_weekly_payouts": (q.runner_weekly_payouts, insights.RUNNER_WEEKLY_PAYOUTS_SQL),
    "customer_cohort_retention": (q.customer_cohort_retention, insights.CUSTOMER_COHORT_RETENTION_SQL),
    "runner_cohort_performance": (q.runner_cohort_performance, insights.RUNNER_COHORT_PERFORMANCE_SQL),
    "weekday_hour_heatmap": (q.weekday_hour_heatmap, insights.WEEKDAY_HOUR_HEATMAP_SQL),
    "prep_time_by_pizza_count": (q.prep_time_by_pizza_count, insights.PREP_TIME_BY_PIZZA_COUNT_SQL),
    "late_pickups": (q.late_pickups, insights.LATE_PICKUPS_SQL),
    "implausible_deliveries": (q.implausible_deliveries, insights.IMPLAUSIBLE_DELIVERIES_SQL),
    "revenue_by_month": (q.revenue_by_month, insights.REVENUE_BY_MONTH_SQL),
    "top_customers_by_spend": (q.top_customers_by_spend, insights.TOP_CUSTOMERS_BY_SPEND_SQL),
    "runner_speed_ranking": (q.runner_speed_ranking, insights.RUNNER_SPEED_RANKING_SQL),
    "audit_constraints": (q.audit_constraints, quality.AUDIT_CONSTRAINTS_SQL),
    "order_funnel": (q.order_funnel, insights.ORDER_FUNNEL_SQL),
    "customer_churn": (q.customer_churn, insights.CUSTOMER_CHURN_SQL),
    "payout_corrections": (q.payout_corrections, insights.PAYOUT_CORRECTIONS_SQL),
    "runner_speed_trend": (q.runner_speed_trend, insights.RUNNER_SPEED_TREND_SQL),
    "runner_utilisation": (q.runner_utilisation, shifts.RUNNER_UTILISATION_SQL),
    "shift_coverage": (q.shift_coverage, shifts.SHIFT_COVERAGE_SQL),
    "kitchen_backlog": (q.kitchen_backlog, shifts.KITCHEN_BACKLOG_SQL),
    "ingredient_cost_margin": (q.ingredient_cost_margin, pricing.INGREDIENT_COST_MARGIN_SQL),
    "size_prep_correlation": (q.size_prep_correlation, runners.SIZE_PREP_CORRELATION_SQL),
    "time_to_next_order": (q.time_to_next_order, loyalty.TIME_TO_NEXT_ORDER_SQL),
    "junk_change_matches": (q.junk_change_matches, requests.JUNK_CHANGE_MATCHES_SQL),
    "pizza_pair_affinity": (q.pizza_pair_affinity, mining.PIZZA_PAIR_AFFINITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_sample(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, small_dir), sql, small_dir)
