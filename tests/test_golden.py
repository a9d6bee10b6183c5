"""Hand-computed answers on the small golden dataset."""

import pytest

from slicewise.plans import jobs
from slicewise.plans import queries as q
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_counts(spark, golden):
    assert rows(q.pizzas_ordered(spark, golden)) == [(13,)]
    assert rows(q.unique_orders(spark, golden)) == [(10,)]
    assert rows(q.deliveries_per_runner(spark, golden)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(q.delivered_by_pizza(spark, golden)) == [("Meat Lovers", 8), ("Vegetarian", 3)]


def test_ties_are_kept_in_largest_order(spark, golden):
    assert rows(q.largest_delivered_order(spark, golden)) == [(2, 2, 1), (4, 2, 1), (10, 2, 1)]


def test_changes(spark, golden):
    assert rows(q.changes_per_customer(spark, golden)) == [
        (101, 3, 0), (102, 1, 1), (103, 0, 2), (104, 1, 2), (105, 0, 1)
    ]
    assert rows(q.delivered_with_both_changes(spark, golden)) == [(102, 8), (104, 5), (104, 10)]


def test_weekday_volume(spark, golden):
    assert rows(q.weekday_volume(spark, golden)) == [("Friday", 6), ("Monday", 4), ("Saturday", 2), ("Sunday", 1)]


def test_year_repair_and_pickup_lag(spark, golden):
    assert rows(q.avg_pickup_lag(spark, golden)) == [(1, 825.0), (2, 1300.0), (3, 720.0)]
    repaired = {r.order_id for r in q.repair_pickup_year(spark, golden).collect()}
    assert repaired == {7, 8, 10}


def test_success_rate_reports_zero(spark, golden):
    assert rows(q.runner_success_rate(spark, golden)) == [(1, 100.0), (2, 100.0), (3, 50.0), (4, 0.0)]


def test_distance_per_customer_counts_each_order_once(spark, golden):
    got = dict(rows(q.avg_distance_per_customer(spark, golden)))
    assert got == pytest.approx({101: 20.0, 102: 18.4, 103: 18.0, 104: 9.0, 105: 25.0})


def test_ingredients(spark, golden):
    std = dict(rows(q.standard_ingredients(spark, golden)))
    assert std[1] == "Bacon,Basil,Beef,Cheese,Garlic,Mushroom,Ham,Salami"
    assert std[2] == "Cheese,Mushroom,Olives,Peppers,Spinach,Blue Cheese"
    assert rows(q.top_extra(spark, golden)) == [(1, "Bacon", 4, 1)]
    assert rows(q.top_exclusion(spark, golden)) == [(4, "Cheese", 4, 1)]
    labels = {r.order_item for r in q.order_item_labels(spark, golden).collect()}
    assert "Vegetarian-Exclude Cheese,Mushroom" in labels
    assert "Meat Lovers-Exclude Basil,Mushroom-Extra Bacon,Salami" in labels
    lists = {r.order_id: r.ingredients for r in q.ingredient_lists(spark, golden).collect()}
    assert lists[5] == "Meat Lovers : 2xBacon,Basil,Beef,Cheese,Garlic,Ham,Mushroom,Salami"
    assert lists[7] == "Vegetarian : Bacon,Blue Cheese,2xCheese,Mushroom,Olives,Peppers,Spinach"
    assert lists[8] == "Meat Lovers : Bacon,Basil,Beef,Garlic,Ham,Mushroom,Salami"
    usage = dict(rows(q.ingredient_usage(spark, golden)))
    assert usage == {
        "Bacon": 11, "Cheese": 9, "Mushroom": 9, "Salami": 9, "Beef": 8, "Garlic": 8, "Ham": 8,
        "Basil": 7, "Blue Cheese": 3, "Olives": 3, "Peppers": 3, "Spinach": 3,
    }


def test_money(spark, golden):
    assert rows(q.revenue(spark, golden)) == [(126.0,)]
    assert rows(q.revenue_with_extras(spark, golden)) == [(132.0,)]
    (total, pay, balance), = rows(q.net_profit(spark, golden))
    assert (total, pay, balance) == pytest.approx((126.0, 41.34, 84.66))


def test_delivery_report(spark, golden):
    report = q.delivery_report(spark, golden).collect()
    assert len(report) == 8
    assert {r.order_id for r in report if r.rating is None} == {5, 10}


def test_every_line_gets_one_label_and_one_list(spark, golden):
    assert q.order_item_labels(spark, golden).count() == 13
    assert q.ingredient_lists(spark, golden).count() == 13


def test_rerun_of_clean_job_on_golden(spark, golden):
    assert rows(jobs.load_and_clean(spark, golden)) == [("deliveries", 10), ("lines", 13), ("recipes", 2)]
