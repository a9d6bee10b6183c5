"""Recommendations against overall popularity, on held-out orders and on made-up tastes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slicewise.operators import loyalty
from slicewise.operators.orders import customer_pizza_mix
from slicewise.plans.workload import Workload


def hit_share(recommended: dict, later: dict) -> float:
    rows = [name in later[c] for c, names in recommended.items() if c in later for name in names]
    return sum(rows) / max(1, len(rows))


def by_customer(rows) -> dict:
    found = {}
    for customer, name in rows:
        found.setdefault(customer, []).append(name)
    return found


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_recommendations_hold_up_against_popularity(spark, request, data):
    w = Workload(spark, request.getfixturevalue(data))
    lines, split = w.raw("customer_orders"), loyalty.TRAINED_BEFORE
    found = loyalty.pizza_recommendations(lines, w.menu).orderBy("customer_id", "rank").collect()
    earlier = customer_pizza_mix(lines.where(F.col("order_time") < F.lit(split)), w.menu).toDF("customer_id", "pizza_name", "n").collect()
    later = customer_pizza_mix(lines.where(F.col("order_time") >= F.lit(split)), w.menu).toDF("customer_id", "pizza_name", "n").collect()
    tried, later = (by_customer((r.customer_id, r.pizza_name) for r in rows) for rows in (earlier, later))
    sold = {}
    for r in earlier:
        sold[r.pizza_name] = sold.get(r.pizza_name, 0) + r.n
    names = {r.pizza_name for r in w.menu.collect() if r.pizza_name is not None}
    popular = sorted(names, key=lambda n: -sold.get(n, 0))
    recommended = by_customer((r.customer_id, r.pizza_name) for r in found)
    for customer, own in tried.items():
        given = recommended.get(customer, [])
        assert len(given) == len(set(given) - set(own)) == min(3, len(names - set(own)))
    assert [r.rank for r in found] == [k for names in recommended.values() for k in range(1, len(names) + 1)]
    most_sold = {c: [n for n in popular if n not in own][:3] for c, own in tried.items()}
    assert hit_share(recommended, later) >= 0.9 * hit_share(most_sold, later)


def test_tastes_are_told_apart(spark):
    """Two made-up groups of customers, one larger, that order from menus of their own."""
    menu = spark.createDataFrame([(k, f"{side}{k}") for k, side in enumerate("aaaaaabbbbbb")], "pizza_id int, pizza_name string")
    rows = [(c, c, (c // 3 + k * k) % 6 + 6 * (c % 3 == 0), dt.datetime(2022, 1, 1)) for c in range(300) for k in range(3)]
    lines = spark.createDataFrame(rows, "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz")
    found = loyalty.pizza_recommendations(lines, menu).collect()
    assert len(found) == 900
    assert sum(r.pizza_name[0] == "ab"[r.customer_id % 3 == 0] for r in found) >= 870
    assert loyalty.pizza_recommendations(lines.limit(0), menu).count() == 0
