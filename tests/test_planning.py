"""Unusual hours and purchase plans against plain computations."""

import datetime as dt
import itertools
import math
import random

import pytest

from slicewise.operators import planning
from slicewise.plans import queries as q
from tests.oracle import run_sql


def unusual_hours(source_dir):
    _, rows = run_sql("SELECT date_trunc('hour', min(order_time)) FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id", source_dir)
    counts = {}
    for (hour,) in rows:
        counts[hour] = counts.get(hour, 0) + 1
    first, last = min(counts), max(counts)
    hours = [first + dt.timedelta(hours=k) for k in range(int((last - first).total_seconds() // 3600) + 1)]
    slots = {}
    for hour in hours:
        slots.setdefault((hour.weekday(), hour.hour), []).append(counts.get(hour, 0))
    found = {}
    for hour in hours:
        n, own = counts.get(hour, 0), slots[hour.weekday(), hour.hour]
        mean = sum(own) / len(own)
        chance = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0) for k in range(n + 200)]
        if sum(chance[n:]) < 0.001:
            found[hour] = (n, pytest.approx(mean), "high")
        elif sum(chance[: n + 1]) < 0.001:
            found[hour] = (n, pytest.approx(mean), "low")
    return found


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_unusual_hours_match_sums_of_probabilities(spark, request, data):
    source_dir = request.getfixturevalue(data)
    found = {r.hour_start: tuple(r)[1:] for r in q.volume_anomalies(spark, source_dir).collect()}
    assert found == unusual_hours(source_dir)


def test_tails_of_large_counts(spark):
    rows = [(k, float(m)) for m in (0.3, 5, 40, 900, 20000) for k in {0, 1, int(m * 0.9), int(m + 3 * m**0.5), int(m * 1.1) + 1}]
    df = spark.createDataFrame(rows, "k long, mean double").where("k != mean")
    for r in df.withColumn("tail", planning.poisson_tail(df["k"], df["mean"])).collect():
        side = range(r.k, r.k + 4000) if r.k > r.mean else range(max(0, r.k - 4000), r.k + 1)
        want = math.fsum(math.exp(i * math.log(r.mean) - r.mean - math.lgamma(i + 1)) for i in side)
        assert r.tail == pytest.approx(want, rel=1e-6, abs=1e-300)


def test_plans_are_the_cheapest_of_all(spark):
    draw, start, cost = random.Random(2), dt.date(2021, 12, 28), 12
    demand = {f"i{k}": {draw.randrange(12): draw.randrange(1, 6) for _ in range(8)} for k in range(25)}
    rows = [(name, start + dt.timedelta(d), n) for name, days in demand.items() for d, n in days.items()]
    df = spark.createDataFrame(rows, "topping_name string, order_date date, quantity long")
    found = {}
    for r in planning.restock_plan(df, cost).collect():
        found.setdefault(r.topping_name, {})[(r.purchase_date - start).days] = r.portions
    for name, days in demand.items():
        plans = []
        for n in range(1, len(days) + 1):
            for bought in itertools.combinations(sorted(days), n):
                if bought[0] == min(days):
                    source = {d: max(b for b in bought if b <= d) for d in days}
                    total = cost * n + sum(q * (d - source[d]) for d, q in days.items())
                    plans.append((total, [-b for b in reversed(bought)], {b: sum(q for d, q in days.items() if source[d] == b) for b in bought}))
        assert found[name] == min(plans, key=lambda p: p[:2])[2]


def test_purchases_add_up_to_what_is_used(spark, odd_dir):
    used = {r.topping_name: r[1] for r in q.ingredient_usage(spark, odd_dir).collect() if r[1]}
    bought = {r[0]: r[1] for r in q.restock_plan(spark, odd_dir).groupBy("topping_name").agg({"portions": "sum"}).collect()}
    assert bought == used
