"""Approximate aggregates within their error bounds; basket mining against brute force."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from slicewise.plans import queries as q
from slicewise.plans.workload import Workload


@pytest.fixture(scope="module", params=["odd", "sample"])
def source(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_distinct_customers_per_day_within_five_percent(spark, source):
    lines = Workload(spark, source).lines
    exact = dict(
        lines.groupBy(F.to_date("order_time")).agg(F.count_distinct("customer_id")).collect()
    )
    approx = dict((r[0], r[1]) for r in q.approx_distinct_customers_daily(spark, source).collect())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_unique_orders_within_two_percent(spark, source):
    exact = q.unique_orders(spark, source).first()[0]
    approx = q.approx_unique_orders(spark, source).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_duration_quantiles_are_ranked_values(spark, source):
    deliveries = Workload(spark, source).deliveries
    durations = {}
    for r in deliveries.where("duration != 0 and runner_id is not null").collect():
        durations.setdefault(r.runner_id, []).append(r.duration)
    for r in q.approx_duration_quantiles(spark, source).collect():
        values = durations[r.runner_id]
        n = len(values)
        assert r.timed_deliveries == n
        assert r.p50 <= r.p90 <= r.p99
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= qq * n + 0.01 * n + 1
            assert sum(x <= v for x in values) >= qq * n - 0.01 * n - 1


def test_heavy_hitters(spark, source):
    lines = Workload(spark, source).lines
    counts = dict(lines.select(F.explode("extras")).groupBy("col").count().collect())
    total = sum(counts.values())
    got = dict((r[0], r[1]) for r in q.approx_top_extras(spark, source).collect())
    for add_on, c in counts.items():
        if c >= 0.011 * total:
            assert add_on in got
        if c < 0.009 * total:
            assert add_on not in got
    for add_on, est in got.items():
        assert abs(est - counts[add_on]) <= 0.001 * total


def apriori(baskets, min_count):
    """Plain level-wise search of all itemsets contained in at least ``min_count`` baskets."""
    result = {}
    level = {frozenset([i]) for b in baskets for i in b}
    size = 1
    while level:
        counted = {s: sum(1 for b in baskets if s <= b) for s in level}
        frequent = {s: c for s, c in counted.items() if c >= min_count}
        result.update(frequent)
        size += 1
        items = sorted({i for s in frequent for i in s})
        level = {
            frozenset(c)
            for s in frequent
            for i in items
            if i not in s
            for c in [s | {i}]
            if len(c) == size and all(frozenset(x) in frequent for x in combinations(c, size - 1))
        }
    return result


def test_frequent_extra_sets_match_apriori(spark, odd_dir):
    lines = Workload(spark, odd_dir).lines
    baskets = [frozenset(r.extras) for r in lines.where(F.size("extras") > 0).select("extras").collect()]
    min_support = 0.005
    n = len(baskets)
    import math

    expected = apriori(baskets, math.ceil(min_support * n - 1e-9))
    got = {frozenset(r.itemset): r.support_count for r in q.frequent_extra_sets(spark, odd_dir).collect()}
    assert got == expected
    for r in q.frequent_extra_sets(spark, odd_dir).collect():
        assert r.size == len(r.itemset) and r.itemset == sorted(r.itemset)
        assert r.support == pytest.approx(r.support_count / n)
