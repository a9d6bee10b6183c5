"""Order sequences and column dependencies against plain searches."""

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from slicewise.operators import sequences
from slicewise.plans import queries
from slicewise.plans.workload import Workload


def occurs(sequence, orders) -> bool:
    at = 0
    for _, items in orders:
        at += at < len(sequence) and sequence[at] in items
    return at == len(sequence)


def searched(lines, min_support):
    placed = defaultdict(list)
    for order, customer, pizza, time in lines:
        if order is not None:
            placed[customer, order].append((time, pizza))
    history = defaultdict(lambda: defaultdict(set))
    for (customer, _), own in placed.items():
        history[customer][min(own)[0]] |= {pizza for _, pizza in own}
    history = [sorted(orders.items()) for orders in history.values()]
    ids = sorted({pizza for _, _, pizza, _ in lines})
    found, level = {}, [()]
    while level:
        counts = {(*s, k): sum(occurs((*s, k), orders) for orders in history) for s in level for k in ids}
        level = [s for s, n in counts.items() if n >= min_support * len(history)]
        found |= {s: counts[s] for s in level if len(s) > 1}
    return found


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_sequences_equal_a_level_wise_search(spark, request, data):
    lines = Workload(spark, request.getfixturevalue(data)).raw("customer_orders")
    rows = [tuple(r) for r in lines.select("order_id", "customer_id", "pizza_id", "order_time").collect()]
    found = sequences.repeat_order_sequences(lines, 0.1).collect()
    want = searched(rows, 0.1)
    assert want and {tuple(r.sequence): r.support_count for r in found} == want
    assert len(found) == len(want)


def test_orders_of_one_time_do_not_follow_each_other(spark):
    at = [dt.datetime(2022, 1, 1, 12), dt.datetime(2022, 1, 1, 13), dt.datetime(2022, 1, 3)]
    rows = [(1, 1, 5, at[0]), (2, 1, 6, at[0]), (3, 1, 7, at[1]), (4, 1, 5, at[2]), (None, 1, 9, at[2])]
    lines = spark.createDataFrame(rows, "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz")
    found = {tuple(r.sequence) for r in sequences.repeat_order_sequences(lines).collect()}
    assert found == {(5, 7), (6, 7), (7, 5), (5, 5), (6, 5), (5, 7, 5), (6, 7, 5)}
    assert sequences.repeat_order_sequences(lines.limit(0)).count() == 0


def test_longer_sequences_do_not_move_all_orders_again(spark, monkeypatch):
    at = [dt.datetime(2022, 1, day) for day in (1, 2, 3)]
    lines = spark.createDataFrame(
        [(k, 1, k, t) for k, t in enumerate(at)], "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz"
    )
    keep, plans = sequences.checkpointed, []

    def checkpointed(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(sequences, "checkpointed", checkpointed)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        found = {tuple(r.sequence) for r in sequences.repeat_order_sequences(lines).collect()}
    finally:
        spark.conf.set(threshold, before)
    assert found == {(0, 1), (0, 2), (1, 2), (0, 1, 2)}
    moved = [len(re.findall(r"Exchange hashpartitioning\(customer_id#\w+, time#\w+, \d+\), ENSURE_REQ", p)) for p in plans if "posexplode" in p]
    assert moved and set(moved) == {1}


def test_each_length_is_searched_once(spark, monkeypatch):
    lines = spark.createDataFrame(
        [(k, 1, k, dt.datetime(2022, 1, k + 1)) for k in range(3)], "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz"
    )
    keep, plans = sequences.checkpointed, []

    def checkpointed(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(sequences, "checkpointed", checkpointed)
    found = {tuple(r.sequence) for r in sequences.repeat_order_sequences(lines).collect()}
    assert found == {(0, 1), (0, 2), (1, 2), (0, 1, 2)}
    # Two, three and four ids: the last search finds nothing.
    assert sum("posexplode" in p for p in plans) == 3


def all_pairs(columns, rows, max_share):
    """Every dependency, from the rows that agree in each set of one or two columns."""
    found = {}
    for size in (1, 2):
        for by in combinations(range(len(columns)), size):
            for c in set(range(len(columns))) - set(by):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[k] for k in by)][row[c]] += 1
                broken = len(rows) - sum(max(g.values()) for g in groups.values())
                if broken <= max_share * len(rows) and not any(((k,), c) in found for k in by if size == 2):
                    found[by, c] = broken
    return {(tuple(columns[k] for k in by), columns[c]): n for (by, c), n in found.items()}
