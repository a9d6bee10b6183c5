"""Pay as known on each payday, against the weekly payouts of that day's fixes."""

import datetime as dt

import duckdb
import pytest

from slicewise.operators.insights import RUNNER_WEEKLY_PAYOUTS_SQL
from slicewise.plans import queries as q
from tests.oracle import RAW_TABLES


def known_history(source_dir):
    """For each payday the report that its fixes alone would give."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    con.execute("ALTER TABLE delivery_fixes RENAME TO all_fixes")
    first, last = con.execute("SELECT min(order_time), max(order_time) FROM customer_orders").fetchone()
    last = max(last, con.execute("SELECT coalesce(max(fixed_at), min(fixed_at), TIMESTAMP '2000-01-01') FROM all_fixes").fetchone()[0])
    # Some pickups are recorded a year early.
    payday = first.date() - dt.timedelta(days=first.weekday() + 7 * 60)
    known, rows = {}, {}
    while payday <= last.date() + dt.timedelta(days=40):
        con.execute(f"CREATE OR REPLACE VIEW delivery_fixes AS SELECT * FROM all_fixes WHERE fixed_at < TIMESTAMP '{payday}'")
        found = {(r, w): p for r, w, _, _, p in con.execute(RUNNER_WEEKLY_PAYOUTS_SQL).fetchall() if payday >= w + dt.timedelta(days=7)}
        for key in known.keys() | found.keys():
            change = found.get(key, 0) - known.get(key, 0)
            if abs(change) >= 0.005:
                rows[(*key, payday)] = (found.get(key, 0), change)
        known = found
        payday += dt.timedelta(days=7)
    return rows


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_history_matches_a_report_for_each_payday(spark, request, data):
    source_dir = request.getfixturevalue(data)
    want = known_history(source_dir)
    found = {tuple(r[:3]): tuple(r[3:]) for r in q.payout_as_known(spark, source_dir).collect()}
    assert found.keys() == want.keys()
    assert all(v == pytest.approx(want[k], abs=1e-6) for k, v in found.items())
    assert len(want) > len({k[:2] for k in want})
