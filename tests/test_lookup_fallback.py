"""Beyond the size bound, dimension lookups fall back to joins with the same results."""

from slicewise.functions import lookup
from slicewise.plans import queries as q


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_join_path_matches_inline_path(spark, odd_dir, monkeypatch):
    names = ["standard_ingredients", "order_item_labels", "ingredient_lists", "ingredient_usage", "delivered_by_pizza"]
    inline = {n: rows(getattr(q, n)(spark, odd_dir)) for n in names}
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 3)
    for n in names:
        df = getattr(q, n)(spark, odd_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert rows(df) == inline[n], n
        if n == "ingredient_lists":
            assert "posexplode" in plan.lower() or "generate" in plan.lower()


def test_audit_beyond_the_inline_bound(spark, odd_dir, monkeypatch):
    inline = rows(q.audit_constraints(spark, odd_dir))
    monkeypatch.setattr(lookup, "MAX_INLINE_ROWS", 3)
    assert rows(q.audit_constraints(spark, odd_dir)) == inline
