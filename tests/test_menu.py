"""Menu maintenance against a plain Python replay of the same change requests."""

import datetime as dt
import os
import tempfile

import pytest

from slicewise.plans import jobs
from slicewise.plans import queries as q
from slicewise.sources.raw import read_raw
from slicewise.sources.schemas import RAW_SCHEMAS


def parse_ids(text):
    if text is None or text.strip().lower() in ("", "null", "nan"):
        return []
    pieces = [p.strip() for p in text.split(",")]
    return [int(p) for p in pieces if p.isdigit() and p.isascii()]


def python_menu(spark, source):
    names, recipes = {}, {}
    for r in read_raw(spark, source, "pizza_names").collect():
        if r.pizza_id is not None:
            names.setdefault(r.pizza_id, set()).add(r.pizza_name)
    raw_recipes = {}
    for r in read_raw(spark, source, "pizza_recipes").collect():
        if r.pizza_id is not None:
            raw_recipes.setdefault(r.pizza_id, []).append(r.toppings)
    for pid, texts in raw_recipes.items():
        texts.sort(key=lambda t: (t is not None, t or ""))
        recipes[pid] = [i for t in texts for i in parse_ids(t)]
    state = {}
    for pid in set(names) | set(recipes):
        known = [n for n in names.get(pid, set()) if n is not None]
        state[pid] = {
            "in_names": pid in names,
            "name": min(known) if known else None,
            "in_recipes": pid in recipes,
            "toppings": recipes.get(pid),
        }
    all_ids = sorted({r.topping_id for r in read_raw(spark, source, "pizza_toppings").collect() if r.topping_id is not None})
    return state, all_ids


def replay(state, all_ids, changes):
    versions = {}
    for pid, s in state.items():
        if s["in_names"]:
            versions[pid] = [[s["name"], s["toppings"] or [], None, None]]
    for ch in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        action = ch["action"].strip().lower()
        pid = ch["pizza_id"]
        s = state.get(pid, {"in_names": False, "name": None, "in_recipes": False, "toppings": None})
        before = dict(s)
        if action == "add" and not (s["in_names"] or s["in_recipes"]):
            tops = all_ids if ch["toppings"] is None else parse_ids(ch["toppings"])
            s = {"in_names": True, "name": ch["pizza_name"], "in_recipes": True, "toppings": tops}
        elif action == "remove":
            s = {"in_names": False, "name": None, "in_recipes": False, "toppings": None}
        state[pid] = s
        changed = (before["in_names"], before["name"], before["toppings"]) != (s["in_names"], s["name"], s["toppings"])
        if changed:
            hist = versions.setdefault(pid, [])
            if hist and hist[-1][3] is None:
                hist[-1][3] = ch["changed_at"]
            if s["in_names"]:
                hist.append([s["name"], s["toppings"] or [], ch["changed_at"], None])
    menu = sorted((pid, s["name"], s["toppings"] or []) for pid, s in state.items() if s["in_names"])
    history = sorted(
        ((pid, v[0], v[1], v[2], v[3]) for pid, hist in versions.items() for v in hist),
        key=lambda r: (r[0], r[3] is not None, r[3] or dt.datetime.min),
    )
    return menu, history


def menu_rows(df):
    return sorted((r.pizza_id, r.pizza_name, list(r.toppings)) for r in df.collect())


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_menu_update_and_versions_match_a_replay(spark, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    state, all_ids = python_menu(spark, source)
    changes = [r.asDict() for r in read_raw(spark, source, "menu_changes").collect()]
    menu, history = replay(state, all_ids, changes)
    assert menu_rows(jobs.menu_update(spark, source)) == menu
    got = sorted(
        ((r.pizza_id, r.pizza_name, list(r.toppings), r.valid_from, r.valid_to) for r in q.menu_versions(spark, source).collect()),
        key=lambda r: (r[0], r[3] is not None, r[3] or dt.datetime.min),
    )
    assert got == history


def _changes_source(spark, changes):
    """Golden-sized menu with made-up change requests."""
    root = tempfile.mkdtemp(prefix="slicewise-menu-")
    tables = {
        "pizza_names": [(1, "Meat Lovers"), (2, "Vegetarian"), (2, "Vegetarian")],
        "pizza_recipes": [(1, "1, 2, 3"), (2, "4,6"), (9, "5")],
        "pizza_toppings": [(i, f"T{i}") for i in range(1, 7)] + [(None, "Nameless")],
        "menu_changes": changes,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_add_and_remove(spark):
    t = dt.datetime(2021, 1, 1)
    source = _changes_source(
        spark,
        [
            (1, t, " ADD", 3, "Supreme", None),
            (2, t, "add", 3, "Supreme again", "1"),
            (3, t + dt.timedelta(days=1), "remove", 1, None, None),
            (4, t + dt.timedelta(days=2), "add", 9, "Blocked by its recipe", "1"),
            (5, t + dt.timedelta(days=3), "rename", 2, "Veg", None),
            (6, t + dt.timedelta(days=4), "add", 1, "Meat Lovers II", "2, x, 3"),
        ],
    )
    assert menu_rows(jobs.menu_update(spark, source)) == [
        (1, "Meat Lovers II", [2, 3]),
        (2, "Vegetarian", [4, 6]),
        (3, "Supreme", [1, 2, 3, 4, 5, 6]),
    ]
    once = menu_rows(q.add_menu_item(spark, source, pizza_id=7, pizza_name="New", topping_ids=[1, 2]))
    assert (7, "New", [1, 2]) in once
    assert menu_rows(q.add_menu_item(spark, source, pizza_id=1, pizza_name="Clash", topping_ids=[1])) == menu_rows(
        q.remove_menu_item(spark, source, pizza_id=99)
    )
    assert 2 not in [r[0] for r in menu_rows(q.remove_menu_item(spark, source, pizza_id=2))]
