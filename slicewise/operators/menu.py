"""Menu maintenance: add and remove items, replay change requests, keep history.

The menu is one row per menu id with its name and recipe.  Change requests for
different ids never interact (an add checks only its own id), so a replay is a
``groupBy(pizza_id)`` whose per-id fold runs as Spark's ``aggregate`` over the
id's changes sorted by time: distributed by id, with no driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.text import id_list
from slicewise.operators.cleaning import with_clean_tables

EMPTY_IDS = "array<int>"


def all_topping_ids(toppings_raw: DataFrame) -> Column:
    """Every topping id of the ingredient table, ascending, once each, as a scalar subquery."""
    return toppings_raw.agg(F.array_sort(F.collect_set("topping_id")).cast(EMPTY_IDS)).scalar()


def initial_state(names_raw: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per known id: whether it has a name row and a recipe row, its name and recipe."""
    names = (
        names_raw.where(F.col("pizza_id").isNotNull())
        .groupBy("pizza_id")
        .agg(F.min("pizza_name").alias("pizza_name"))
        .withColumn("in_names", F.lit(True))
    )
    recs = recipes.withColumn("in_recipes", F.lit(True))
    joined = names.join(recs, "pizza_id", "full")
    return joined.select(
        "pizza_id",
        F.struct(
            F.coalesce("in_names", F.lit(False)).alias("in_names"),
            F.col("pizza_name").alias("pizza_name"),
            F.coalesce("in_recipes", F.lit(False)).alias("in_recipes"),
            F.col("toppings").cast(EMPTY_IDS).alias("toppings"),
        ).alias("state"),
    )


def menu_of(state: DataFrame) -> DataFrame:
    """Menu rows (ids with a name row) from a state table."""
    return state.where(F.col("state.in_names")).select(
        "pizza_id",
        F.col("state.pizza_name").alias("pizza_name"),
        F.coalesce(F.col("state.toppings"), F.array().cast(EMPTY_IDS)).alias("toppings"),
    )


def current_menu(names_raw: DataFrame, recipes: DataFrame) -> DataFrame:
    return menu_of(initial_state(names_raw, recipes))


def _apply(state: Column, change: Column, all_ids: Column) -> Column:
    """State after one change: an add applies only to an unknown id; a remove drops both rows."""
    known = state["in_names"] | state["in_recipes"]
    added = F.struct(
        F.lit(True).alias("in_names"),
        change["pizza_name"].alias("pizza_name"),
        F.lit(True).alias("in_recipes"),
        F.when(change["toppings"].isNull(), all_ids).otherwise(id_list(change["toppings"])).alias("toppings"),
    )
    removed = F.struct(
        F.lit(False).alias("in_names"),
        F.lit(None).cast("string").alias("pizza_name"),
        F.lit(False).alias("in_recipes"),
        F.lit(None).cast(EMPTY_IDS).alias("toppings"),
    )
    return (
        F.when((change["action"] == "add") & ~known, added)
        .when(change["action"] == "remove", removed)
        .otherwise(state)
    )


def _changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("action", F.lower(F.trim("action")))


def _empty_state() -> Column:
    return F.struct(
        F.lit(False).alias("in_names"),
        F.lit(None).cast("string").alias("pizza_name"),
        F.lit(False).alias("in_recipes"),
        F.lit(None).cast(EMPTY_IDS).alias("toppings"),
    )


def _replay_input(names_raw, recipes, changes):
    start = initial_state(names_raw, recipes)
    per_id = (
        _changes(changes)
        .groupBy("pizza_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("changed_at", "change_id", "action", "pizza_name", "toppings"))
            ).alias("changes")
        )
    )
    joined = start.join(per_id, "pizza_id", "full")
    return joined.select(
        "pizza_id",
        F.coalesce("state", _empty_state()).alias("state"),
        F.coalesce("changes", F.array().cast(per_id.schema["changes"].dataType)).alias("changes"),
    )


def replay_changes(names_raw, recipes, toppings_raw, changes) -> DataFrame:
    """State per id after applying every change in order of ``changed_at``, ``change_id``."""
    src = _replay_input(names_raw, recipes, changes).withColumn("all_ids", all_topping_ids(toppings_raw))
    all_ids = F.col("all_ids")
    final = F.aggregate("changes", F.col("state"), lambda st, ch: _apply(st, ch, all_ids))
    return src.select("pizza_id", final.alias("state"))


def menu_update(names_raw, recipes, toppings_raw, changes) -> DataFrame:
    return menu_of(replay_changes(names_raw, recipes, toppings_raw, changes))


def ignored_changes(names_raw, recipes, changes) -> DataFrame:
    """Changes with an unsupported action."""
    return _changes(changes).where(~F.col("action").isin("add", "remove"))


def add_menu_item(names_raw, recipes, toppings_raw, pizza_id, pizza_name, topping_ids=None) -> DataFrame:
    """Menu after adding one item; an id already on the menu or with a recipe changes nothing."""
    request = names_raw.sparkSession.createDataFrame(
        [(0, pizza_id, pizza_name, None if topping_ids is None else ",".join(str(i) for i in topping_ids))],
        "change_id long, pizza_id int, pizza_name string, toppings string",
    ).select(
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        "change_id",
        F.lit("add").alias("action"),
        "pizza_id",
        "pizza_name",
        "toppings",
    )
    return menu_update(names_raw, recipes, toppings_raw, request)


def remove_menu_item(names_raw, recipes, toppings_raw, pizza_id) -> DataFrame:
    """Menu after removing one item, name and recipe; an unknown id changes nothing."""
    request = names_raw.sparkSession.createDataFrame(
        [(0, pizza_id)], "change_id long, pizza_id int"
    ).select(
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        "change_id",
        F.lit("remove").alias("action"),
        "pizza_id",
        F.lit(None).cast("string").alias("pizza_name"),
        F.lit(None).cast("string").alias("toppings"),
    )
    return menu_update(names_raw, recipes, toppings_raw, request)


def menu_versions(names_raw, recipes, toppings_raw, changes) -> DataFrame:
    """Every version of every menu item with its validity interval."""
    src = _replay_input(names_raw, recipes, changes).withColumn("all_ids", all_topping_ids(toppings_raw))
    all_ids = F.col("all_ids")
    version_type = "array<struct<pizza_name:string,toppings:array<int>,valid_from:timestamp_ntz,valid_to:timestamp_ntz>>"
    first = F.when(
        F.col("state.in_names"),
        F.array(
            F.struct(
                F.col("state.pizza_name").alias("pizza_name"),
                F.coalesce(F.col("state.toppings"), F.array().cast(EMPTY_IDS)).alias("toppings"),
                F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            )
        ),
    ).otherwise(F.array()).cast(version_type)
    acc0 = F.struct(F.col("state").alias("state"), first.alias("versions"))

    def step(acc, ch):
        before = acc["state"]
        after = _apply(before, ch, all_ids)
        at = ch["changed_at"]
        versions = acc["versions"]
        n = F.size(versions)
        closed = F.transform(
            versions,
            lambda v, i: F.when((i == n - 1) & v["valid_to"].isNull(), v.withField("valid_to", at)).otherwise(v),
        )
        opened = F.concat(
            closed,
            F.array(
                F.struct(
                    after["pizza_name"].alias("pizza_name"),
                    F.coalesce(after["toppings"], F.array().cast(EMPTY_IDS)).alias("toppings"),
                    at.alias("valid_from"),
                    F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                )
            ),
        )
        name_changed = ~before["in_names"].eqNullSafe(after["in_names"]) | ~before["pizza_name"].eqNullSafe(
            after["pizza_name"]
        ) | ~before["toppings"].eqNullSafe(after["toppings"])
        new_versions = (
            F.when(name_changed & after["in_names"], opened)
            .when(name_changed & ~after["in_names"], closed)
            .otherwise(versions)
        )
        return F.struct(after.alias("state"), new_versions.alias("versions"))

    folded = src.select("pizza_id", F.aggregate("changes", acc0, step).alias("acc"))
    return folded.select("pizza_id", F.inline("acc.versions"))


MENU_SQL = with_clean_tables(
    """
SELECT n.pizza_id, n.pizza_name, coalesce(r.toppings, []::INTEGER[]) AS toppings
FROM (SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names
      WHERE pizza_id IS NOT NULL GROUP BY pizza_id) n
LEFT JOIN recipes r ON n.pizza_id = r.pizza_id
"""
)
