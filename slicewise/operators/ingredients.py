"""Ingredient analytics: recipes by name, popular changes, labels and usage.

A line's *effective ingredients* are its recipe followed by its extras, with
every copy of each excluded id removed (so an exclusion beats an extra of the
same id); repeats otherwise stay.  Ids are turned into names through the
ingredient table: when it is small enough it is inlined as a literal map and
the whole computation is one projection per line, with no shuffle; otherwise
the distinct id lists are named by a join and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.lookup import bounded_broadcast, literal_map
from slicewise.operators.cleaning import with_clean_tables
from slicewise.operators.orders import named_lines, picked_up_lines


def _names_via_join(df: DataFrame, src: str, dst: str, toppings: DataFrame) -> DataFrame:
    ids = df.select(F.col(src).alias("_ids")).distinct()
    named = (
        ids.select("_ids", F.posexplode("_ids").alias("_pos", "topping_id"))
        .join(toppings, "topping_id")
        .groupBy("_ids")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "topping_name"))).alias("_named"))
        .select("_ids", F.transform("_named", lambda s: s["topping_name"]).alias(dst))
    )
    joined = df.join(named, F.col(src) == F.col("_ids"), "left").drop("_ids")
    return joined.withColumn(dst, F.coalesce(F.col(dst), F.array().cast("array<string>")))


def with_names(df: DataFrame, columns: dict[str, str], toppings: DataFrame) -> DataFrame:
    """For each ``array<int>`` column in ``columns``, add the list of names of its ids.

    Order and repeats are kept; ids without a name are skipped.
    """
    lookup = literal_map(toppings, "topping_id", "topping_name")
    for src, dst in columns.items():
        if lookup is not None:
            names = F.filter(
                F.transform(src, lambda x: F.try_element_at(lookup, x)), lambda n: n.isNotNull()
            )
            df = df.withColumn(dst, names)
        else:
            df = _names_via_join(df, src, dst, toppings)
    return df


def effective_ingredients(exclusions="exclusions", extras="extras", recipe="recipe"):
    """Recipe then extras, with every copy of each excluded id removed."""
    combined = F.concat(F.coalesce(F.col(recipe), F.array().cast("array<int>")), F.col(extras))
    return F.filter(combined, lambda x: ~F.array_contains(F.col(exclusions), x))


def with_recipe(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    return lines.join(
        bounded_broadcast(recipes.select("pizza_id", F.col("toppings").alias("recipe"))), "pizza_id", "left"
    )


def effective_names(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Lines with ``ingredient_names``: names of their effective ingredients, repeats kept."""
    with_eff = with_recipe(lines, recipes).withColumn("effective", effective_ingredients())
    return with_names(with_eff, {"effective": "ingredient_names"}, toppings)


def standard_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    sorted_ids = recipes.select("pizza_id", F.array_sort("toppings").alias("ids"))
    named = with_names(sorted_ids, {"ids": "names"}, toppings)
    return named.where(F.size("names") > 0).select(
        "pizza_id", F.array_join("names", ",").alias("standard_ingredients")
    )


def _top_element(lines: DataFrame, toppings: DataFrame, column: str, id_name: str, count_name: str, rank_name: str):
    counts = (
        lines.select(F.explode(column).alias(id_name))
        .groupBy(id_name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    ranked = counts.withColumn(rank_name, F.rank().over(Window.orderBy(F.desc(count_name))))
    top = ranked.where(F.col(rank_name) == 1)
    names = toppings.select(F.col("topping_id").alias(id_name), "topping_name")
    return top.join(bounded_broadcast(names), id_name).select(id_name, "topping_name", count_name, rank_name)


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_element(lines, toppings, "extras", "add_on", "total_times_added", "rank_extras")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_element(lines, toppings, "exclusions", "excluded", "total_times_excluded", "rank_excluded")


def item_label() -> "F.Column":
    """``Name[-Exclude a,b][-Extra c,d]`` from the named exclusion and extra lists."""

    def part(prefix, names):
        return F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ","))).otherwise(F.lit(""))

    return F.concat(
        F.col("pizza_name"), part("-Exclude ", "exclusion_names"), part("-Extra ", "extra_names")
    )


def order_item_labels(lines: DataFrame, menu: DataFrame, toppings: DataFrame) -> DataFrame:
    named = with_names(
        named_lines(lines, menu), {"exclusions": "exclusion_names", "extras": "extra_names"}, toppings
    )
    return named.select("order_id", "customer_id", "pizza_name", item_label().alias("order_item"))


def counted_names(names="ingredient_names") -> "F.Column":
    """Distinct names in binary order, each prefixed ``Nx`` when it occurs N > 1 times."""
    col = F.col(names)

    def entry(n):
        count = F.size(F.filter(col, lambda x: x == n))
        return F.when(count > 1, F.concat(count.cast("string"), F.lit("x"), n)).otherwise(n)

    return F.array_join(F.transform(F.array_sort(F.array_distinct(col)), entry), ",")


def ingredient_lists(lines: DataFrame, menu: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    named = effective_names(named_lines(lines, menu), recipes, toppings)
    return named.select(
        "order_id",
        "customer_id",
        F.concat(F.col("pizza_name"), F.lit(" : "), counted_names()).alias("ingredients"),
    )


def ingredient_uses(lines: DataFrame, menu: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per effective, named ingredient of each line with a menu name."""
    named = effective_names(named_lines(lines, menu), recipes, toppings)
    return named.select("order_time", F.explode("ingredient_names").alias("topping_name"))


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, menu: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    uses = ingredient_uses(picked_up_lines(lines, deliveries), menu, recipes, toppings)
    return uses.groupBy("topping_name").agg(F.count(F.lit(1)).alias("quantity"))


def ingredient_demand_by_day(
    lines: DataFrame, deliveries: DataFrame, menu: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    uses = ingredient_uses(picked_up_lines(lines, deliveries), menu, recipes, toppings)
    return uses.groupBy(F.to_date("order_time").alias("order_date"), "topping_name").agg(
        F.count(F.lit(1)).alias("quantity")
    )


def order_item_label_counts(lines: DataFrame, menu: DataFrame, toppings: DataFrame) -> DataFrame:
    return (
        order_item_labels(lines, menu, toppings)
        .groupBy("order_item")
        .agg(F.count(F.lit(1)).alias("pizzas"), F.count_distinct("order_id").alias("orders"))
    )


# Reference SQL: names are attached by unnesting with positions and joining to
# the ingredient table, then re-aggregated per line (lines numbered first).
_NUMBERED = """,
numbered AS MATERIALIZED (
  SELECT l.*, m.pizza_name, row_number() OVER () AS line_no
  FROM lines l JOIN menu m ON l.pizza_id = m.pizza_id
),
exc_pos AS (
  SELECT line_no, unnest(exclusions) AS id, generate_subscripts(exclusions, 1) AS pos FROM numbered
),
ext_pos AS (
  SELECT line_no, unnest(extras) AS id, generate_subscripts(extras, 1) AS pos FROM numbered
),
exc_names AS (
  SELECT p.line_no, list(t.topping_name ORDER BY p.pos) AS names
  FROM exc_pos p JOIN tops t ON t.topping_id = p.id GROUP BY p.line_no
),
ext_names AS (
  SELECT p.line_no, list(t.topping_name ORDER BY p.pos) AS names
  FROM ext_pos p JOIN tops t ON t.topping_id = p.id GROUP BY p.line_no
),
labelled AS (
  SELECT n.order_id, n.customer_id, n.pizza_name, n.order_time, n.line_no,
         n.pizza_name
         || CASE WHEN e.names IS NOT NULL THEN '-Exclude ' || array_to_string(e.names, ',') ELSE '' END
         || CASE WHEN x.names IS NOT NULL THEN '-Extra ' || array_to_string(x.names, ',') ELSE '' END
         AS order_item
  FROM numbered n LEFT JOIN exc_names e ON n.line_no = e.line_no
  LEFT JOIN ext_names x ON n.line_no = x.line_no
),
eff_all AS (
  SELECT n.line_no, n.order_id, n.customer_id, n.pizza_name, n.order_time, n.exclusions,
         unnest(list_concat(coalesce(r.toppings, []::INTEGER[]), n.extras)) AS id
  FROM numbered n LEFT JOIN recipes r ON n.pizza_id = r.pizza_id
),
eff_named AS (
  SELECT e.line_no, e.order_id, e.customer_id, e.pizza_name, e.order_time, e.id, t.topping_name
  FROM eff_all e JOIN tops t ON t.topping_id = e.id
  WHERE NOT list_contains(e.exclusions, e.id)
)
"""

STANDARD_INGREDIENTS_SQL = with_clean_tables(
    """
SELECT r.pizza_id, string_agg(t.topping_name, ',' ORDER BY r.id) AS standard_ingredients
FROM (SELECT pizza_id, unnest(toppings) AS id FROM recipes) r JOIN tops t ON t.topping_id = r.id
GROUP BY r.pizza_id
"""
)

TOP_EXTRA_SQL = with_clean_tables(
    """
SELECT c.add_on, t.topping_name, c.total_times_added, c.rank_extras FROM (
  SELECT add_on, total_times_added,
         CAST(rank() OVER (ORDER BY total_times_added DESC) AS INTEGER) AS rank_extras
  FROM (SELECT u.id AS add_on, count(*) AS total_times_added
        FROM (SELECT unnest(extras) AS id FROM lines) u GROUP BY u.id)) c
JOIN tops t ON t.topping_id = c.add_on WHERE c.rank_extras = 1
"""
)

TOP_EXCLUSION_SQL = with_clean_tables(
    """
SELECT c.excluded, t.topping_name, c.total_times_excluded, c.rank_excluded FROM (
  SELECT excluded, total_times_excluded,
         CAST(rank() OVER (ORDER BY total_times_excluded DESC) AS INTEGER) AS rank_excluded
  FROM (SELECT u.id AS excluded, count(*) AS total_times_excluded
        FROM (SELECT unnest(exclusions) AS id FROM lines) u GROUP BY u.id)) c
JOIN tops t ON t.topping_id = c.excluded WHERE c.rank_excluded = 1
"""
)

ORDER_ITEM_LABELS_SQL = with_clean_tables(
    _NUMBERED + "SELECT order_id, customer_id, pizza_name, order_item FROM labelled"
)

ORDER_ITEM_LABEL_COUNTS_SQL = with_clean_tables(
    _NUMBERED
    + "SELECT order_item, count(*) AS pizzas, count(DISTINCT order_id) AS orders FROM labelled GROUP BY order_item"
)

INGREDIENT_LISTS_SQL = with_clean_tables(
    _NUMBERED
    + """,
per_name AS (
  SELECT line_no, topping_name, count(*) AS n FROM eff_named GROUP BY line_no, topping_name
),
joined AS (
  SELECT line_no,
         string_agg(CASE WHEN n > 1 THEN CAST(n AS VARCHAR) || 'x' || topping_name ELSE topping_name END,
                    ',' ORDER BY topping_name) AS body
  FROM per_name GROUP BY line_no
)
SELECT n.order_id, n.customer_id, n.pizza_name || ' : ' || coalesce(j.body, '') AS ingredients
FROM numbered n LEFT JOIN joined j ON n.line_no = j.line_no
"""
)

INGREDIENT_USAGE_SQL = with_clean_tables(
    _NUMBERED.replace("FROM lines l JOIN menu", "FROM picked_lines l JOIN menu")
    + "SELECT topping_name, count(*) AS quantity FROM eff_named GROUP BY topping_name"
)

INGREDIENT_DEMAND_BY_DAY_SQL = with_clean_tables(
    _NUMBERED.replace("FROM lines l JOIN menu", "FROM picked_lines l JOIN menu")
    + "SELECT CAST(order_time AS DATE) AS order_date, topping_name, count(*) AS quantity "
    "FROM eff_named GROUP BY 1, 2"
)
