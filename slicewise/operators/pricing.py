"""Revenue and profit.

A *priced line* is a line with a menu name whose order has a delivery that was
not cancelled.  Prices are a per-menu-id table with a default; extras cost a flat
fee each; runners are paid per kilometre once per order.  Money is summed as
integers or exact decimals and turned into doubles last, so totals do not depend
on how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.lookup import bounded_broadcast
from slicewise.operators.cleaning import not_cancelled, picked_up, with_clean_tables
from slicewise.operators.ingredients import effective_ingredients, with_recipe
from slicewise.operators.orders import named_lines
from slicewise.operators.runners import EXACT

# Base price per menu id, and the price of any other id.
DEFAULT_PRICES = {1: 12}
DEFAULT_PRICE = 10
DEFAULT_EXTRA_FEE = 1
DEFAULT_RATE_PER_KM = 0.30


def base_price(prices: dict[int, int] | None = None, default: int = DEFAULT_PRICE) -> Column:
    prices = DEFAULT_PRICES if prices is None else prices
    expr = F.lit(default)
    for pizza_id, price in sorted(prices.items(), reverse=True):
        expr = F.when(F.col("pizza_id") == pizza_id, F.lit(price)).otherwise(expr)
    return expr


def priced_lines(
    lines: DataFrame,
    deliveries: DataFrame,
    menu: DataFrame,
    prices: dict[int, int] | None = None,
    extra_fee=DEFAULT_EXTRA_FEE,
) -> DataFrame:
    """Priced lines with ``price`` (base) and ``extras_fee`` columns."""
    ok = deliveries.where(not_cancelled()).select("order_id")
    return (
        named_lines(lines, menu)
        .join(ok, "order_id", "left_semi")
        .withColumn("price", base_price(prices))
        .withColumn("extras_fee", F.lit(extra_fee) * F.size("extras"))
    )


def revenue(lines, deliveries, menu, prices=None) -> DataFrame:
    return priced_lines(lines, deliveries, menu, prices).agg(
        F.sum("price").cast("double").alias("total_cost")
    )


def revenue_with_extras(lines, deliveries, menu, prices=None, extra_fee=DEFAULT_EXTRA_FEE) -> DataFrame:
    return priced_lines(lines, deliveries, menu, prices, extra_fee).agg(
        F.sum(F.col("price") + F.col("extras_fee")).cast("double").alias("total_cost")
    )


def order_revenue(lines, deliveries, menu, prices=None, extra_fee=DEFAULT_EXTRA_FEE) -> DataFrame:
    """Per order with at least one priced line: base revenue, extras fees, lines, runner, distance.

    Named lines are aggregated to order grain first and then meet the delivery log
    in a single join, which both keeps only not-cancelled orders and brings the
    distance, so the log is read once.
    """
    per_order = (
        named_lines(lines, menu)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(base_price(prices)).alias("base_revenue"),
            F.sum(F.lit(extra_fee) * F.size("extras")).alias("extras_revenue"),
            F.count(F.lit(1)).alias("pizzas"),
        )
    )
    ok = deliveries.where(not_cancelled()).select("order_id", "runner_id", "distance")
    return per_order.join(ok, "order_id")


def ingredient_cost_margin(lines, deliveries, menu, recipes, costs, prices=None) -> DataFrame:
    """Revenue of priced lines against the ingredients of picked-up ones, for each menu name.

    Lines are counted by item and changes first, so only distinct pizzas are taken apart into
    ingredients. Portions without a known cost cost 0 and are counted.
    """
    outcome = deliveries.select("order_id", not_cancelled().alias("priced"), picked_up().alias("picked")).where("priced OR picked")
    pizzas = named_lines(lines, menu).join(outcome, "order_id").groupBy("pizza_id", "pizza_name", "exclusions", "extras").agg(
        F.sum(F.when(F.col("priced"), base_price(prices)).otherwise(0)).alias("revenue"), F.count_if("picked").alias("made")
    )
    known = bounded_broadcast(costs.where("cost_per_portion IS NOT NULL"))
    portions = with_recipe(pizzas.where("made > 0"), recipes).select(
        "pizza_name", "made", F.explode(effective_ingredients().cast("array<bigint>")).alias("topping_id")
    )
    spent = portions.groupBy("pizza_name", "topping_id").agg(F.sum("made").alias("n")).join(known, "topping_id", "left").groupBy(
        "pizza_name"
    ).agg(
        F.sum((F.col("n") * F.col("cost_per_portion")).cast(EXACT)).cast("double").alias("ingredient_cost"),
        F.sum(F.when(F.col("cost_per_portion").isNull(), F.col("n")).otherwise(0)).alias("uncosted_portions"),
    )
    earned = pizzas.groupBy("pizza_name").agg(F.sum("revenue").cast("double").alias("revenue"))
    return earned.join(spent, "pizza_name", "left").select(
        "pizza_name",
        "revenue",
        F.coalesce("ingredient_cost", F.lit(0.0)).alias("ingredient_cost"),
        F.coalesce("uncosted_portions", F.lit(0)).alias("uncosted_portions"),
    ).withColumn("profit", F.col("revenue") - F.col("ingredient_cost")).withColumn(
        "margin_pct", F.try_divide(100 * F.col("profit"), F.col("revenue"))
    )


def net_profit(lines, deliveries, menu, prices=None, rate_per_km=DEFAULT_RATE_PER_KM) -> DataFrame:
    totals = order_revenue(lines, deliveries, menu, prices).agg(
        F.coalesce(F.sum("base_revenue"), F.lit(0)).cast("double").alias("total_cost"),
        F.coalesce(F.sum(F.col("distance").cast(EXACT)), F.lit(0)).cast("double").alias("km"),
    )
    return totals.select(
        "total_cost",
        (F.lit(rate_per_km) * F.col("km")).alias("total_runner_payment"),
    ).withColumn("balance_available", F.col("total_cost") - F.col("total_runner_payment"))


_PRICED = """,
priced AS (
  SELECT l.*, m.pizza_name, CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END AS price,
         len(l.extras) AS n_extras
  FROM lines l JOIN menu m ON l.pizza_id = m.pizza_id
  WHERE l.order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
)
"""

REVENUE_SQL = with_clean_tables(_PRICED + "SELECT CAST(sum(price) AS DOUBLE) AS total_cost FROM priced")

REVENUE_WITH_EXTRAS_SQL = with_clean_tables(
    _PRICED + "SELECT CAST(sum(price + n_extras) AS DOUBLE) AS total_cost FROM priced"
)

NET_PROFIT_SQL = with_clean_tables(
    _PRICED
    + """
SELECT total_cost, pay AS total_runner_payment, total_cost - pay AS balance_available FROM (
  SELECT CAST(coalesce((SELECT sum(price) FROM priced), 0) AS DOUBLE) AS total_cost,
         0.3::DOUBLE * CAST(coalesce((SELECT sum(CAST(distance AS DECIMAL(38,10))) FROM deliveries
                WHERE order_id IN (SELECT order_id FROM priced)), 0) AS DOUBLE) AS pay)
"""
)

INGREDIENT_COST_MARGIN_SQL = with_clean_tables(
    """,
sold AS (
  SELECT row_number() OVER () AS line, m.pizza_name, l.exclusions, list_concat(coalesce(r.toppings, []), l.extras) AS ids,
         CASE WHEN d.cancellation IS NOT NULL THEN 0 WHEN l.pizza_id = 1 THEN 12 ELSE 10 END AS price,
         d.pickup_time IS NOT NULL AS picked
  FROM lines l JOIN menu m ON l.pizza_id = m.pizza_id JOIN deliveries d ON d.order_id = l.order_id
  LEFT JOIN recipes r ON r.pizza_id = l.pizza_id
  WHERE d.cancellation IS NULL OR d.pickup_time IS NOT NULL),
portions AS (
  SELECT line, unnest(list_filter(ids, lambda x: NOT list_contains(exclusions, x))) AS topping_id FROM sold WHERE picked),
spent AS (
  SELECT line, sum(coalesce(c.cost_per_portion, 0)) AS cost, count(*) FILTER (WHERE c.cost_per_portion IS NULL) AS uncosted
  FROM portions p LEFT JOIN ingredient_costs c ON c.topping_id = p.topping_id GROUP BY 1),
totals AS (
  SELECT pizza_name, CAST(sum(price) AS DOUBLE) AS revenue, round(coalesce(sum(cost), 0), 6) AS ingredient_cost,
         coalesce(sum(uncosted), 0) AS uncosted_portions
  FROM sold LEFT JOIN spent USING (line) GROUP BY 1)
SELECT *, revenue - ingredient_cost AS profit,
       CASE WHEN revenue != 0 THEN 100 * (revenue - ingredient_cost) / revenue END AS margin_pct
FROM totals
"""
)
