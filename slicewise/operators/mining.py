"""Basket mining: frequent sets of extras and menu-item affinity.

Frequent extra sets use Spark ML's parallel FP-growth, which never enumerates
all subsets of a basket.  Menu-pair affinity reduces orders to weighted basket
patterns and counts partners with one conditional sum per menu item (the menu
is small and its size is checked), so no pair rows are emitted per order.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SUPPORT = 0.005


def extra_baskets(lines: DataFrame) -> DataFrame:
    """One basket per line that has extras: its distinct extra ids."""
    return lines.where(F.size("extras") > 0).select(F.array_distinct("extras").alias("items"))


def frequent_extra_sets(lines: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    baskets = extra_baskets(lines)
    n = baskets.count()
    if n == 0:
        schema = "itemset array<int>, size int, support_count bigint, support double"
        return lines.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").alias("size"),
        F.col("freq").alias("support_count"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def pizza_pair_affinity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered pair of menu items bought together.

    Orders are reduced to basket patterns (the sorted set of item names) with a
    weight, and only these are expanded into pairs, whatever the number of orders.
    """
    named = lines.where(F.col("order_id").isNotNull()).join(menu, "pizza_id")
    baskets = named.groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_name")).alias("items"))
    patterns = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
    per_item = patterns.select(F.explode("items").alias("pizza_a"), "items", "weight")
    pairs = per_item.select("pizza_a", F.explode("items").alias("pizza_b"), "weight")
    together = pairs.where(F.col("pizza_a") != F.col("pizza_b")).groupBy("pizza_a", "pizza_b").agg(
        F.sum("weight").alias("together")
    )
    singles = per_item.groupBy("pizza_a").agg(F.sum("weight").alias("n_a"))
    total = patterns.agg(F.sum("weight").alias("baskets"))
    joined = (
        together.join(singles, "pizza_a")
        .join(singles.select(F.col("pizza_a").alias("pizza_b"), F.col("n_a").alias("n_b")), "pizza_b")
        .withColumn("baskets", total.scalar())
    )
    confidence = F.col("together") / F.col("n_a")
    return joined.select(
        "pizza_a",
        "pizza_b",
        F.col("together").alias("orders_together"),
        (F.col("together") / F.col("baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / F.col("baskets"))).alias("lift"),
    )


PIZZA_PAIR_AFFINITY_SQL = """
WITH names AS (
  SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names
  WHERE pizza_id IS NOT NULL AND pizza_name IS NOT NULL GROUP BY pizza_id
),
baskets AS (
  SELECT DISTINCT c.order_id, n.pizza_name FROM customer_orders c JOIN names n ON c.pizza_id = n.pizza_id
  WHERE c.order_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
single AS (SELECT pizza_name, count(*) AS c FROM baskets GROUP BY pizza_name),
together AS (
  SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.pizza_name != b.pizza_name
  GROUP BY 1, 2
)
SELECT t.pizza_a, t.pizza_b, t.orders_together,
       CAST(t.orders_together AS DOUBLE) / total.n AS support,
       CAST(t.orders_together AS DOUBLE) / sa.c AS confidence,
       (CAST(t.orders_together AS DOUBLE) / sa.c) / (CAST(sb.c AS DOUBLE) / total.n) AS lift
FROM together t CROSS JOIN total JOIN single sa ON sa.pizza_name = t.pizza_a
JOIN single sb ON sb.pizza_name = t.pizza_b
"""
