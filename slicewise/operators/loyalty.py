"""When customers order again, and what they may like next."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.orders import customer_pizza_mix
from slicewise.sources.storage import checkpointed

#: Orders from this day on are left out of training, to test recommendations with.
TRAINED_BEFORE = dt.datetime(2022, 7, 1)
RECOMMENDED = 3
#: How strongly weights between menu items are held near zero, as a share of the customers.
SHRINKAGE = 0.05


def time_to_next_order(lines: DataFrame) -> DataFrame:
    """``days, waiting, reordered, share_waiting``: the product-limit estimate of the days until customers order again.

    Each order waits for the customer's next one; the last waits for as long as the data go. Orders are
    first counted per customer and day, where all but the last wait 0 days, so that even the largest
    account has no more rows than the calendar has days.
    """
    orders = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.to_date(F.min("order_time")).alias("day")
    )
    days = orders.groupBy("customer_id", "day").agg((F.count(F.lit(1)) - 1).alias("repeats"))
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))
    waits = days.select("day", F.explode(F.array(
        F.struct(F.lit(0).alias("days"), F.col("repeats").alias("ended"), F.lit(0).alias("open")),
        F.struct(F.datediff("next", "day").alias("days"), F.when(F.col("next").isNull(), 0).otherwise(1).cast("bigint").alias("ended"),
                 F.when(F.col("next").isNull(), 1).otherwise(0).alias("open")),
    )).alias("wait")).select(F.when(F.col("wait.open") == 1, F.col("day")).alias("last"), "wait.*")
    # From here on there is a row for each number of days or each last day at most.
    counts = waits.groupBy("days", "last").agg(F.sum("ended").alias("ended"), F.sum("open").alias("open"))
    all_rows = Window.partitionBy()
    lasting = counts.withColumn("days", F.coalesce("days", F.datediff(F.max("last").over(all_rows), "last")))
    lasting = lasting.groupBy("days").agg(F.sum("ended").alias("reordered"), F.sum(F.col("ended") + F.col("open")).alias("all"))
    waiting = F.sum("all").over(Window.orderBy(F.desc("days")))
    shares = lasting.withColumn("waiting", waiting).where("reordered > 0")
    left = F.product(1 - F.col("reordered") / F.col("waiting")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return shares.select("days", "waiting", "reordered", left.alias("share_waiting"))


def item_weights(together: np.ndarray, customers: int, shrinkage: float = SHRINKAGE) -> np.ndarray:
    """How much having tried one item (row) speaks for each other item (column); the last row speaks for all customers.

    ``together`` counts the customers who tried both items. The weights are those of the ridge regression of each
    item on all others and a constant, which follow from these counts alone (Steck, 2019).
    """
    tried = np.diag(together)
    counts = np.block([[together, tried[:, None]], [tried[None], np.array([[customers]])]]).astype(float)
    inverse = np.linalg.inv(counts + np.eye(len(counts)) * max(1, shrinkage * customers))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights[:, :-1]


def pizza_recommendations(lines: DataFrame, menu: DataFrame, before: dt.datetime = TRAINED_BEFORE, top: int = RECOMMENDED) -> DataFrame:
    """``customer_id, rank, pizza_name``: the ``top`` menu items that each customer hasn't tried and is likeliest to order.

    Learned from lines ``before`` the given time. Items are compared by which customers tried them, so what the
    driver solves has the size of the menu, however many orders there are.
    """
    names = [r[0] for r in menu.select("pizza_name").where("pizza_name is not null").distinct().orderBy("pizza_name").collect()]
    mix = customer_pizza_mix(lines.where(F.col("order_time") < F.lit(before)), menu).where("pizza_name is not null")
    tried = checkpointed(mix.groupBy("customer_id").agg(F.collect_set("pizza_name").alias("tried")))
    pairs = tried.select(F.explode("tried").alias("a"), "tried").select("a", F.explode("tried").alias("b")).groupBy("a", "b").count()
    place = {name: k for k, name in enumerate(names)}
    together = np.zeros((len(names), len(names)))
    for a, b, n in pairs.collect():
        together[place[a], place[b]] = n
    weights = item_weights(together, tried.count())
    rows = [(own, name, float(w)) for own, ws in zip([*names, None], weights) for name, w in zip(names, ws)]
    table = lines.sparkSession.createDataFrame(rows, "own string, pizza_name string, weight double")

    # Every customer also has the constant, under no name.
    owned = tried.select("customer_id", F.explode(F.array_append("tried", F.lit(None).cast("string"))).alias("item"))
    scores = owned.join(F.broadcast(table), F.col("item").eqNullSafe(F.col("own"))).groupBy("customer_id", "pizza_name").agg(
        F.sum(F.col("weight").cast("decimal(38,18)")).alias("score"), F.max(F.coalesce(F.col("own") == F.col("pizza_name"), F.lit(False))).alias("known")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "pizza_name")
    ranked = scores.where(~F.col("known")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("customer_id", "rank", "pizza_name")


TIME_TO_NEXT_ORDER_SQL = """
WITH o AS (SELECT order_id, min(customer_id) AS c, min(order_time) AS t FROM customer_orders WHERE order_id IS NOT NULL GROUP BY 1),
w AS (SELECT CAST(t AS DATE) AS d, CAST(lead(t) OVER (PARTITION BY c ORDER BY t, order_id) AS DATE) AS n FROM o),
e AS (SELECT CAST(coalesce(n, (SELECT max(d) FROM w)) - d AS INTEGER) AS days, n IS NOT NULL AS ended FROM w),
k AS (SELECT days, count(*) FILTER (WHERE ended) AS reordered FROM e GROUP BY days HAVING count(*) FILTER (WHERE ended) > 0),
s AS (SELECT days, reordered, (SELECT count(*) FROM e WHERE e.days >= k.days) AS waiting FROM k)
SELECT days, waiting, reordered, (SELECT product(1 - b.reordered / b.waiting) FROM s b WHERE b.days <= s.days) AS share_waiting FROM s
"""
