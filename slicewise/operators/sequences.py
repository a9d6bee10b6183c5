"""Which pizzas customers order one after another."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.lookup import bounded_broadcast
from slicewise.sources.storage import checkpointed

#: Share of the customers for whom a sequence must occur.
MIN_SUPPORT = 0.05


def _firsts(ids: list[int]) -> list[Column]:
    return [F.min(F.when(F.array_contains("items", F.lit(k)), F.col("time"))) for k in ids]


def _next_times(orders: DataFrame, ids: list[int]) -> DataFrame:
    """``customer_id, time, next``: when each of the ``ids`` is ordered next after each order time, in their order.

    Later orders of the day are searched first, then later days by the day's first orders, so that
    no task holds more of a large account than a day's orders or a row for each day.
    """
    later = Window.partitionBy("customer_id", "day").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("customer_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    names = [f"first_{k}" for k in range(len(ids))]
    days = orders.groupBy("customer_id", "day").agg(*(c.alias(n) for c, n in zip(_firsts(ids), names)))
    days = days.select("customer_id", "day", F.array(*(F.min(n).over(later_days) for n in names)).alias("next_day"))
    same_day = orders.select("customer_id", "day", "time", F.array(*(c.over(later) for c in _firsts(ids))).alias("same_day"))
    return same_day.join(days, ["customer_id", "day"]).select(
        "customer_id", "time", F.zip_with("same_day", "next_day", lambda a, b: F.coalesce(a, b)).alias("next")
    )


def repeat_order_sequences(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``sequence, support_count, support``: ids of two or more pizzas that enough customers order in this order.

    Each id comes from an order of its own, later than the one before; other orders may lie between.
    A sequence is grown by one id at a time from the earliest time at which a customer completes it,
    as any other leaves fewer orders to go on with. Only sequences with enough customers are grown.
    """
    placed = lines.where(F.col("order_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("order_time").alias("time"), F.collect_set("pizza_id").alias("items")
    )
    # Orders of one time can't follow each other, so they count as one.
    orders = checkpointed(placed.groupBy("customer_id", "time").agg(
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    ).withColumn("day", F.to_date("time")))
    customers = orders.select("customer_id").distinct().count()

    def frequent(ends: DataFrame) -> DataFrame:
        counts = ends.groupBy("sequence").agg(F.count(F.lit(1)).alias("support_count"))
        return checkpointed(counts.where(F.col("support_count") >= min_support * customers))

    # The ends of a step are both counted and grown from, so they are stored.
    ends = checkpointed(orders.select("customer_id", "time", F.explode("items").alias("id")).groupBy(
        "customer_id", F.array("id").alias("sequence")
    ).agg(F.min("time").alias("time")))
    found = frequent(ends)
    ids = sorted(r.sequence[0] for r in found.collect())
    result = found.limit(0)
    if ids:
        # Dealt out once by the columns of the joins below, which then move only the ends.
        following = _next_times(orders, ids).repartition("customer_id", "time").persist(StorageLevel.DISK_ONLY)
        following.count()  # how the rows lie is only known once they are stored
        known = F.array(*map(F.lit, ids))
    while not found.isEmpty():
        ends = ends.join(bounded_broadcast(found.select("sequence")), "sequence", "left_semi")
        grown = ends.join(following, ["customer_id", "time"]).select("customer_id", "sequence", F.posexplode("next").alias("at", "time"))
        grown = grown.where(F.col("time").isNotNull()).select(
            "customer_id", "time", F.array_append("sequence", F.get(known, F.col("at"))).alias("sequence")
        )
        # What follows the first id must be frequent too.
        tails = found.select(F.col("sequence").alias("tail"))
        ends = checkpointed(grown.join(tails, F.slice("sequence", 2, F.size("sequence") - 1) == F.col("tail"), "left_semi"))
        found = frequent(ends)
        result = result.unionByName(found)
    if ids:
        following.unpersist()
    return result.withColumn("support", F.col("support_count") / F.lit(customers))
