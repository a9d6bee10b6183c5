"""Order metrics: volumes, per-runner and per-customer counts, calendar views.

All counts are over lines (pizzas) unless the name says orders.  Joins to the
delivery log are semi joins on ``order_id``, so a line is never multiplied by
the log, and menu names come through a size-checked broadcast of the menu.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.lookup import bounded_broadcast
from slicewise.operators.cleaning import picked_up, with_clean_tables

# Full English day names, indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_name(ts) -> "F.Column":
    """Weekday name of a zone-less timestamp, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(col.cast("date")))


def picked_up_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order has a delivery with a pickup time."""
    return lines.join(deliveries.where(picked_up()).select("order_id"), "order_id", "left_semi")


def named_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines with their menu name; lines whose pizza has no name are dropped."""
    return lines.join(bounded_broadcast(menu), "pizza_id")


def has_change():
    return (F.size("exclusions") > 0) | (F.size("extras") > 0)


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("no_of_pizzas_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("order_id").alias("unique_customer_orders"))


def deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where(picked_up())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_delivery"))
    )


def delivered_by_pizza(lines: DataFrame, deliveries: DataFrame, menu: DataFrame) -> DataFrame:
    return (
        named_lines(picked_up_lines(lines, deliveries), menu)
        .groupBy("pizza_name")
        .agg(F.count(F.lit(1)).alias("no_of_pizzas"))
    )


def customer_pizza_mix(lines: DataFrame, menu: DataFrame) -> DataFrame:
    return (
        named_lines(lines, menu)
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("no_of_pizzas"))
    )


def largest_delivered_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Picked-up orders with the most lines, ties kept.

    The global rank runs after the per-order count; Spark's window group limit
    keeps only each partition's leaders before the single-partition exchange.
    """
    counts = (
        picked_up_lines(lines, deliveries)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("cnt_pizza"))
    )
    ranked = counts.withColumn("r", F.rank().over(Window.orderBy(F.desc("cnt_pizza"))))
    return ranked.where(F.col("r") == 1)


def changes_per_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (
        picked_up_lines(lines, deliveries)
        .groupBy("customer_id")
        .agg(
            F.count_if(~has_change()).alias("pizzas_without_change"),
            F.count_if(has_change()).alias("pizzas_with_change"),
        )
    )


def delivered_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (
        picked_up_lines(lines, deliveries)
        .where((F.size("exclusions") > 0) & (F.size("extras") > 0))
        .select("customer_id", "order_id")
    )


def hourly_volume(lines: DataFrame, by_day: bool = True) -> DataFrame:
    """Lines per day of month and hour; ``by_day=False`` groups by hour alone."""
    keys = [F.hour("order_time").alias("hour_part")]
    if by_day:
        keys.insert(0, F.dayofmonth("order_time").alias("date_part"))
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("no_of_pizzas"))


def weekday_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy(day_name("order_time").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("no_of_pizzas")
    )


PIZZAS_ORDERED_SQL = with_clean_tables("SELECT count(*) AS no_of_pizzas_ordered FROM lines")

UNIQUE_ORDERS_SQL = with_clean_tables(
    "SELECT count(DISTINCT order_id) AS unique_customer_orders FROM lines"
)

DELIVERIES_PER_RUNNER_SQL = with_clean_tables(
    "SELECT runner_id, count(*) AS successful_delivery FROM deliveries "
    "WHERE pickup_time IS NOT NULL GROUP BY runner_id"
)

DELIVERED_BY_PIZZA_SQL = with_clean_tables(
    "SELECT m.pizza_name, count(*) AS no_of_pizzas FROM picked_lines l "
    "JOIN menu m ON l.pizza_id = m.pizza_id GROUP BY m.pizza_name"
)

CUSTOMER_PIZZA_MIX_SQL = with_clean_tables(
    "SELECT l.customer_id, m.pizza_name, count(*) AS no_of_pizzas FROM lines l "
    "JOIN menu m ON l.pizza_id = m.pizza_id GROUP BY l.customer_id, m.pizza_name"
)

LARGEST_DELIVERED_ORDER_SQL = with_clean_tables(
    """
SELECT order_id, cnt_pizza, r FROM (
  SELECT order_id, cnt_pizza, CAST(rank() OVER (ORDER BY cnt_pizza DESC) AS INTEGER) AS r
  FROM (SELECT order_id, count(*) AS cnt_pizza FROM picked_lines
        WHERE order_id IS NOT NULL GROUP BY order_id))
WHERE r = 1
"""
)

CHANGES_PER_CUSTOMER_SQL = with_clean_tables(
    """
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS pizzas_without_change,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS pizzas_with_change
FROM picked_lines GROUP BY customer_id
"""
)

DELIVERED_WITH_BOTH_CHANGES_SQL = with_clean_tables(
    "SELECT customer_id, order_id FROM picked_lines WHERE len(exclusions) > 0 AND len(extras) > 0"
)

HOURLY_VOLUME_SQL = with_clean_tables(
    "SELECT CAST(day(order_time) AS INTEGER) AS date_part, CAST(hour(order_time) AS INTEGER) AS hour_part, "
    "count(*) AS no_of_pizzas FROM lines GROUP BY 1, 2"
)

WEEKDAY_VOLUME_SQL = with_clean_tables(
    "SELECT dayname(order_time) AS day_of_week, count(*) AS no_of_pizzas FROM lines GROUP BY 1"
)
