"""Runner (courier) and customer delivery metrics.

Order-level measures (lag, distance) are taken once per order: lines are first
reduced to order grain (``order_starts``) and only then joined to deliveries,
so an order with many lines never weighs more than one with few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.ranking import value_ranks
from slicewise.functions.times import seconds_between
from slicewise.operators.cleaning import join_order_facts, picked_up, timed, with_clean_tables
from slicewise.operators.orders import picked_up_lines
from slicewise.sources.storage import checkpointed

# Exact decimal type used to total distances, so sums do not depend on the order
# in which partitions are combined.
EXACT = "decimal(38,10)"

DEFAULT_WEEK_ANCHOR = dt.date(2021, 1, 1)


def exact_mean(col) -> "F.Column":
    """Mean of a double column, totalled exactly as a decimal and divided once."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT)).cast("double") / F.count(c)


def week_number(date_col, anchor=DEFAULT_WEEK_ANCHOR) -> "F.Column":
    """Whole weeks elapsed since ``anchor`` (negative before it)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.floor(F.datediff(c, F.lit(anchor)) / 7).cast("int")


def weekly_signups(runners: DataFrame, anchor=DEFAULT_WEEK_ANCHOR) -> DataFrame:
    return runners.groupBy(week_number("registration_date", anchor).alias("week_no")).agg(
        F.count_distinct("runner_id").alias("signups")
    )


def picked_up_orders(deliveries: DataFrame, starts: DataFrame) -> DataFrame:
    """Picked-up deliveries of orders that have lines, with their order-grain facts."""
    return join_order_facts(deliveries.where(picked_up()), starts)


def avg_pickup_lag(deliveries: DataFrame, starts: DataFrame) -> DataFrame:
    return (
        picked_up_orders(deliveries, starts)
        .groupBy("runner_id")
        .agg(F.avg(seconds_between("order_start", "pickup_time")).alias("avg_time_seconds"))
    )


def prep_time_by_order(deliveries: DataFrame, starts: DataFrame) -> DataFrame:
    return picked_up_orders(deliveries, starts).select(
        "order_id",
        F.col("order_start").alias("order_time"),
        "pickup_time",
        F.col("line_count").alias("no_of_pizzas"),
        seconds_between("order_start", "pickup_time").alias("time_diff_seconds"),
    )


def size_prep_correlation(prep_times: DataFrame) -> DataFrame:
    """Spearman's rank correlation of order size and preparation time, in one row with the number of ``orders``.

    Equal values share the mean of their ranks. The correlation is NULL if all sizes or all times are equal.
    Orders are counted by size and time first. Twice a rank, less its mean, is a whole number, so
    the sums are exact and don't depend on the order of rows.
    """
    pairs = checkpointed(
        prep_times.groupBy(F.col("no_of_pizzas").alias("x"), F.col("time_diff_seconds").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    )
    orders = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    for name in ("x", "y"):
        ranks = value_ranks(pairs, name, "n").select(
            F.col("value").alias(name), (2 * F.col("before") + F.col("rows") + 1).alias(f"rank_{name}")
        )
        pairs = pairs.join(ranks, name)
    off = {k: (F.col(f"rank_{k}") - orders - 1).cast("decimal(13,0)") for k in "xy"}
    n = F.col("n").cast("decimal(12,0)")
    sums = pairs.agg(
        F.lit(orders).cast("bigint").alias("orders"),
        *(F.sum(off[a] * off[b] * n).cast("double").alias(a + b) for a, b in ("xy", "xx", "yy")),
    )
    varied = (F.col("xx") > 0) & (F.col("yy") > 0)
    return sums.select("orders", F.when(varied, F.col("xy") / F.sqrt("xx") / F.sqrt("yy")).alias("rank_correlation"))


def avg_distance_per_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    pairs = (
        picked_up_lines(lines, deliveries)
        .where(F.col("order_id").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
    )
    return (
        pairs.join(deliveries.select("order_id", "distance"), "order_id")
        .groupBy("customer_id")
        .agg(exact_mean("distance").alias("average_distance_travelled"))
    )


def delivery_time_range(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where(timed())
        .agg(F.max("duration").alias("longest_delivery_time"), F.min("duration").alias("shortest_delivery_time"))
        .withColumn("difference", F.col("longest_delivery_time") - F.col("shortest_delivery_time"))
    )


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(timed()).select(
        "runner_id",
        "order_id",
        "distance",
        "duration",
        (F.col("distance") / F.col("duration")).alias("speed"),
    )


def success_pct(successful, assigned) -> "F.Column":
    return F.lit(100.0) * successful / assigned


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.groupBy("runner_id")
        .agg(F.count_if(F.col("cancellation").isNull()).alias("ok"), F.count(F.lit(1)).alias("n"))
        .select("runner_id", success_pct(F.col("ok"), F.col("n")).alias("percent_success_delivery"))
    )


WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor(datediff('day', DATE '2021-01-01', registration_date) / 7) AS INTEGER) AS week_no,
       count(DISTINCT runner_id) AS signups
FROM runners GROUP BY 1
"""

AVG_PICKUP_LAG_SQL = with_clean_tables(
    """
SELECT d.runner_id, avg(epoch(d.pickup_time) - epoch(s.order_start)) AS avg_time_seconds
FROM deliveries d JOIN starts s ON d.order_id = s.order_id
WHERE d.pickup_time IS NOT NULL GROUP BY d.runner_id
"""
)

PREP_TIME_BY_ORDER_SQL = with_clean_tables(
    """
SELECT d.order_id, s.order_start AS order_time, d.pickup_time, s.line_count AS no_of_pizzas,
       CAST(epoch(d.pickup_time) - epoch(s.order_start) AS BIGINT) AS time_diff_seconds
FROM deliveries d JOIN starts s ON d.order_id = s.order_id
WHERE d.pickup_time IS NOT NULL
"""
)

SIZE_PREP_CORRELATION_SQL = with_clean_tables(
    """,
p AS (SELECT s.line_count AS x, CAST(epoch(d.pickup_time) - epoch(s.order_start) AS BIGINT) AS y
      FROM deliveries d JOIN starts s ON d.order_id = s.order_id WHERE d.pickup_time IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p)
SELECT count(*) AS orders, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS rank_correlation FROM r
"""
)

AVG_DISTANCE_PER_CUSTOMER_SQL = with_clean_tables(
    """
SELECT p.customer_id,
       CAST(sum(CAST(d.distance AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS average_distance_travelled
FROM (SELECT DISTINCT customer_id, order_id FROM picked_lines WHERE order_id IS NOT NULL) p
JOIN deliveries d ON p.order_id = d.order_id
GROUP BY p.customer_id
"""
)

DELIVERY_TIME_RANGE_SQL = with_clean_tables(
    """
SELECT max(duration) AS longest_delivery_time, min(duration) AS shortest_delivery_time,
       max(duration) - min(duration) AS difference
FROM deliveries WHERE duration != 0
"""
)

DELIVERY_SPEED_SQL = with_clean_tables(
    "SELECT runner_id, order_id, distance, duration, distance / duration AS speed "
    "FROM deliveries WHERE duration != 0"
)

RUNNER_SUCCESS_RATE_SQL = with_clean_tables(
    """
SELECT runner_id,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE cancellation IS NULL) / count(*) AS percent_success_delivery
FROM deliveries GROUP BY runner_id
"""
)
