"""Runner shifts against the work that was there: utilisation, coverage and kitchen backlog.

Time spans are cut at day or hour ends first. Each piece is then compared only with others of
the same runner and day, or the same hour, so that no runner's history meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.times import exact_seconds_between
from slicewise.operators.cleaning import picked_up, with_clean_tables
from slicewise.operators.runners import EXACT, prep_time_by_order

_UNITS = {"day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR"}


def start_of(unit: str, time: str) -> Column:
    """The whole day or hour of a time without zone."""
    day = F.to_date(time).cast("timestamp_ntz")
    return day if unit == "day" else day + F.make_dt_interval(hours=F.hour(time))


def cut(spans: DataFrame, unit: str, start: str, end: str) -> DataFrame:
    """Cuts each span at the ends of its days or hours: adds ``piece`` (the unit), ``since`` and ``until``."""
    step = F.expr(_UNITS[unit])
    pieces = F.explode(F.sequence(start_of(unit, start), start_of(unit, end), step))
    return (
        spans.where(F.col(end) > F.col(start))
        .withColumn("piece", pieces)
        .withColumn("since", F.greatest(F.col(start), F.col("piece")))
        .withColumn("until", F.least(F.col(end), F.col("piece") + step))
        .where(F.col("until") > F.col("since"))
    )


def active_time(shifts: DataFrame, unit: str) -> DataFrame:
    """When each runner was on shift, as spans that don't overlap: ``runner_id, piece, since, until``."""
    pieces = cut(shifts, unit, "shift_start", "shift_end").groupBy("runner_id", "piece", "since").agg(
        F.max("until").alias("until")
    )
    before = Window.partitionBy("runner_id", "piece").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.withColumn("covered", F.max("until").over(before))
        .select("runner_id", "piece", F.greatest("since", "covered").alias("since"), "until")
        .where(F.col("until") > F.col("since"))
    )


def _hours() -> Column:
    return F.sum(exact_seconds_between("since", "until")).cast("double") / 3600


def runner_utilisation(runners: DataFrame, shifts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries and kilometres per active hour of each runner; pickups outside shifts are counted apart."""
    active = active_time(shifts, "day")
    picked = deliveries.where(picked_up()).withColumn("piece", start_of("day", "pickup_time"))
    on_shift = picked.join(active, ["runner_id", "piece"], "left").groupBy("order_id", "runner_id", "distance").agg(
        F.coalesce(F.bool_or((F.col("pickup_time") >= F.col("since")) & (F.col("pickup_time") < F.col("until"))), F.lit(False))
        .alias("on_shift")
    )
    work = on_shift.groupBy("runner_id").agg(
        F.count_if("on_shift").alias("deliveries"),
        F.sum(F.when(F.col("on_shift"), F.col("distance").cast(EXACT))).cast("double").alias("distance_km"),
        F.count_if(~F.col("on_shift")).alias("off_shift_deliveries"),
    )
    hours = active.groupBy("runner_id").agg(_hours().alias("active_hours"))
    zero = {"active_hours": 0.0, "deliveries": 0, "distance_km": 0.0, "off_shift_deliveries": 0}
    known = runners.select("runner_id").where("runner_id IS NOT NULL").distinct()
    return known.join(hours, "runner_id", "left").join(work, "runner_id", "left").select(
        "runner_id", *(F.coalesce(c, F.lit(v)).alias(c) for c, v in zero.items())
    ).withColumns({
        "deliveries_per_hour": F.try_divide("deliveries", "active_hours"),
        "km_per_hour": F.try_divide("distance_km", "active_hours"),
    })


def shift_coverage(shifts: DataFrame, starts: DataFrame) -> DataFrame:
    """Runner hours on shift and orders placed in each clock hour."""
    hours = active_time(shifts, "hour").groupBy(F.col("piece").alias("hour_start")).agg(_hours().alias("runner_hours"))
    placed = starts.groupBy(start_of("hour", "order_start").alias("hour_start")).agg(F.count("*").alias("orders"))
    return hours.join(placed, "hour_start", "full").select(
        "hour_start", F.coalesce("runner_hours", F.lit(0.0)).alias("runner_hours"), F.coalesce("orders", F.lit(0)).alias("orders")
    ).withColumn("orders_per_runner_hour", F.try_divide("orders", "runner_hours"))


def kitchen_backlog(deliveries: DataFrame, starts: DataFrame) -> DataFrame:
    """The most orders and pizzas in preparation at one time, for each clock hour that has any.

    Arrivals and pickups are summed by moment first, then added up along the hour.
    """
    pieces = cut(prep_time_by_order(deliveries, starts), "hour", "order_time", "pickup_time")
    moves = pieces.select("piece", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("orders"), F.col("no_of_pizzas").alias("pizzas")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("orders"), (-F.col("no_of_pizzas")).alias("pizzas")),
    )))
    moments = moves.groupBy("piece", "at").agg(F.sum("orders").alias("orders"), F.sum("pizzas").alias("pizzas"))
    so_far = Window.partitionBy("piece").orderBy("at")
    return moments.select(
        "piece", F.sum("orders").over(so_far).alias("orders"), F.sum("pizzas").over(so_far).alias("pizzas")
    ).groupBy(F.col("piece").alias("hour_start")).agg(
        F.max("orders").alias("peak_orders"), F.max("pizzas").alias("peak_pizzas")
    )


# Reference SQL (DuckDB): active time as gaps and islands over whole shifts.
_ACTIVE_CTES = """,
valid_shifts AS (SELECT DISTINCT * FROM runner_shifts WHERE shift_end > shift_start),
marked AS (
  SELECT *, CASE WHEN shift_start <= max(shift_end) OVER (PARTITION BY runner_id ORDER BY shift_start, shift_end
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh FROM valid_shifts),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY runner_id ORDER BY shift_start, shift_end ROWS UNBOUNDED PRECEDING) AS island
  FROM marked),
active AS (SELECT runner_id, min(shift_start) AS a, max(shift_end) AS b FROM numbered GROUP BY runner_id, island)
"""

RUNNER_UTILISATION_SQL = with_clean_tables(
    _ACTIVE_CTES + """,
hours AS (SELECT runner_id, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS h FROM active GROUP BY 1),
picked AS (
  SELECT d.runner_id, d.distance, EXISTS (
    SELECT 1 FROM active s WHERE s.runner_id = d.runner_id AND d.pickup_time >= s.a AND d.pickup_time < s.b) AS on_shift
  FROM deliveries d WHERE d.pickup_time IS NOT NULL),
work AS (
  SELECT runner_id, count(*) FILTER (WHERE on_shift) AS n, count(*) FILTER (WHERE NOT on_shift) AS off,
         CAST(sum(CAST(distance AS DECIMAL(38,10))) FILTER (WHERE on_shift) AS DOUBLE) AS km
  FROM picked GROUP BY 1)
SELECT r.runner_id, coalesce(h, 0)::DOUBLE AS active_hours, coalesce(n, 0) AS deliveries, coalesce(km, 0)::DOUBLE AS distance_km,
       coalesce(off, 0) AS off_shift_deliveries, coalesce(n, 0) / h AS deliveries_per_hour, coalesce(km, 0) / h AS km_per_hour
FROM (SELECT DISTINCT runner_id FROM runners) r LEFT JOIN hours USING (runner_id) LEFT JOIN work USING (runner_id)
"""
)
SHIFT_COVERAGE_SQL = with_clean_tables(
    _ACTIVE_CTES + """,
cut AS (
  SELECT a, b, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS h FROM active),
hours AS (
  SELECT h, sum(epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h))) / 3.6e9 AS runner_hours
  FROM cut WHERE b > h GROUP BY 1),
placed AS (SELECT date_trunc('hour', order_start) AS h, count(*) AS orders FROM starts WHERE order_id IS NOT NULL GROUP BY 1)
SELECT h AS hour_start, coalesce(runner_hours, 0)::DOUBLE AS runner_hours, coalesce(orders, 0) AS orders,
       coalesce(orders, 0) / runner_hours AS orders_per_runner_hour
FROM hours FULL JOIN placed USING (h)
"""
)

KITCHEN_BACKLOG_SQL = with_clean_tables(
    """,
line_counts AS (SELECT order_id, count(*) AS pizzas FROM lines GROUP BY 1),
prep AS (
  SELECT s.order_start AS a, d.pickup_time AS b, c.pizzas
  FROM deliveries d JOIN starts s ON d.order_id = s.order_id JOIN line_counts c ON c.order_id = d.order_id
  WHERE d.pickup_time > s.order_start),
cut AS (SELECT *, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS h FROM prep),
pieces AS (SELECT h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b, pizzas FROM cut WHERE b > h),
moments AS (
  SELECT x.h, x.a, count(*) AS orders, sum(y.pizzas) AS pizzas
  FROM (SELECT DISTINCT h, a FROM pieces) x JOIN pieces y ON x.h = y.h AND y.a <= x.a AND y.b > x.a GROUP BY 1, 2)
SELECT h AS hour_start, max(orders) AS peak_orders, max(pizzas) AS peak_pizzas FROM moments GROUP BY 1
"""
)
