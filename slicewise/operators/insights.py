"""Business reports built on the clean layer: scorecards, profiles, cohorts, rankings.

Each report aggregates at the grain it names (runner, customer, day, week,
menu item) with hash aggregation and map-side combining; order-level measures
are reduced to order grain before they meet line-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.ranking import with_rank
from slicewise.functions.text import normalised_reason
from slicewise.functions.times import exact_seconds_between
from slicewise.operators.cleaning import CLEAN_CTES, join_order_facts, not_cancelled, picked_up, timed, with_clean_tables
from slicewise.operators.orders import day_name, has_change
from slicewise.operators.pricing import DEFAULT_RATE_PER_KM, order_revenue, priced_lines
from slicewise.operators.runners import (
    EXACT,
    exact_mean,
    prep_time_by_order,
    seconds_between,
    success_pct,
    week_number,
)

DEFAULT_LATE_SECONDS = 1800
DEFAULT_TOP_CUSTOMERS = 10


def _exact_sum(col) -> "F.Column":
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT)).cast("double")


def runner_scorecard(runners, deliveries, starts, ratings, rate_per_km=DEFAULT_RATE_PER_KM) -> DataFrame:
    lag = seconds_between("order_start", "pickup_time")
    d = join_order_facts(deliveries, starts.select("order_id", "order_start"), "left")
    per_runner = d.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count_if(picked_up()).alias("picked_up_orders"),
        F.count_if(not_cancelled()).alias("successful_orders"),
        F.avg(F.when(picked_up() & F.col("order_start").isNotNull(), lag)).alias("avg_lag_seconds"),
        exact_mean(F.when(timed(), F.col("distance") / F.col("duration"))).alias("avg_speed"),
        F.sum(F.when(not_cancelled(), F.col("distance").cast(EXACT))).alias("km"),
    )
    rated = ratings.where(F.col("rating").isNotNull()).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("ratings_count"), F.avg("rating").alias("avg_rating")
    )
    joined = runners.select("runner_id", "registration_date").join(per_runner, "runner_id", "left").join(
        rated, "runner_id", "left"
    )
    km = F.coalesce(F.col("km"), F.lit(0)).cast("double")
    assigned = F.coalesce(F.col("assigned_orders"), F.lit(0))
    return joined.select(
        "runner_id",
        "registration_date",
        assigned.alias("assigned_orders"),
        F.coalesce("picked_up_orders", F.lit(0)).alias("picked_up_orders"),
        F.coalesce("successful_orders", F.lit(0)).alias("successful_orders"),
        F.when(assigned > 0, success_pct(F.col("successful_orders"), F.col("assigned_orders"))).alias("success_pct"),
        "avg_lag_seconds",
        "avg_speed",
        km.alias("total_distance_km"),
        (F.lit(rate_per_km) * km).alias("payout"),
        F.coalesce("ratings_count", F.lit(0)).alias("ratings_count"),
        "avg_rating",
    )


def customer_spend(lines, deliveries, menu) -> DataFrame:
    """Spend per customer over priced lines, valued with extras."""
    return (
        priced_lines(lines, deliveries, menu)
        .groupBy("customer_id")
        .agg(F.sum(F.col("price") + F.col("extras_fee")).alias("spend"))
    )


def customer_profile(lines, deliveries, menu, ratings) -> DataFrame:
    per_line = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if(has_change()).alias("pizzas_with_change"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
    ok_orders = (
        lines.where(F.col("order_id").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
        .join(deliveries.where(not_cancelled()).select("order_id"), "order_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("successful_orders"))
    )
    spend = customer_spend(lines, deliveries, menu)
    given = ratings.where(F.col("rating").isNotNull()).groupBy("customer_id").agg(
        F.avg("rating").alias("avg_rating_given")
    )
    joined = (
        per_line.join(ok_orders, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .join(given, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "orders",
        "pizzas",
        "pizzas_with_change",
        F.coalesce("successful_orders", F.lit(0)).alias("successful_orders"),
        F.coalesce("spend", F.lit(0)).cast("double").alias("spend"),
        "first_order_time",
        "last_order_time",
        "avg_rating_given",
    )


def daily_operations_summary(lines, deliveries, starts, menu, rate_per_km=DEFAULT_RATE_PER_KM) -> DataFrame:
    # Lines of an order count on the order's day; lines without an order on their own.
    order_lines = starts.select(F.to_date("order_start").alias("order_date"), F.col("line_count").alias("n"))
    loose_lines = lines.where(F.col("order_id").isNull()).select(
        F.to_date("order_time").alias("order_date"), F.lit(1).cast("long").alias("n")
    )
    pizzas = order_lines.unionByName(loose_lines).groupBy("order_date").agg(F.sum("n").alias("pizzas"))
    orders = (
        starts.select("order_id", F.to_date("order_start").alias("order_date"))
        .join(deliveries.select("order_id", "pickup_time", "cancellation"), "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(picked_up()).alias("picked_up_orders"),
            F.count_if(F.col("cancellation").isNotNull()).alias("cancelled_orders"),
        )
    )
    money = (
        order_revenue(lines, deliveries, menu)
        .join(starts.select("order_id", F.to_date("order_start").alias("order_date")), "order_id")
        .groupBy("order_date")
        .agg(F.sum("base_revenue").alias("revenue"), F.sum(F.col("distance").cast(EXACT)).alias("km"))
    )
    joined = pizzas.join(orders, "order_date", "left").join(money, "order_date", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    pay = F.lit(rate_per_km) * F.coalesce(F.col("km"), F.lit(0)).cast("double")
    return joined.select(
        "order_date",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "pizzas",
        F.coalesce("picked_up_orders", F.lit(0)).alias("picked_up_orders"),
        F.coalesce("cancelled_orders", F.lit(0)).alias("cancelled_orders"),
        revenue.alias("revenue"),
        pay.alias("runner_pay"),
        (revenue - pay).alias("profit"),
    )


def pizza_profitability(lines, deliveries, menu) -> DataFrame:
    return (
        priced_lines(lines, deliveries, menu)
        .groupBy("pizza_name")
        .agg(
            F.count(F.lit(1)).alias("pizzas_sold"),
            F.sum("price").cast("double").alias("base_revenue"),
            F.sum(F.size("extras")).cast("long").alias("extras_added"),
            F.sum("extras_fee").cast("double").alias("extras_revenue"),
            F.sum(F.size("exclusions")).cast("long").alias("exclusions_made"),
        )
    )


def cancellation_breakdown(deliveries) -> DataFrame:
    w = Window.partitionBy("runner_id")
    per_reason = (
        deliveries.groupBy("runner_id", normalised_reason("cancellation").alias("reason"))
        .agg(F.count(F.lit(1)).alias("cancelled_orders"))
        .withColumn("runner_orders", F.sum("cancelled_orders").over(w))
    )
    return per_reason.where(F.col("reason").isNotNull()).select(
        "runner_id",
        "reason",
        "cancelled_orders",
        (F.lit(100.0) * F.col("cancelled_orders") / F.col("runner_orders")).alias("share_pct"),
    )


def week_start(ts) -> "F.Column":
    """Monday on or before the timestamp's date (computed on the date, zone-free)."""
    d = F.to_date(F.col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def runner_weekly_payouts(deliveries, rate_per_km=DEFAULT_RATE_PER_KM) -> DataFrame:
    paid = deliveries.where(not_cancelled() & picked_up() & F.col("runner_id").isNotNull())
    return (
        paid.groupBy("runner_id", week_start("pickup_time").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), _exact_sum("distance").alias("distance_km"))
        .withColumn("payout", F.lit(rate_per_km) * F.col("distance_km"))
    )


def payout_corrections(logged, deliveries, rate_per_km=DEFAULT_RATE_PER_KM) -> DataFrame:
    """What weekly payouts change by: ``logged`` deliveries were paid, the corrected ones are owed."""
    paid = runner_weekly_payouts(logged, rate_per_km).select("runner_id", "week_start", F.col("payout").alias("paid"))
    owed = runner_weekly_payouts(deliveries, rate_per_km).select("runner_id", "week_start", F.col("payout").alias("owed"))
    both = owed.join(paid, ["runner_id", "week_start"], "full").select(
        "runner_id", "week_start", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("paid", "owed"))
    )
    return both.withColumn("difference", F.round(F.col("owed") - F.col("paid"), 6)).where(F.abs("difference") >= 0.005)


def runner_speed_trend(deliveries) -> DataFrame:
    """Mean speed of each runner and its least-squares slope per day, in km per minute."""
    rows = deliveries.where(timed() & picked_up() & F.col("runner_id").isNotNull())
    speed = F.col("distance") / F.col("duration")
    day = exact_seconds_between(F.lit("2021-01-01").cast("timestamp_ntz"), "pickup_time").cast("double") / 86400
    return rows.groupBy("runner_id").agg(
        F.count("*").alias("timed_deliveries"),
        F.avg(speed).alias("avg_speed"),
        F.when(F.min("pickup_time") < F.max("pickup_time"), F.regr_slope(speed, day)).alias("speed_trend"),
    )


def customer_cohort_retention(lines) -> DataFrame:
    weeks = lines.select("customer_id", week_start("order_time").alias("week")).distinct()
    cohorts = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohorts, "customer_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_customers")


def runner_cohort_performance(runners, deliveries) -> DataFrame:
    r = runners.select("runner_id", "registration_date", week_number("registration_date").alias("week_no"))
    per_runner = deliveries.where(F.col("runner_id").isNotNull()).join(
        r.select("runner_id", "registration_date"), "runner_id"
    ).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(not_cancelled()).alias("successful"),
        F.count_if(picked_up() & (F.col("pickup_time").cast("date") < F.col("registration_date"))).alias("early"),
    )
    joined = r.join(per_runner, "runner_id", "left")
    agg = joined.groupBy("week_no").agg(
        F.count_distinct("runner_id").alias("runners"),
        F.coalesce(F.sum("assigned"), F.lit(0)).cast("long").alias("assigned_orders"),
        F.coalesce(F.sum("successful"), F.lit(0)).cast("long").alias("successful_orders"),
        F.coalesce(F.sum("early"), F.lit(0)).cast("long").alias("deliveries_before_signup"),
    )
    return agg.select(
        "week_no",
        "runners",
        "assigned_orders",
        "successful_orders",
        F.when(
            F.col("assigned_orders") > 0, success_pct(F.col("successful_orders"), F.col("assigned_orders"))
        ).alias("success_pct"),
        "deliveries_before_signup",
    )


def weekday_hour_heatmap(lines) -> DataFrame:
    return lines.groupBy(
        day_name("order_time").alias("day_of_week"), F.hour("order_time").alias("hour_part")
    ).agg(F.count(F.lit(1)).alias("no_of_pizzas"))


def prep_time_by_pizza_count(deliveries, starts) -> DataFrame:
    return (
        prep_time_by_order(deliveries, starts)
        .groupBy("no_of_pizzas")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("time_diff_seconds").alias("avg_prep_seconds"),
            F.min("time_diff_seconds").alias("min_prep_seconds"),
            F.max("time_diff_seconds").alias("max_prep_seconds"),
        )
    )


def late_pickups(deliveries, starts, threshold_seconds=DEFAULT_LATE_SECONDS) -> DataFrame:
    joined = join_order_facts(deliveries.where(picked_up()), starts)
    lag = seconds_between("order_start", "pickup_time")
    return joined.where(lag > threshold_seconds).select(
        "order_id",
        "runner_id",
        "customer_id",
        F.col("order_start").alias("order_time"),
        "pickup_time",
        lag.alias("lag_seconds"),
    )


# Fastest plausible delivery speed, km per minute.
MAX_KM_PER_MINUTE = 2.0


def implausible_deliveries(deliveries, starts) -> DataFrame:
    d = join_order_facts(deliveries, starts.select("order_id", "order_start"), "left")
    has_start = F.col("order_start").isNotNull()
    delivered = picked_up() & not_cancelled()
    flags = F.filter(
        F.array(
            F.when(has_start & timed() & (F.col("distance") / F.col("duration") > MAX_KM_PER_MINUTE), F.lit("too_fast")),
            F.when(has_start & (F.col("pickup_time") < F.col("order_start")), F.lit("pickup_before_order")),
            F.when(
                has_start & (F.col("pickup_time") > F.col("order_start") + F.make_dt_interval(F.lit(1))),
                F.lit("pickup_after_day"),
            ),
            F.when(delivered & (F.col("distance") == 0), F.lit("picked_up_no_distance")),
            F.when(delivered & (F.col("duration") == 0), F.lit("picked_up_no_duration")),
        ),
        lambda x: x.isNotNull(),
    )
    return d.select("order_id", "runner_id", flags.alias("flags")).where(F.size("flags") > 0)


def revenue_by_month(lines, deliveries, menu) -> DataFrame:
    return (
        priced_lines(lines, deliveries, menu)
        .groupBy(F.trunc(F.to_date("order_time"), "month").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("pizzas"),
            F.sum("price").cast("double").alias("base_revenue"),
            F.sum(F.col("price") + F.col("extras_fee")).cast("double").alias("total_revenue"),
        )
    )


def top_customers_by_spend(lines, deliveries, menu, top_n=DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """Customers ranked by spend; ranks up to ``top_n`` kept, ties at the cut included.

    The rank filter lets Spark apply its window group limit: each partition keeps
    only its own leaders before the single-partition ranking.
    """
    spend = customer_spend(lines, deliveries, menu).where(F.col("spend") > 0)
    ranked = spend.withColumn("spend_rank", F.rank().over(Window.orderBy(F.desc("spend"))))
    return ranked.where(F.col("spend_rank") <= top_n).select(
        "customer_id", F.col("spend").cast("double").alias("spend"), "spend_rank"
    )


def runner_speed_ranking(deliveries) -> DataFrame:
    speeds = deliveries.where(timed() & F.col("runner_id").isNotNull()).withColumn(
        "speed", F.col("distance") / F.col("duration")
    )
    per_runner = speeds.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("timed_deliveries"), exact_mean("speed").alias("avg_speed")
    )
    return with_rank(per_runner, "avg_speed", "speed_rank", descending=True)



RUNNER_SCORECARD_SQL = with_clean_tables(
    """,
per AS (
  SELECT d.runner_id, count(*) AS assigned, count(*) FILTER (WHERE d.pickup_time IS NOT NULL) AS picked,
         count(*) FILTER (WHERE d.cancellation IS NULL) AS ok,
         avg(epoch(d.pickup_time) - epoch(s.order_start)) FILTER (WHERE d.pickup_time IS NOT NULL
             AND s.order_start IS NOT NULL) AS lag,
         CAST(sum(CASE WHEN d.duration != 0 THEN CAST(d.distance / d.duration AS DECIMAL(38,10)) END) AS DOUBLE)
           / count(*) FILTER (WHERE d.duration != 0) AS speed,
         sum(CAST(d.distance AS DECIMAL(38,10))) FILTER (WHERE d.cancellation IS NULL) AS km
  FROM deliveries d LEFT JOIN starts s ON d.order_id = s.order_id GROUP BY d.runner_id
),
rt AS (SELECT runner_id, count(*) AS n, avg(rating) AS r FROM runner_rating
       WHERE rating IS NOT NULL GROUP BY runner_id)
SELECT u.runner_id, u.registration_date, coalesce(p.assigned, 0) AS assigned_orders,
       coalesce(p.picked, 0) AS picked_up_orders, coalesce(p.ok, 0) AS successful_orders,
       CASE WHEN p.assigned > 0 THEN CAST(100 AS DOUBLE) * p.ok / p.assigned END AS success_pct,
       p.lag AS avg_lag_seconds, p.speed AS avg_speed,
       CAST(coalesce(p.km, 0) AS DOUBLE) AS total_distance_km,
       0.3::DOUBLE * CAST(coalesce(p.km, 0) AS DOUBLE) AS payout,
       coalesce(rt.n, 0) AS ratings_count, rt.r AS avg_rating
FROM runners u LEFT JOIN per p ON u.runner_id = p.runner_id LEFT JOIN rt ON u.runner_id = rt.runner_id
"""
)

_PRICED_LINES = """,
priced AS (
  SELECT l.*, m.pizza_name, CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END AS price,
         len(l.extras) AS n_extras, len(l.exclusions) AS n_exclusions
  FROM lines l JOIN menu m ON l.pizza_id = m.pizza_id
  WHERE l.order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
)
"""

CUSTOMER_PROFILE_SQL = with_clean_tables(
    _PRICED_LINES
    + """,
spend AS (SELECT customer_id, sum(price + n_extras) AS spend FROM priced GROUP BY customer_id),
okc AS (SELECT c.customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, order_id FROM lines
        WHERE order_id IS NOT NULL) c JOIN deliveries d ON c.order_id = d.order_id
        WHERE d.cancellation IS NULL GROUP BY c.customer_id),
given AS (SELECT customer_id, avg(rating) AS r FROM runner_rating WHERE rating IS NOT NULL GROUP BY customer_id),
base AS (SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS pizzas,
         count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS pizzas_with_change,
         min(order_time) AS first_order_time, max(order_time) AS last_order_time
         FROM lines GROUP BY customer_id)
SELECT b.customer_id, b.orders, b.pizzas, b.pizzas_with_change, coalesce(okc.n, 0) AS successful_orders,
       CAST(coalesce(spend.spend, 0) AS DOUBLE) AS spend, b.first_order_time, b.last_order_time,
       given.r AS avg_rating_given
FROM base b LEFT JOIN okc ON b.customer_id = okc.customer_id
LEFT JOIN spend ON b.customer_id = spend.customer_id LEFT JOIN given ON b.customer_id = given.customer_id
"""
)

DAILY_OPERATIONS_SUMMARY_SQL = with_clean_tables(
    _PRICED_LINES
    + """,
od AS (SELECT s.order_id, CAST(s.order_start AS DATE) AS order_date, s.line_count FROM starts s),
pz AS (SELECT order_date, sum(n) AS pizzas FROM (
         SELECT order_date, line_count AS n FROM od
         UNION ALL SELECT CAST(order_time AS DATE), 1 FROM lines WHERE order_id IS NULL) GROUP BY order_date),
oc AS (SELECT od.order_date, count(*) AS orders,
              count(*) FILTER (WHERE d.pickup_time IS NOT NULL) AS picked,
              count(*) FILTER (WHERE d.cancellation IS NOT NULL) AS cancelled
       FROM od LEFT JOIN deliveries d ON od.order_id = d.order_id GROUP BY od.order_date),
po AS (SELECT order_id, sum(price) AS rev FROM priced GROUP BY order_id),
mo AS (SELECT od.order_date, sum(po.rev) AS rev, sum(CAST(d.distance AS DECIMAL(38,10))) AS km
       FROM po JOIN deliveries d ON po.order_id = d.order_id JOIN od ON po.order_id = od.order_id
       GROUP BY od.order_date)
SELECT pz.order_date, coalesce(oc.orders, 0) AS orders, pz.pizzas,
       coalesce(oc.picked, 0) AS picked_up_orders, coalesce(oc.cancelled, 0) AS cancelled_orders,
       CAST(coalesce(mo.rev, 0) AS DOUBLE) AS revenue,
       0.3::DOUBLE * CAST(coalesce(mo.km, 0) AS DOUBLE) AS runner_pay,
       CAST(coalesce(mo.rev, 0) AS DOUBLE) - 0.3::DOUBLE * CAST(coalesce(mo.km, 0) AS DOUBLE) AS profit
FROM pz LEFT JOIN oc ON pz.order_date = oc.order_date LEFT JOIN mo ON pz.order_date = mo.order_date
"""
)

PIZZA_PROFITABILITY_SQL = with_clean_tables(
    _PRICED_LINES
    + """
SELECT pizza_name, count(*) AS pizzas_sold, CAST(sum(price) AS DOUBLE) AS base_revenue,
       CAST(sum(n_extras) AS BIGINT) AS extras_added, CAST(sum(n_extras) AS DOUBLE) AS extras_revenue,
       CAST(sum(n_exclusions) AS BIGINT) AS exclusions_made
FROM priced GROUP BY pizza_name
"""
)

CANCELLATION_BREAKDOWN_SQL = with_clean_tables(
    """
SELECT runner_id, reason, cancelled_orders, share_pct FROM (
  SELECT runner_id, reason, count(*) AS cancelled_orders,
         CAST(100 AS DOUBLE) * count(*) / sum(count(*)) OVER (PARTITION BY runner_id) AS share_pct
  FROM (SELECT runner_id, trim(regexp_replace(lower(cancellation), '\\s+', ' ', 'g')) AS reason FROM deliveries)
  GROUP BY runner_id, reason)
WHERE reason IS NOT NULL
"""
)

RUNNER_WEEKLY_PAYOUTS_SQL = with_clean_tables(
    """
SELECT runner_id, CAST(date_trunc('week', pickup_time) AS DATE) AS week_start, count(*) AS deliveries,
       CAST(sum(CAST(distance AS DECIMAL(38,10))) AS DOUBLE) AS distance_km,
       0.3::DOUBLE * CAST(sum(CAST(distance AS DECIMAL(38,10))) AS DOUBLE) AS payout
FROM deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND runner_id IS NOT NULL
GROUP BY 1, 2
"""
)

CUSTOMER_COHORT_RETENTION_SQL = with_clean_tables(
    """,
wk AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_time) AS DATE) AS week FROM lines),
co AS (SELECT customer_id, min(week) AS cohort_week FROM wk GROUP BY customer_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM co GROUP BY cohort_week)
SELECT co.cohort_week, CAST(datediff('day', co.cohort_week, wk.week) / 7 AS INTEGER) AS week_offset,
       any_value(sz.cohort_size) AS cohort_size, count(*) AS active_customers
FROM wk JOIN co ON wk.customer_id = co.customer_id JOIN sz ON co.cohort_week = sz.cohort_week
GROUP BY 1, 2
"""
)

RUNNER_COHORT_PERFORMANCE_SQL = with_clean_tables(
    """,
r AS (SELECT runner_id, registration_date,
             CAST(floor(datediff('day', DATE '2021-01-01', registration_date) / 7) AS INTEGER) AS week_no
      FROM runners),
per AS (SELECT d.runner_id, count(*) AS assigned, count(*) FILTER (WHERE d.cancellation IS NULL) AS ok,
               count(*) FILTER (WHERE d.pickup_time IS NOT NULL
                                AND CAST(d.pickup_time AS DATE) < r.registration_date) AS early
        FROM deliveries d JOIN r ON d.runner_id = r.runner_id GROUP BY d.runner_id)
SELECT week_no, count(DISTINCT r.runner_id) AS runners,
       CAST(coalesce(sum(per.assigned), 0) AS BIGINT) AS assigned_orders,
       CAST(coalesce(sum(per.ok), 0) AS BIGINT) AS successful_orders,
       CASE WHEN coalesce(sum(per.assigned), 0) > 0
            THEN CAST(100 AS DOUBLE) * sum(per.ok) / sum(per.assigned) END AS success_pct,
       CAST(coalesce(sum(per.early), 0) AS BIGINT) AS deliveries_before_signup
FROM r LEFT JOIN per ON r.runner_id = per.runner_id GROUP BY week_no
"""
)

WEEKDAY_HOUR_HEATMAP_SQL = with_clean_tables(
    "SELECT dayname(order_time) AS day_of_week, CAST(hour(order_time) AS INTEGER) AS hour_part, "
    "count(*) AS no_of_pizzas FROM lines GROUP BY 1, 2"
)

PREP_TIME_BY_PIZZA_COUNT_SQL = with_clean_tables(
    """
SELECT s.line_count AS no_of_pizzas, count(*) AS orders,
       avg(epoch(d.pickup_time) - epoch(s.order_start)) AS avg_prep_seconds,
       CAST(min(epoch(d.pickup_time) - epoch(s.order_start)) AS BIGINT) AS min_prep_seconds,
       CAST(max(epoch(d.pickup_time) - epoch(s.order_start)) AS BIGINT) AS max_prep_seconds
FROM deliveries d JOIN starts s ON d.order_id = s.order_id
WHERE d.pickup_time IS NOT NULL GROUP BY s.line_count
"""
)

LATE_PICKUPS_SQL = with_clean_tables(
    """
SELECT d.order_id, d.runner_id, s.customer_id, s.order_start AS order_time, d.pickup_time,
       CAST(epoch(d.pickup_time) - epoch(s.order_start) AS BIGINT) AS lag_seconds
FROM deliveries d JOIN starts s ON d.order_id = s.order_id
WHERE d.pickup_time IS NOT NULL AND epoch(d.pickup_time) - epoch(s.order_start) > 1800
"""
)

IMPLAUSIBLE_DELIVERIES_SQL = with_clean_tables(
    """
SELECT * FROM (
  SELECT d.order_id, d.runner_id, list_filter([
    CASE WHEN s.order_start IS NOT NULL AND d.duration != 0 AND d.distance / d.duration > 2 THEN 'too_fast' END,
    CASE WHEN s.order_start IS NOT NULL AND d.pickup_time < s.order_start THEN 'pickup_before_order' END,
    CASE WHEN s.order_start IS NOT NULL AND d.pickup_time > s.order_start + INTERVAL 24 HOURS
         THEN 'pickup_after_day' END,
    CASE WHEN d.pickup_time IS NOT NULL AND d.cancellation IS NULL AND d.distance = 0
         THEN 'picked_up_no_distance' END,
    CASE WHEN d.pickup_time IS NOT NULL AND d.cancellation IS NULL AND d.duration = 0
         THEN 'picked_up_no_duration' END], lambda x: x IS NOT NULL) AS flags
  FROM deliveries d LEFT JOIN starts s ON d.order_id = s.order_id)
WHERE len(flags) > 0
"""
)

REVENUE_BY_MONTH_SQL = with_clean_tables(
    _PRICED_LINES
    + """
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       count(*) AS pizzas, CAST(sum(price) AS DOUBLE) AS base_revenue,
       CAST(sum(price + n_extras) AS DOUBLE) AS total_revenue
FROM priced GROUP BY 1
"""
)

TOP_CUSTOMERS_BY_SPEND_SQL = with_clean_tables(
    _PRICED_LINES
    + """
SELECT * FROM (
  SELECT customer_id, CAST(spend AS DOUBLE) AS spend,
         CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank
  FROM (SELECT customer_id, sum(price + n_extras) AS spend FROM priced GROUP BY customer_id)
  WHERE spend > 0)
WHERE spend_rank <= 10
"""
)

RUNNER_SPEED_RANKING_SQL = with_clean_tables(
    """
SELECT runner_id, timed_deliveries, avg_speed,
       CAST(rank() OVER (ORDER BY avg_speed DESC) AS INTEGER) AS speed_rank
FROM (SELECT runner_id, count(*) AS timed_deliveries,
             CAST(sum(CAST(distance / duration AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_speed
      FROM deliveries WHERE duration != 0 AND runner_id IS NOT NULL GROUP BY runner_id)
"""
)


FUNNEL_STAGES = ("placed", "in_delivery_log", "picked_up", "delivered", "rated")


def order_funnel(starts, deliveries, ratings) -> DataFrame:
    """Orders reaching each stage, from placed to rated, with the share of placed orders.

    Orders are lines' order ids; *delivered* means picked up and not cancelled;
    *rated* means at least one rating row.  Built at order grain with two left
    joins on ``order_id`` and one aggregation.
    """
    rated = ratings.select("order_id").distinct().withColumn("_rated", F.lit(True))
    orders = (
        starts.select("order_id")
        .join(deliveries.select("order_id", "pickup_time", "cancellation", F.lit(True).alias("_logged")), "order_id", "left")
        .join(rated, "order_id", "left")
    )
    counts = orders.agg(
        F.count(F.lit(1)).alias("placed"),
        F.count_if(F.col("_logged").isNotNull()).alias("in_delivery_log"),
        F.count_if(picked_up()).alias("picked_up"),
        F.count_if(picked_up() & F.col("_logged").isNotNull() & not_cancelled()).alias("delivered"),
        F.count_if(F.col("_rated").isNotNull()).alias("rated"),
    )
    stages = F.array(
        *[F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"), F.col(s).alias("orders")) for i, s in enumerate(FUNNEL_STAGES)]
    )
    return counts.select(F.col("placed").alias("_placed"), F.inline(stages)).select(
        "step", "stage", "orders", (F.lit(100.0) * F.col("orders") / F.col("_placed")).alias("pct_of_placed")
    )


DEFAULT_CHURN_WEEKS = 8


def customer_churn(lines, weeks: int = DEFAULT_CHURN_WEEKS) -> DataFrame:
    """Customers with no order in the last ``weeks`` weeks before the data's last order day.

    The reference day is one scalar aggregate; the per-customer summary is a
    hash aggregation, so a very large account is combined map-side.
    """
    last_day = lines.agg(F.max(F.to_date("order_time"))).first()[0]
    if last_day is None:
        return lines.sparkSession.createDataFrame(
            [], "customer_id bigint, orders bigint, pizzas bigint, last_order_date date, days_silent int"
        )
    per_customer = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("pizzas"),
        F.max(F.to_date("order_time")).alias("last_order_date"),
    )
    silent = F.datediff(F.lit(last_day), F.col("last_order_date"))
    return per_customer.withColumn("days_silent", silent).where(F.col("days_silent") > 7 * weeks)


ORDER_FUNNEL_SQL = with_clean_tables(
    """,
o AS (
  SELECT s.order_id, d.order_id IS NOT NULL AS logged, d.pickup_time, d.cancellation,
         s.order_id IN (SELECT order_id FROM runner_rating) AS is_rated
  FROM starts s LEFT JOIN deliveries d ON s.order_id = d.order_id
),
c AS (
  SELECT count(*) AS placed, count(*) FILTER (WHERE logged) AS in_delivery_log,
         count(*) FILTER (WHERE pickup_time IS NOT NULL) AS picked_up,
         count(*) FILTER (WHERE pickup_time IS NOT NULL AND logged AND cancellation IS NULL) AS delivered,
         count(*) FILTER (WHERE is_rated) AS rated
  FROM o
)
SELECT 1 AS step, 'placed' AS stage, placed AS orders, CAST(100 AS DOUBLE) * placed / placed AS pct_of_placed FROM c
UNION ALL SELECT 2, 'in_delivery_log', in_delivery_log, CAST(100 AS DOUBLE) * in_delivery_log / placed FROM c
UNION ALL SELECT 3, 'picked_up', picked_up, CAST(100 AS DOUBLE) * picked_up / placed FROM c
UNION ALL SELECT 4, 'delivered', delivered, CAST(100 AS DOUBLE) * delivered / placed FROM c
UNION ALL SELECT 5, 'rated', rated, CAST(100 AS DOUBLE) * rated / placed FROM c
"""
)

CUSTOMER_CHURN_SQL = """
WITH last AS (SELECT max(CAST(order_time AS DATE)) AS d FROM customer_orders),
per AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS pizzas,
         max(CAST(order_time AS DATE)) AS last_order_date
  FROM customer_orders GROUP BY customer_id
)
SELECT per.customer_id, per.orders, per.pizzas, per.last_order_date,
       CAST(datediff('day', per.last_order_date, last.d) AS INTEGER) AS days_silent
FROM per, last WHERE datediff('day', per.last_order_date, last.d) > 56
"""

# The clean deliveries as they were before any correction.
_LOGGED_CTES = CLEAN_CTES.replace("FROM runner_orders r LEFT JOIN fx_order w ON r.order_id = w.order_id",
                                  "FROM runner_orders r LEFT JOIN fx_order w ON false")
_PAYOUT = """
SELECT runner_id, CAST(date_trunc('week', pickup_time) AS DATE) AS week_start,
       0.3::DOUBLE * CAST(sum(CAST(distance AS DECIMAL(38,10))) AS DOUBLE) AS payout
FROM deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND runner_id IS NOT NULL GROUP BY 1, 2
"""
PAYOUT_CORRECTIONS_SQL = f"""
SELECT runner_id, week_start, coalesce(p.payout, 0)::DOUBLE AS paid, coalesce(o.payout, 0)::DOUBLE AS owed,
       round(coalesce(o.payout, 0) - coalesce(p.payout, 0), 6) AS difference
FROM (WITH {CLEAN_CTES} {_PAYOUT}) o FULL JOIN (WITH {_LOGGED_CTES} {_PAYOUT}) p USING (runner_id, week_start)
WHERE abs(coalesce(o.payout, 0) - coalesce(p.payout, 0)) >= 0.005
"""

RUNNER_SPEED_TREND_SQL = with_clean_tables(
    """
SELECT runner_id, count(*) AS timed_deliveries, avg(distance / duration) AS avg_speed,
       CASE WHEN min(pickup_time) < max(pickup_time) THEN
         regr_slope(distance / duration, (epoch_us(pickup_time) - epoch_us(TIMESTAMP '2022-01-01')) / 86400e6) END AS speed_trend
FROM deliveries WHERE duration != 0 AND pickup_time IS NOT NULL AND runner_id IS NOT NULL GROUP BY 1
"""
)
