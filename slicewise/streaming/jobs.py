"""Streaming jobs over the raw tables read as streams of files.

Each job takes ``(spark, source_dir)``: it processes every file available now
(resuming from its checkpoint), then returns the current result table.  No job
uses a watermark: late rows, even years late, are never dropped, and every
result equals the batch computation over the same rows whatever their arrival
order.  State is kept in Spark's state store (RocksDB when configured) and
results in changelog tables, both under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewise.functions.lookup import MAX_BROADCAST_ROWS, bounded_broadcast
from slicewise.operators import cleaning, ingredients
from slicewise.operators.ingredients import effective_names
from slicewise.operators.orders import named_lines
from slicewise.operators.runners import exact_mean
from slicewise.plans.workload import Workload
from slicewise.sources.storage import write_table
from slicewise.streaming.runtime import (
    DEFAULT_MAX_FILES_PER_TRIGGER,
    changelog_sink,
    latest_by_key,
    read_batches,
    run_available,
    stream_dir,
    stream_source,
    write_batch,
)


# Pizzas and orders per hour
HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, order_id bigint, pizzas bigint"


def stream_hourly_volume(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Per hour window: lines and distinct orders.

    State is one counter per (hour, order) so that distinct orders stay exact
    when lines of one order arrive in different batches.
    """
    base = stream_dir(spark, source_dir, "hourly_volume")
    lines = stream_source(spark, source_dir, "customer_orders", max_files)
    per_order = lines.groupBy(F.window("order_time", "1 hour").alias("w"), "order_id").agg(
        F.count(F.lit(1)).alias("pizzas")
    )
    run_available(
        per_order.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_id", "pizzas"
        ),
        f"{base}/checkpoint",
        changelog_sink(f"{base}/changelog"),
    )
    current = latest_by_key(spark, f"{base}/changelog", HOURLY_SCHEMA, ["window_start", "window_end", "order_id"])
    return current.groupBy("window_start", "window_end").agg(
        F.sum("pizzas").alias("pizzas"), F.count("order_id").alias("orders")
    )


# Rating submissions
RATING_WINNER_SCHEMA = (
    "order_id bigint, best struct<submitted_at:timestamp_ntz,submission_id:bigint,runner_id:bigint,"
    "customer_id:bigint,rating:int>"
)
QUARANTINE_SCHEMA = (
    "submission_id bigint, order_id bigint, rating int, submitted_at timestamp_ntz, reasons array<string>"
)


def _flag_known(df: DataFrame, ref: DataFrame, key: str, flag: str, dimension: bool = True) -> DataFrame:
    ids = ref.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{flag}")).distinct()
    if dimension:
        ids = bounded_broadcast(ids)
    joined = df.join(ids, F.col(key) == F.col(f"_{flag}"), "left")
    return joined.withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")


def rating_reasons(submissions: DataFrame, runners: DataFrame, log: DataFrame) -> DataFrame:
    """Submissions with the list of rules each one breaks (empty when valid)."""
    with_orders = _flag_known(submissions, log, "order_id", "order_known", dimension=False)
    checked = _flag_known(with_orders, runners, "runner_id", "runner_known")
    reasons = F.filter(
        F.array(
            F.when(~F.col("order_known"), F.lit("order_missing")),
            F.when(F.col("runner_id").isNotNull() & ~F.col("runner_known"), F.lit("runner_unknown")),
            F.when(F.col("customer_id").isNull(), F.lit("customer_missing")),
            F.when(F.col("rating").isNull(), F.lit("rating_missing")),
            F.when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), F.lit("rating_out_of_range")),
        ),
        lambda x: x.isNotNull(),
    )
    return checked.withColumn("reasons", reasons)


def _run_rating_stream(spark: SparkSession, source_dir: str, max_files: int) -> str:
    w = Workload(spark, source_dir)
    base = stream_dir(spark, source_dir, "ratings")
    subs = stream_source(spark, source_dir, "rating_submissions", max_files)
    checked = rating_reasons(subs, w.runners, w.raw("runner_orders"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        earlier = read_batches(spark, f"{base}/quarantine", QUARANTINE_SCHEMA, before=batch_id).select("submission_id")
        invalid = (
            batch.where(F.size("reasons") > 0)
            .select("submission_id", "order_id", "rating", "submitted_at", "reasons")
            .dropDuplicates(["submission_id"])
            .join(earlier, "submission_id", "left_anti")
        )
        write_batch(invalid, f"{base}/quarantine", batch_id)
        winners = batch.where(F.size("reasons") == 0).groupBy("order_id").agg(
            F.max(F.struct("submitted_at", "submission_id", "runner_id", "customer_id", "rating")).alias("best")
        )
        write_batch(winners, f"{base}/winners", batch_id)
        batch.unpersist()

    run_available(checked, f"{base}/checkpoint", handle, output_mode="append")
    return base


def stream_rating_ingest(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Current rating per order: the valid submission with the latest time, then id."""
    base = _run_rating_stream(spark, source_dir, max_files)
    winners = read_batches(spark, f"{base}/winners", RATING_WINNER_SCHEMA)
    current = winners.groupBy("order_id").agg(F.max("best").alias("best"))
    return current.select(
        "order_id",
        F.col("best.submission_id").alias("submission_id"),
        F.col("best.runner_id").alias("runner_id"),
        F.col("best.customer_id").alias("customer_id"),
        F.col("best.rating").alias("rating"),
        F.col("best.submitted_at").alias("submitted_at"),
    )


def stream_rating_quarantine(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Invalid submissions set aside by the rating stream, once each, with reasons."""
    base = _run_rating_stream(spark, source_dir, max_files)
    return read_batches(spark, f"{base}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# Delivery corrections
DELIVERY_SCHEMA = (
    "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance double, duration double, "
    "cancellation string"
)

#: Batches of more orders than this are dealt out over enough tasks for none to hold more than ORDERS_PER_TASK.
LARGE_BATCH_ORDERS, ORDERS_PER_TASK = 1_000_000, 250_000

#: The ids of a large batch's orders are divided into about this many blocks at most.
ID_BLOCKS = 10_000


def _dealt_out(orders: DataFrame) -> DataFrame:
    """The touched ``orders``, ready to be joined with the tables: in large batches tasks become more, not larger."""
    count = orders.count()
    if count <= LARGE_BATCH_ORDERS:
        return bounded_broadcast(orders)
    usual = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return orders.repartition(max(usual, -(-count // ORDERS_PER_TASK)), "order_id")


def _touched_rows(orders: DataFrame, log: DataFrame, fixes: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """The log rows of the touched ``orders``, and at least all corrections and lines of these orders.

    Orders too many to be sent to every task are known there by their blocks of neighbouring ids, so that
    rows far from them are left out before anything is moved. Joining the corrections and lines to the log
    rows leaves out the rest, so these two can be grouped by order before they are moved.
    """
    touched = _dealt_out(orders)
    count, low, high = orders.agg(F.count("*"), F.min("order_id"), F.max("order_id")).first()
    if count <= min(MAX_BROADCAST_ROWS, LARGE_BATCH_ORDERS):
        return [df.join(touched, "order_id", "left_semi") for df in (log, fixes, lines)]
    block = F.expr(f"order_id div {(high - low) // ID_BLOCKS + 1}")
    blocks = F.broadcast(orders.select(block.alias("block")).distinct())
    log, fixes, lines = (df.join(blocks, block == F.col("block"), "left_semi") for df in (log, fixes, lines))
    tasks = -(-count // ORDERS_PER_TASK)
    if tasks > int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        fixes, lines = (df.repartition(tasks, "order_id") for df in (fixes, lines))  # as the touched orders are
    return [log.join(touched, "order_id", "left_semi"), fixes, lines]


def _current_deliveries(spark: SparkSession, source_dir: str, max_files: int) -> DataFrame:
    """Clean deliveries with ``order_start``, kept up to date as log rows, corrections and lines stream in.

    Each batch recomputes the orders that its rows touch, from the tables as they stand, and
    upserts them. A replayed batch gives the same rows or newer ones.
    """
    base = stream_dir(spark, source_dir, "deliveries")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("order_id IS NOT NULL").distinct(), f"{base}/touched", batch_id)
        touched = read_batches(spark, f"{base}/touched", "order_id bigint").where(F.col("batch_id") == batch_id)
        w = Workload(spark, source_dir)  # lists the files anew, so it has all rows of the batch
        log, fixes, lines = _touched_rows(
            touched.select("order_id"), w.raw("runner_orders"), w.raw("delivery_fixes"), w.lines
        )
        starts = cleaning.order_starts(lines)
        parsed = cleaning.parse_log(cleaning.apply_delivery_fixes(log, fixes), starts)
        rows = cleaning.one_row_per_order(parsed, keep_order_facts=True).drop("customer_id", "line_count")
        write_batch(rows, f"{base}/changelog", batch_id)

    orders = [
        stream_source(spark, source_dir, name, max_files).select("order_id")
        for name in ("runner_orders", "delivery_fixes", "customer_orders")
    ]
    run_available(orders[0].union(orders[1]).union(orders[2]), f"{base}/checkpoint", handle, output_mode="append")
    return latest_by_key(spark, f"{base}/changelog", DELIVERY_SCHEMA + ", order_start timestamp_ntz", ["order_id"])


def stream_fix_merge(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Clean deliveries with corrections merged as they stream in.

    Corrections that change nothing, such as those of orders missing in the log so far, are
    written to the table ``unmatched_fixes`` beside the stream's own.
    """
    current = _current_deliveries(spark, source_dir, max_files)
    w = Workload(spark, source_dir)
    unmatched = cleaning.unmatched_fixes(w.raw("runner_orders"), w.raw("delivery_fixes"))
    write_table(unmatched, f"{stream_dir(spark, source_dir, 'deliveries')}/unmatched_fixes")
    return current.drop("order_start")


# Cancellation alerts
def cancellation_alerts(deliveries: DataFrame, threshold: float) -> DataFrame:
    """Runners' days and clock hours in which more than ``threshold`` of the orders were cancelled.

    Orders are counted by runner and hour first; a runner's 24-hour windows add those counts up.
    """
    hour = F.window("order_start", "1 hour")["start"]
    hourly = deliveries.where("order_start IS NOT NULL").groupBy("runner_id", hour.alias("hour")).agg(
        F.count("*").alias("orders"), F.count("cancellation").alias("cancelled")
    )

    # Each runner's hours lie together, with those of the day that follows; only the hourly counts are moved.
    runner = Window.partitionBy("runner_id").orderBy("hour")
    day = F.expr(
        "collect_list(struct(hour, orders, cancelled)) OVER (PARTITION BY runner_id ORDER BY hour"
        " RANGE BETWEEN CURRENT ROW AND INTERVAL '23' HOUR FOLLOWING)"
    )
    # A window belongs to its first hour with orders, so none is made twice.
    starts = F.expr("sequence(greatest(before + INTERVAL '1' HOUR, hour - INTERVAL '23' HOUR), hour, INTERVAL '1' HOUR)")
    days = hourly.select("runner_id", "hour", F.lag("hour").over(runner).alias("before"), day.alias("day")).select(
        "runner_id", "day", F.explode(F.when(F.col("runner_id").isNotNull(), starts)).alias("window_start")
    ).withColumn("window_end", F.expr("window_start + INTERVAL '24' HOUR"))

    def total(column: str) -> Column:
        return F.expr(f"aggregate(filter(day, h -> h.hour < window_end), 0L, (n, h) -> n + h.{column})").alias(column)

    hours = hourly.groupBy("hour").agg(F.sum("orders").alias("orders"), F.sum("cancelled").alias("cancelled"))
    both = days.select(
        F.lit("runner").alias("scope"), "runner_id", "window_start", "window_end", total("orders"), total("cancelled")
    ).union(hours.select(
        F.lit("hour"), F.lit(None).cast("bigint"), "hour", F.expr("hour + INTERVAL '1' HOUR"), "orders", "cancelled"
    ))
    return both.withColumn("cancelled_share", F.col("cancelled") / F.col("orders")).where(F.col("cancelled_share") > threshold)


def stream_cancellation_alerts(
    spark: SparkSession, source_dir: str, threshold: float = 0.25, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Current alerts; later log rows, corrections and lines raise or withdraw them."""
    return cancellation_alerts(_current_deliveries(spark, source_dir, max_files), threshold)


# Orders without a runner
OPEN_SCHEMA = "order_id bigint, customer_id bigint, order_time timestamp_ntz, pizzas bigint, logged boolean"


def stream_undispatched_orders(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Orders with lines but no row in the delivery log, whichever of the two arrives first."""
    base = stream_dir(spark, source_dir, "undispatched_orders")
    lines = stream_source(spark, source_dir, "customer_orders", max_files).select(
        "order_id", "customer_id", "order_time", F.lit(1).alias("pizza"), F.lit(False).alias("logged")
    )
    log = stream_source(spark, source_dir, "runner_orders", max_files).select(
        "order_id", F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz"), F.lit(0), F.lit(True)
    )
    orders = lines.union(log).where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"), F.sum("pizza").alias("pizzas"),
        F.max("logged").alias("logged"),
    )
    run_available(orders, f"{base}/checkpoint", changelog_sink(f"{base}/changelog"))
    return latest_by_key(spark, f"{base}/changelog", OPEN_SCHEMA, ["order_id"]).where("NOT logged").drop("logged")


# Runner daily KPIs
def stream_runner_daily_kpis(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Per runner and pickup day: deliveries, successes, distance and mean duration."""
    current = _current_deliveries(spark, source_dir, max_files)
    delivered = current.where(F.col("pickup_time").isNotNull() & F.col("runner_id").isNotNull())
    return delivered.groupBy("runner_id", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("picked_up"),
        F.count_if(F.col("cancellation").isNull()).alias("successful"),
        F.sum(F.col("distance").cast("decimal(38,10)")).cast("double").alias("distance_km"),
        exact_mean(F.when(F.col("duration") != 0, F.col("duration"))).alias("avg_duration"),
    )


# Ingredient consumption per day
USE_SCHEMA = "order_date date, topping_name string, quantity bigint"


def stream_ingredient_consumption_daily(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    w = Workload(spark, source_dir)
    base = stream_dir(spark, source_dir, "ingredient_consumption_daily")
    lines = cleaning.clean_order_lines(stream_source(spark, source_dir, "customer_orders", max_files))
    named = effective_names(named_lines(lines, w.menu), w.recipes, w.toppings)
    uses = named.select(F.to_date("order_time").alias("order_date"), F.explode("ingredient_names").alias("topping_name"))
    counts = uses.groupBy("order_date", "topping_name").agg(F.count(F.lit(1)).alias("quantity"))
    run_available(counts, f"{base}/checkpoint", changelog_sink(f"{base}/changelog"))
    return latest_by_key(spark, f"{base}/changelog", USE_SCHEMA, ["order_date", "topping_name"])


# New customers per day
FIRST_SCHEMA = "customer_id bigint, first_time timestamp_ntz"


def stream_new_customers_daily(
    spark: SparkSession, source_dir: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Customers counted on the day of their first order; a late line can move that day."""
    base = stream_dir(spark, source_dir, "new_customers_daily")
    lines = stream_source(spark, source_dir, "customer_orders", max_files)
    first = lines.groupBy("customer_id").agg(F.min("order_time").alias("first_time"))
    run_available(first, f"{base}/checkpoint", changelog_sink(f"{base}/changelog"))
    current = latest_by_key(spark, f"{base}/changelog", FIRST_SCHEMA, ["customer_id"])
    return current.groupBy(F.to_date("first_time").alias("first_day")).agg(F.count(F.lit(1)).alias("new_customers"))


# Reference SQL (DuckDB) for the final result of each stream: the batch computation.
STREAM_HOURLY_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, order_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS pizzas, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1, 2
"""

_SUBMISSION_CHECKS = """
WITH s AS (SELECT DISTINCT * FROM rating_submissions),
c AS (
  SELECT s.*, list_filter([
    CASE WHEN s.order_id IS NULL OR s.order_id NOT IN (SELECT order_id FROM runner_orders) THEN 'order_missing' END,
    CASE WHEN s.runner_id IS NOT NULL AND s.runner_id NOT IN (SELECT runner_id FROM runners)
         THEN 'runner_unknown' END,
    CASE WHEN s.customer_id IS NULL THEN 'customer_missing' END,
    CASE WHEN s.rating IS NULL THEN 'rating_missing' END,
    CASE WHEN s.rating IS NOT NULL AND (s.rating < 1 OR s.rating > 5) THEN 'rating_out_of_range' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM s
)
"""

STREAM_RATING_INGEST_SQL = (
    _SUBMISSION_CHECKS
    + """
SELECT order_id, submission_id, runner_id, customer_id, rating, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM c WHERE len(reasons) = 0)
WHERE rn = 1
"""
)

STREAM_RATING_QUARANTINE_SQL = (
    _SUBMISSION_CHECKS
    + "SELECT submission_id, order_id, rating, submitted_at, reasons FROM c WHERE len(reasons) > 0"
)

STREAM_FIX_MERGE_SQL = cleaning.CLEAN_DELIVERIES_SQL

STREAM_RUNNER_DAILY_KPIS_SQL = cleaning.with_clean_tables(
    """
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS picked_up,
       count(*) FILTER (WHERE cancellation IS NULL) AS successful,
       CAST(sum(CAST(distance AS DECIMAL(38,10))) AS DOUBLE) AS distance_km,
       CAST(sum(CAST(duration AS DECIMAL(38,10))) FILTER (WHERE duration != 0) AS DOUBLE)
         / count(*) FILTER (WHERE duration != 0) AS avg_duration
FROM deliveries WHERE pickup_time IS NOT NULL AND runner_id IS NOT NULL GROUP BY 1, 2
"""
)

STREAM_INGREDIENT_CONSUMPTION_DAILY_SQL = ingredients.INGREDIENT_DEMAND_BY_DAY_SQL.replace(
    "FROM picked_lines l JOIN menu", "FROM lines l JOIN menu"
)

STREAM_NEW_CUSTOMERS_DAILY_SQL = """
SELECT first_day, count(*) AS new_customers FROM (
  SELECT customer_id, CAST(min(order_time) AS DATE) AS first_day FROM customer_orders GROUP BY customer_id)
GROUP BY first_day
"""

STREAM_CANCELLATION_ALERTS_SQL = cleaning.with_clean_tables(
    """,
placed AS (SELECT d.runner_id, d.cancellation, s.order_start AS t FROM deliveries d JOIN starts s ON d.order_id = s.order_id),
windows AS (
  SELECT 'runner' AS scope, runner_id, cancellation, date_trunc('hour', t) - to_hours(k) AS a, 24 AS hours
  FROM placed, range(24) r(k) WHERE runner_id IS NOT NULL
  UNION ALL SELECT 'hour', NULL, cancellation, date_trunc('hour', t), 1 FROM placed)
SELECT scope, runner_id, a AS window_start, a + to_hours(hours) AS window_end, count(*) AS orders,
       count(cancellation) AS cancelled, count(cancellation) / count(*) AS cancelled_share
FROM windows GROUP BY scope, runner_id, a, hours HAVING count(cancellation) / count(*) > 0.25
"""
)

STREAM_UNDISPATCHED_ORDERS_SQL = """
SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas
FROM customer_orders WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM runner_orders)
GROUP BY order_id
"""
