"""Jobs that write tables: ingest, clean, reports, appends, exports, refreshes.

Every job writes under ``dataset_dir(spark, source_dir)``, a folder inside the
shared folder named by ``spark.checkpoint.dir``.  Writes replace what an earlier
run wrote (whole tables, or single partitions with dynamic partition overwrite),
and Spark commits a job's files only when the job succeeds, so a rerun or a
restart after a stop never leaves a doubled or partial table.  Each job returns
a small DataFrame describing what it wrote; rows are counted while they are
written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from slicewise.operators import cleaning, ingredients, menu, orders, pricing, quality, ratings, runners
from slicewise.plans import queries
from slicewise.plans.workload import CleanWorkload, Workload
from slicewise.sources.raw import load_csv, not_null_violation, read_raw
from slicewise.sources.schemas import NOT_NULL, RAW_SCHEMAS
from slicewise.sources.storage import dataset_dir, overwrite_partitions, path_exists, write_table

COUNT_SCHEMA = StructType(
    [StructField("result_name", StringType(), False), StructField("row_count", LongType(), False)]
)


def _write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None, **counts: Column) -> dict[str, int]:
    """Write ``df`` as ``write_table`` does and return its number of ``rows`` and other ``counts``, taken on the way."""
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"), *(c.alias(name) for name, c in counts.items()))
    write_table(counted, path, partition_by)
    return written.get


def _counts_frame(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Ingest and snapshots
INGEST_TABLES = tuple(NOT_NULL)


def ingest_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each source with its declared schema; quarantine rows breaking NOT NULL rules.

    One write per table, partitioned by a ``quarantined`` flag: the raw table is
    the ``quarantined=false`` partition, the quarantine the other one.
    """
    base = dataset_dir(spark, source_dir)
    rows = []
    for name in INGEST_TABLES:
        path = f"{base}/raw/{name}"
        df = read_raw(spark, source_dir, name).withColumn("quarantined", not_null_violation(name))
        counts = _write_counted(df, path, ["quarantined"], rejected=F.count_if("quarantined"))
        rows.append((name, counts["rows"], counts["rows"] - counts["rejected"], counts["rejected"]))
    schema = "table_name string, rows_read bigint, rows_kept bigint, rows_rejected bigint"
    return spark.createDataFrame(rows, schema)


def load_csv_tables(spark: SparkSession, csv_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """Load ``tables`` from folders of CSV files below ``csv_dir`` and write them as raw tables.

    Returns a profile of each column of the written tables, which equals that of the tables that the files
    came from: ``table_name, column_name, row_count, null_count, distinct_values``. A rerun
    replaces the tables; a value that does not fit its declared type fails the run.
    """
    base = f"{dataset_dir(spark, csv_dir)}/loaded"
    profiles = []
    for name in tables:
        write_table(load_csv(spark, f"{csv_dir}/{name}", name, line_end="\n"), f"{base}/{name}")
        written = spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base}/{name}")
        profiles.append(quality.column_profile(written).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def ingested(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The kept rows of an ingested raw table (quarantine partition pruned away)."""
    path = f"{dataset_dir(spark, source_dir)}/raw/{name}"
    return spark.read.parquet(path).where(~F.col("quarantined").cast("boolean")).drop("quarantined")


def snapshot_raw_tables(spark: SparkSession, source_dir: str, tables=("customer_orders", "runner_orders")) -> DataFrame:
    """Copy raw tables, read the copies back and compare row counts."""
    base = dataset_dir(spark, source_dir)
    rows = []
    for name in tables:
        source = read_raw(spark, source_dir, name)
        path = f"{base}/snapshots/{name}"
        write_table(source, path)
        copy = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
        rows.append((name, source.count(), copy.count()))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, copy_rows bigint")


# Clean layer
def apply_delivery_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corrected delivery log and the report of fixes that changed nothing."""
    w = Workload(spark, source_dir)
    base = dataset_dir(spark, source_dir)
    log, fixes = w.raw("runner_orders"), w.raw("delivery_fixes")
    write_table(cleaning.apply_delivery_fixes(log, fixes), f"{base}/fixes/corrected_log")
    write_table(cleaning.unmatched_fixes(log, fixes), f"{base}/fixes/unmatched")
    return spark.read.schema(RAW_SCHEMAS["runner_orders"]).parquet(f"{base}/fixes/corrected_log")


def clean_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_dir(spark, source_dir)}/clean"


def write_clean_layer(
    spark: SparkSession, out: str, orders_raw: DataFrame, recipes_raw: DataFrame, log_raw: DataFrame, fixes: DataFrame
) -> dict[str, int]:
    """Write the clean tables ``lines``, ``recipes``, ``starts`` and ``deliveries`` under ``out``; return their row counts.

    ``starts`` holds the order facts of the written ``lines``, which ``deliveries`` and the
    reports read, so the lines are parsed and grouped by order once and the plan of each
    write stays short.
    """
    counts = {
        name: _write_counted(table, f"{out}/{name}")["rows"]
        for name, table in (("lines", cleaning.clean_order_lines(orders_raw)), ("recipes", cleaning.parse_recipes(recipes_raw)))
    }
    counts["starts"] = _write_counted(cleaning.order_starts(spark.read.parquet(f"{out}/lines")), f"{out}/starts")["rows"]
    starts = spark.read.parquet(f"{out}/starts").select("order_id", "order_start")
    parsed = cleaning.parse_log(cleaning.apply_delivery_fixes(log_raw, fixes), starts)
    counts["deliveries"] = _write_counted(cleaning.one_row_per_order(parsed), f"{out}/deliveries")["rows"]
    return counts


def load_and_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the raw tables, then write the clean tables from the rows kept."""
    ingest_raw_tables(spark, source_dir)
    counts = write_clean_layer(
        spark,
        clean_dir(spark, source_dir),
        ingested(spark, source_dir, "customer_orders"),
        ingested(spark, source_dir, "pizza_recipes"),
        ingested(spark, source_dir, "runner_orders"),
        read_raw(spark, source_dir, "delivery_fixes"),
    )
    rows = [(t, counts[t]) for t in ("lines", "recipes", "deliveries")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _clean_workload(spark: SparkSession, source_dir: str, clean: str | None, job: str) -> CleanWorkload:
    """The clean tables a report job reads: those given, or freshly written from the raw tables.

    A job run on its own writes them to a folder of its own, so report jobs running
    side by side never replace each other's inputs.
    """
    if clean is None:
        clean = f"{dataset_dir(spark, source_dir)}/clean_for/{job}"
        w = Workload(spark, source_dir)
        write_clean_layer(
            spark, clean, w.raw("customer_orders"), w.raw("pizza_recipes"), w.raw("runner_orders"),
            w.raw("delivery_fixes"),
        )
    return CleanWorkload(spark, source_dir, clean)


def _write_results(spark: SparkSession, source_dir: str, results: dict[str, DataFrame]) -> DataFrame:
    base = f"{dataset_dir(spark, source_dir)}/reports"
    rows = [(name, _write_counted(df, f"{base}/{name}")["rows"]) for name, df in results.items()]
    return _counts_frame(spark, rows, COUNT_SCHEMA)


# Report jobs
def order_metrics_report(spark: SparkSession, source_dir: str, clean: str | None = None) -> DataFrame:
    w = _clean_workload(spark, source_dir, clean, "order_metrics_report")
    lines, deliveries, names = w.lines, w.deliveries, w.menu
    return _write_results(
        spark,
        source_dir,
        {
            "pizzas_ordered": orders.pizzas_ordered(lines),
            "unique_orders": orders.unique_orders(lines),
            "deliveries_per_runner": orders.deliveries_per_runner(deliveries),
            "delivered_by_pizza": orders.delivered_by_pizza(lines, deliveries, names),
            "customer_pizza_mix": orders.customer_pizza_mix(lines, names),
            "largest_delivered_order": orders.largest_delivered_order(lines, deliveries),
            "changes_per_customer": orders.changes_per_customer(lines, deliveries),
            "delivered_with_both_changes": orders.delivered_with_both_changes(lines, deliveries),
            "hourly_volume": orders.hourly_volume(lines),
            "weekday_volume": orders.weekday_volume(lines),
        },
    )


def runner_customer_report(spark: SparkSession, source_dir: str, clean: str | None = None) -> DataFrame:
    w = _clean_workload(spark, source_dir, clean, "runner_customer_report")
    d, starts = w.deliveries, w.order_starts
    return _write_results(
        spark,
        source_dir,
        {
            "weekly_signups": runners.weekly_signups(w.runners),
            "avg_pickup_lag": runners.avg_pickup_lag(d, starts),
            "prep_time_by_order": runners.prep_time_by_order(d, starts),
            "avg_distance_per_customer": runners.avg_distance_per_customer(w.lines, d),
            "delivery_time_range": runners.delivery_time_range(d),
            "delivery_speed": runners.delivery_speed(d),
            "runner_success_rate": runners.runner_success_rate(d),
        },
    )


def ingredient_report(spark: SparkSession, source_dir: str, clean: str | None = None) -> DataFrame:
    w = _clean_workload(spark, source_dir, clean, "ingredient_report")
    return _write_results(
        spark,
        source_dir,
        {
            "standard_ingredients": ingredients.standard_ingredients(w.recipes, w.toppings),
            "top_extra": ingredients.top_extra(w.lines, w.toppings),
            "top_exclusion": ingredients.top_exclusion(w.lines, w.toppings),
            "order_item_labels": ingredients.order_item_labels(w.lines, w.menu, w.toppings),
            "ingredient_lists": ingredients.ingredient_lists(w.lines, w.menu, w.recipes, w.toppings),
            "ingredient_usage": ingredients.ingredient_usage(w.lines, w.deliveries, w.menu, w.recipes, w.toppings),
        },
    )


# Ratings
def _ratings_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_dir(spark, source_dir)}/ratings"


def append_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate daily batches of submissions and append accepted ones to the ratings table.

    Accepted rows are written partitioned by ``batch_date`` and replace those of the
    run before, so no batch is doubled and one that is rejected now is gone.  The
    ratings table is the raw ratings plus those partitions.
    """
    w = Workload(spark, source_dir)
    out = _ratings_dir(spark, source_dir)
    validated = ratings.validated_submissions(w.raw("rating_submissions"), w.runners)
    write_table(ratings.rating_batches(validated), f"{out}/batch_log")
    batches = spark.read.parquet(f"{out}/batch_log")
    accepted = ratings.accepted_rows(validated, batches)
    (
        accepted.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("batch_date")
        .parquet(f"{out}/accepted")
    )
    return batches


def ratings_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ratings plus every accepted batch appended so far."""
    raw = read_raw(spark, source_dir, "runner_rating").select(*ratings.RATING_COLUMNS)
    path = f"{_ratings_dir(spark, source_dir)}/accepted"
    if not path_exists(spark, path):
        return raw
    accepted = spark.read.schema(raw.schema).parquet(path).select(*ratings.RATING_COLUMNS)
    return raw.unionByName(accepted)


def pricing_ratings_report(spark: SparkSession, source_dir: str, clean: str | None = None) -> DataFrame:
    w = _clean_workload(spark, source_dir, clean, "pricing_ratings_report")
    batches = append_ratings(spark, source_dir)
    rated = ratings_table(spark, source_dir)
    return _write_results(
        spark,
        source_dir,
        {
            "revenue": pricing.revenue(w.lines, w.deliveries, w.menu),
            "revenue_with_extras": pricing.revenue_with_extras(w.lines, w.deliveries, w.menu),
            "append_ratings": batches,
            "delivery_report": ratings.delivery_report(w.deliveries, w.order_starts, rated),
            "net_profit": pricing.net_profit(w.lines, w.deliveries, w.menu),
        },
    )


# Menu
def menu_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay requested menu changes, write a new menu snapshot and keep earlier ones."""
    w = Workload(spark, source_dir)
    base = f"{dataset_dir(spark, source_dir)}/menu"
    changes = w.raw("menu_changes")
    result = menu.menu_update(w.raw("pizza_names"), w.recipes, w.raw("pizza_toppings"), changes)
    written = _write_menu_snapshot(result, base)
    write_table(menu.ignored_changes(w.raw("pizza_names"), w.recipes, changes), f"{base}/ignored_changes")
    return written


def _write_menu_snapshot(items: DataFrame, base: str) -> DataFrame:
    snapshot = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    write_table(items, f"{base}/snapshots/{snapshot}")
    return items.sparkSession.read.schema(items.schema).parquet(f"{base}/snapshots/{snapshot}")


def add_menu_item(spark: SparkSession, source_dir: str, **item) -> DataFrame:
    """Write a menu snapshot with one more item; earlier snapshots stay."""
    return _write_menu_snapshot(queries.add_menu_item(spark, source_dir, **item), f"{dataset_dir(spark, source_dir)}/menu")


def remove_menu_item(spark: SparkSession, source_dir: str, **item) -> DataFrame:
    """Write a menu snapshot without one item; earlier snapshots stay."""
    return _write_menu_snapshot(queries.remove_menu_item(spark, source_dir, **item), f"{dataset_dir(spark, source_dir)}/menu")


# Exports and refreshes
def delivery_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivery report partitioned by order month, replacing earlier output."""
    w = Workload(spark, source_dir)
    path = f"{dataset_dir(spark, source_dir)}/exports/delivery_report"
    report = ratings.delivery_report(w.deliveries, w.order_starts, w.ratings)
    month = F.trunc(F.to_date("order_time"), "month")
    (
        report.withColumn("order_month", month)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("order_month")
        .parquet(path)
    )
    return (
        spark.read.parquet(path)
        .groupBy(F.col("order_month").cast("date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def incremental_clean_refresh(spark: SparkSession, source_dir: str, months: list[dt.date] | None = None) -> DataFrame:
    """Bring ``lines`` and ``deliveries``, partitioned by order month, up to date.

    A month is rewritten as a whole if its rows differ from the stored ones, or if ``months``
    names it. A rerun after a stop thus goes on with what is missing, and an order that moved
    changes both of its months. A table from which a month has disappeared is written anew.
    Returns the row count of every month.
    """
    w = Workload(spark, source_dir)
    base = f"{dataset_dir(spark, source_dir)}/incremental"
    deliveries = w.deliveries.join(w.order_starts.select("order_id", "order_start"), "order_id", "left")
    tables = {
        "lines": w.lines.withColumn("order_month", F.trunc(F.to_date("order_time"), "month")),
        "deliveries": deliveries.withColumn("order_month", F.trunc(F.to_date("order_start"), "month")).drop("order_start"),
    }
    rows = []
    for name, table in tables.items():
        path = f"{base}/{name}"
        now, stored = _month_digests(table), {}
        if path_exists(spark, f"{path}/_SUCCESS"):
            stored = _month_digests(spark.read.schema(table.schema).parquet(path))
        changed = [m for m in now if now[m] != stored.get(m) or m in (months or ())]
        if not stored or set(stored) - set(now):
            by_month = table.hint("rebalance", F.col("order_month"))
            by_month.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("order_month").parquet(path)
        elif changed:
            wanted = F.col("order_month").isin([m for m in changed if m])
            if None in changed:
                wanted = F.col("order_month").isNull() | wanted
            overwrite_partitions(table.where(wanted).hint("rebalance", F.col("order_month")), path, ["order_month"])
        rows += [(name, month, count) for month, (count, _) in now.items()]
    return spark.createDataFrame(rows, "table_name string, order_month date, row_count bigint")


def _month_digests(table: DataFrame) -> dict[dt.date | None, tuple]:
    """Row count and sum of row hashes of each month: equal for the same rows in any order."""
    content = F.xxhash64(*(c for c in table.columns if c != "order_month")).cast("decimal(38,0)")
    found = table.groupBy("order_month").agg(F.count("*").alias("n"), F.sum(content).alias("digest")).collect()
    return {r.order_month: (r.n, r.digest) for r in found}


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch workload in dependency order: clean layer, then every report job."""
    loaded = load_and_clean(spark, source_dir)
    clean = clean_dir(spark, source_dir)
    parts = [loaded.select(F.lit("load_and_clean").alias("job_name"), F.col("table_name").alias("result_name"), "row_count")]
    for job_name, job in (
        ("order_metrics_report", order_metrics_report),
        ("runner_customer_report", runner_customer_report),
        ("ingredient_report", ingredient_report),
        ("pricing_ratings_report", pricing_ratings_report),
    ):
        parts.append(job(spark, source_dir, clean).select(F.lit(job_name).alias("job_name"), "result_name", "row_count"))
    menu_rows = menu_update(spark, source_dir).count()
    parts.append(spark.createDataFrame([("menu_update", "menu", menu_rows)], "job_name string, result_name string, row_count bigint"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Reference SQL (DuckDB) for what the jobs return, used by the tests.
def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS result_name, (SELECT count(*) FROM ({sql})) AS row_count"


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


INGEST_RAW_TABLES_SQL = _union(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE NOT ({' OR '.join(f'{c} IS NULL' for c in cols) or 'false'})) AS rows_kept, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in cols) or 'false'}) AS rows_rejected FROM {name}"
    for name, cols in NOT_NULL.items()
)

SNAPSHOT_RAW_TABLES_SQL = _union(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS copy_rows FROM {t}"
    for t in ("customer_orders", "runner_orders")
)

LOAD_AND_CLEAN_SQL = cleaning.with_clean_tables(
    _union(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ("lines", "recipes", "deliveries"))
)

_VALIDATED = """
validated AS (
  SELECT CAST(submitted_at AS DATE) AS batch_date, *,
         (runner_id IS NULL OR runner_id IN (SELECT runner_id FROM runners))
         AND customer_id IS NOT NULL AND order_id IS NOT NULL
         AND (rating IS NULL OR rating BETWEEN 1 AND 5) AS valid
  FROM (SELECT DISTINCT * FROM rating_submissions)
),
batches AS (
  SELECT batch_date, count(*) AS rows_in_batch, count(*) FILTER (WHERE NOT valid) AS bad_rows,
         count(*) FILTER (WHERE NOT valid) = 0 AS accepted
  FROM validated GROUP BY batch_date
)"""

APPEND_RATINGS_SQL = f"WITH {_VALIDATED}\nSELECT * FROM batches"


def _report_sql(names_and_sql) -> str:
    return _union(_count_of(n, s) for n, s in names_and_sql)


ORDER_METRICS_REPORT_SQL = _report_sql(
    [
        ("pizzas_ordered", orders.PIZZAS_ORDERED_SQL),
        ("unique_orders", orders.UNIQUE_ORDERS_SQL),
        ("deliveries_per_runner", orders.DELIVERIES_PER_RUNNER_SQL),
        ("delivered_by_pizza", orders.DELIVERED_BY_PIZZA_SQL),
        ("customer_pizza_mix", orders.CUSTOMER_PIZZA_MIX_SQL),
        ("largest_delivered_order", orders.LARGEST_DELIVERED_ORDER_SQL),
        ("changes_per_customer", orders.CHANGES_PER_CUSTOMER_SQL),
        ("delivered_with_both_changes", orders.DELIVERED_WITH_BOTH_CHANGES_SQL),
        ("hourly_volume", orders.HOURLY_VOLUME_SQL),
        ("weekday_volume", orders.WEEKDAY_VOLUME_SQL),
    ]
)

RUNNER_CUSTOMER_REPORT_SQL = _report_sql(
    [
        ("weekly_signups", runners.WEEKLY_SIGNUPS_SQL),
        ("avg_pickup_lag", runners.AVG_PICKUP_LAG_SQL),
        ("prep_time_by_order", runners.PREP_TIME_BY_ORDER_SQL),
        ("avg_distance_per_customer", runners.AVG_DISTANCE_PER_CUSTOMER_SQL),
        ("delivery_time_range", runners.DELIVERY_TIME_RANGE_SQL),
        ("delivery_speed", runners.DELIVERY_SPEED_SQL),
        ("runner_success_rate", runners.RUNNER_SUCCESS_RATE_SQL),
    ]
)

INGREDIENT_REPORT_SQL = _report_sql(
    [
        ("standard_ingredients", ingredients.STANDARD_INGREDIENTS_SQL),
        ("top_extra", ingredients.TOP_EXTRA_SQL),
        ("top_exclusion", ingredients.TOP_EXCLUSION_SQL),
        ("order_item_labels", ingredients.ORDER_ITEM_LABELS_SQL),
        ("ingredient_lists", ingredients.INGREDIENT_LISTS_SQL),
        ("ingredient_usage", ingredients.INGREDIENT_USAGE_SQL),
    ]
)

_DELIVERY_REPORT_AFTER_APPEND_SQL = cleaning.with_clean_tables(
    f""",{_VALIDATED},
all_ratings AS (
  SELECT order_id, rating FROM runner_rating
  UNION ALL SELECT order_id, rating FROM validated
  WHERE batch_date IN (SELECT batch_date FROM batches WHERE accepted)
)
SELECT d.order_id FROM deliveries d JOIN starts s ON d.order_id = s.order_id
LEFT JOIN all_ratings r ON r.order_id = d.order_id
WHERE d.cancellation IS NULL
"""
)

PRICING_RATINGS_REPORT_SQL = _report_sql(
    [
        ("revenue", pricing.REVENUE_SQL),
        ("revenue_with_extras", pricing.REVENUE_WITH_EXTRAS_SQL),
        ("append_ratings", APPEND_RATINGS_SQL),
        ("delivery_report", _DELIVERY_REPORT_AFTER_APPEND_SQL),
        ("net_profit", pricing.NET_PROFIT_SQL),
    ]
)

DELIVERY_REPORT_EXPORT_SQL = (
    "SELECT CAST(date_trunc('month', order_time) AS DATE) AS order_month, count(*) AS rows "
    f"FROM ({ratings.DELIVERY_REPORT_SQL}) GROUP BY 1"
)

INCREMENTAL_CLEAN_REFRESH_SQL = cleaning.with_clean_tables(
    """
SELECT 'lines' AS table_name, CAST(date_trunc('month', order_time) AS DATE) AS order_month, count(*) AS row_count
FROM lines GROUP BY 2
UNION ALL
SELECT 'deliveries', CAST(date_trunc('month', s.order_start) AS DATE), count(*)
FROM deliveries d LEFT JOIN starts s ON d.order_id = s.order_id GROUP BY 2
"""
)
