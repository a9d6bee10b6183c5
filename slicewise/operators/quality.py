"""Data-quality audit: declared and assumed rules, counted per table.

Row rules are ``count_if`` over one scan per table; uniqueness rules count the
rows of keys that occur more than once (a ``groupBy`` with map-side combining);
reference rules are left joins against the distinct referenced keys.  NULL
passes reference and range rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions import lookup
from slicewise.functions.lookup import bounded_broadcast
from slicewise.functions.text import (
    distance_km,
    duration_min,
    has_unparseable_piece,
    id_list,
    is_missing,
    pickup_timestamp,
)


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, row_count, null_count, distinct_values`` for each column of ``df``, counted exactly.

    Values are counted before they are told apart, so one that most rows share is combined before the shuffle.
    """
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    cells = df.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns
    ))).alias("cell"))
    counts = cells.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_values"),
    )
    return names.join(counts, "column_name", "left").na.fill(0)


def _report(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of rule counts into (table_name, rule, violations) rows."""
    rules = counts.columns
    return counts.unpivot([], rules, "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )


def _repeated_rows(df: DataFrame, key: str, rule: str) -> DataFrame:
    """One-row frame: rows whose non-NULL ``key`` occurs more than once."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias(rule))
    )


def _flag_missing_key(
    df: DataFrame, key: str, ref: DataFrame, ref_key: str, flag: str, dimension: bool = True
) -> DataFrame:
    """Add ``flag``: ``key`` is not NULL and absent from ``ref``.

    A dimension table is broadcast after a size check; a fact table (order ids of
    the delivery log) is joined by shuffle and left to adaptive execution.
    """
    ids = ref.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias("_ref")).distinct()
    ids = ids.withColumn("_seen", F.lit(True))
    if dimension:
        ids = bounded_broadcast(ids)
    joined = df.join(ids, F.col(key) == F.col("_ref"), "left")
    return joined.withColumn(flag, F.col(key).isNotNull() & F.col("_seen").isNull()).drop("_ref", "_seen")


def _known_topping_ids(toppings: DataFrame):
    """The ingredient ids as a literal array, or None when there are too many to inline."""
    rows = (
        toppings.where(F.col("topping_id").isNotNull()).select("topping_id").distinct()
        .limit(lookup.MAX_INLINE_ROWS + 1).collect()
    )
    if len(rows) > lookup.MAX_INLINE_ROWS:
        return None
    return F.array(*[F.lit(r[0]) for r in rows]).cast("array<int>")


def _flag_unknown_toppings(orders: DataFrame, ids, toppings: DataFrame) -> DataFrame:
    """Add ``unknown_topping``: a parsed list element is absent from the ingredient table."""
    known = _known_topping_ids(toppings)
    with_ids = orders.withColumn("_ids", ids)
    if known is not None:
        return with_ids.withColumn(
            "unknown_topping", F.exists("_ids", lambda x: ~F.array_contains(known, x))
        ).drop("_ids")
    # Beyond the inline bound: find the distinct id lists holding an unknown id by a
    # join, then flag lines by joining on the list itself.
    known_ids = toppings.where(F.col("topping_id").isNotNull()).select(F.col("topping_id").alias("_id")).distinct()
    lists = with_ids.select("_ids").distinct()
    bad = (
        lists.select("_ids", F.explode("_ids").alias("_id"))
        .join(known_ids, "_id", "left_anti")
        .select("_ids")
        .distinct()
        .withColumn("unknown_topping", F.lit(True))
    )
    return (
        with_ids.join(bad, "_ids", "left")
        .withColumn("unknown_topping", F.coalesce("unknown_topping", F.lit(False)))
        .drop("_ids")
    )


def _lines_without_log(lines: DataFrame, log: DataFrame) -> DataFrame:
    """One-row frame: lines of orders that the delivery log lacks. Lines without an order don't meet in a task."""
    per_order = lines.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count("*").alias("n"))
    return per_order.join(log.select("order_id"), "order_id", "left_anti").agg(F.sum("n").alias("order in log"))


def audit_constraints(runners, customer_orders, runner_orders, runner_rating, pizza_names, pizza_toppings) -> DataFrame:
    ids = F.concat(id_list("exclusions"), id_list("extras"))

    orders = _flag_unknown_toppings(customer_orders, ids, pizza_toppings)
    orders = _flag_missing_key(orders, "pizza_id", pizza_names, "pizza_id", "off_menu")
    orders_report = _report(
        "customer_orders",
        orders.agg(
            F.count_if(F.col("order_id").isNull()).alias("order_id not null"),
            F.count_if("off_menu").alias("pizza_id on menu"),
            F.count_if(has_unparseable_piece("exclusions") | has_unparseable_piece("extras")).alias("lists parseable"),
            F.count_if("unknown_topping").alias("topping ids known"),
        ),
    ).unionByName(_report("customer_orders", _lines_without_log(customer_orders, runner_orders)))

    log = _flag_missing_key(runner_orders, "runner_id", runners, "runner_id", "unknown_runner")
    log_report = _report(
        "runner_orders", _repeated_rows(runner_orders, "order_id", "one row per order")
    ).unionByName(
        _report(
            "runner_orders",
            log.agg(
                F.count_if("unknown_runner").alias("runner known"),
                F.count_if(~is_missing("pickup_time") & pickup_timestamp("pickup_time").isNull()).alias("pickup parseable"),
                F.count_if(~is_missing("distance") & distance_km("distance").isNull()).alias("distance parseable"),
                F.count_if(~is_missing("duration") & duration_min("duration").isNull()).alias("duration parseable"),
            ),
        )
    )

    rated = _flag_missing_key(runner_rating, "runner_id", runners, "runner_id", "unknown_runner")
    rating_report = _report(
        "runner_rating",
        rated.agg(
            F.count_if("unknown_runner").alias("runner known"),
            F.count_if(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)).alias("rating 1 to 5"),
        ),
    ).unionByName(_report("runner_rating", _repeated_rows(runner_rating, "order_id", "one rating per order")))

    runners_report = _report("runners", _repeated_rows(runners, "runner_id", "runner_id unique"))
    return reduce(DataFrame.unionByName, [runners_report, orders_report, log_report, rating_report])


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR lower(trim({c})) IN ('', 'null', 'nan'))"


AUDIT_CONSTRAINTS_SQL = """
WITH
co AS MATERIALIZED (
  SELECT *, row_number() OVER () AS rid, list_concat(
      CASE WHEN {mx} THEN []::INTEGER[] ELSE list_transform(list_filter(list_transform(string_split(exclusions, ','),
          lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+')), lambda p: TRY_CAST(p AS INTEGER)) END,
      CASE WHEN {my} THEN []::INTEGER[] ELSE list_transform(list_filter(list_transform(string_split(extras, ','),
          lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+')), lambda p: TRY_CAST(p AS INTEGER)) END) AS ids,
    (NOT {mx} AND len(list_filter(string_split(exclusions, ','), lambda p: NOT regexp_full_match(trim(p), '[0-9]+'))) > 0)
    OR (NOT {my} AND len(list_filter(string_split(extras, ','), lambda p: NOT regexp_full_match(trim(p), '[0-9]+'))) > 0)
      AS bad_list
  FROM customer_orders
)
SELECT 'runners' AS table_name, 'runner_id unique' AS rule,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM runners WHERE runner_id IS NOT NULL
                      GROUP BY runner_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'customer_orders', 'order_id not null', (SELECT count(*) FROM co WHERE order_id IS NULL)
UNION ALL SELECT 'customer_orders', 'pizza_id on menu',
  (SELECT count(*) FROM co WHERE pizza_id IS NOT NULL AND pizza_id NOT IN
     (SELECT pizza_id FROM pizza_names WHERE pizza_id IS NOT NULL))
UNION ALL SELECT 'customer_orders', 'lists parseable', (SELECT count(*) FROM co WHERE bad_list)
UNION ALL SELECT 'customer_orders', 'topping ids known',
  (SELECT count(DISTINCT rid) FROM (SELECT rid, unnest(ids) AS id FROM co)
   WHERE id IS NOT NULL AND id NOT IN (SELECT topping_id FROM pizza_toppings WHERE topping_id IS NOT NULL))
UNION ALL SELECT 'customer_orders', 'order in log',
  (SELECT count(*) FROM co WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM runner_orders))
UNION ALL SELECT 'runner_orders', 'one row per order',
  CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM runner_orders WHERE order_id IS NOT NULL
                 GROUP BY order_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'runner_orders', 'runner known',
  (SELECT count(*) FROM runner_orders WHERE runner_id IS NOT NULL AND runner_id NOT IN (SELECT runner_id FROM runners))
UNION ALL SELECT 'runner_orders', 'pickup parseable',
  (SELECT count(*) FROM runner_orders WHERE NOT {mp} AND (NOT regexp_full_match(trim(pickup_time),
     '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
     OR try_strptime(trim(pickup_time), '%d-%m-%Y %H:%M:%S') IS NULL))
UNION ALL SELECT 'runner_orders', 'distance parseable',
  (SELECT count(*) FROM runner_orders WHERE NOT {md}
     AND NOT regexp_full_match(trim(distance), '(?i)([0-9]+(\\.[0-9]+)?)\\s*(km|kms)?'))
UNION ALL SELECT 'runner_orders', 'duration parseable',
  (SELECT count(*) FROM runner_orders WHERE NOT {mu}
     AND NOT regexp_full_match(trim(duration), '(?i)([0-9]+(\\.[0-9]+)?)\\s*(min|mins|minute|minutes)?'))
UNION ALL SELECT 'runner_rating', 'runner known',
  (SELECT count(*) FROM runner_rating WHERE runner_id IS NOT NULL AND runner_id NOT IN (SELECT runner_id FROM runners))
UNION ALL SELECT 'runner_rating', 'rating 1 to 5',
  (SELECT count(*) FROM runner_rating WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5))
UNION ALL SELECT 'runner_rating', 'one rating per order',
  CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM runner_rating WHERE order_id IS NOT NULL
                 GROUP BY order_id HAVING count(*) > 1)), 0) AS BIGINT)
""".format(
    mx=_sql_missing("exclusions"),
    my=_sql_missing("extras"),
    mp=_sql_missing("pickup_time"),
    md=_sql_missing("distance"),
    mu=_sql_missing("duration"),
)
