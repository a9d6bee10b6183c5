"""Clean layer: typed order lines, recipes, menu names and one delivery per order.

Raw tables keep placeholder texts, unit suffixes, wrong years and id lists
stored as text.  These operators parse each of them once, so that every report
works on typed columns:

- ``lines``: one row per pizza ordered, exclusions and extras as ``array<int>``
  (empty when unchanged, never NULL).  Lines have no key and are never
  deduplicated: two identical rows are two pizzas.
- ``deliveries``: one row per order, manual fixes applied, pickup parsed and its
  year repaired, distance in km and duration in minutes (0 when missing),
  cancellation NULL when the order was not cancelled.

Three predicates over deliveries are used by the reports: *picked up*
(``pickup_time`` not NULL), *timed* (``duration != 0``) and *not cancelled*
(``cancellation`` NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.text import (
    clean_text,
    distance_km,
    duration_min,
    id_list,
    pickup_timestamp,
)

# Delivery-log columns that a manual fix may correct.
FIXABLE_COLUMNS = ("pickup_time", "distance", "duration", "cancellation")



def one_year():
    return F.make_ym_interval(F.lit(1), F.lit(0))


def one_day():
    return F.make_dt_interval(F.lit(1))


def clean_order_lines(raw_orders: DataFrame) -> DataFrame:
    """Raw order lines to ``lines`` with parsed exclusion and extra lists."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        id_list("exclusions").alias("exclusions"),
        id_list("extras").alias("extras"),
        "order_time",
    )


def parse_recipes(raw_recipes: DataFrame) -> DataFrame:
    """One recipe per menu id with its topping ids as ``array<int>``.

    Several rows for one id are concatenated in ascending order of their raw text.
    """
    parts = raw_recipes.where(F.col("pizza_id").isNotNull()).select(
        "pizza_id", F.struct(F.col("toppings").alias("text"), id_list("toppings").alias("ids")).alias("part")
    )
    return parts.groupBy("pizza_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"])).alias("toppings")
    )


def menu_names(raw_names: DataFrame) -> DataFrame:
    """One name per menu id: repeated rows count once, several names take the smallest."""
    return (
        raw_names.where(F.col("pizza_id").isNotNull() & F.col("pizza_name").isNotNull())
        .groupBy("pizza_id")
        .agg(F.min("pizza_name").alias("pizza_name"))
    )


def topping_names(raw_toppings: DataFrame) -> DataFrame:
    """One name per ingredient id; ids without a name are left out."""
    return (
        raw_toppings.where(F.col("topping_id").isNotNull() & F.col("topping_name").isNotNull())
        .groupBy("topping_id")
        .agg(F.min("topping_name").alias("topping_name"))
    )


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Per order, the winning fix of each fixable column (latest ``fixed_at``, then ``fix_id``).

    Each output column is NULL when the column has no fix, else a struct whose
    ``new_value`` replaces the cell (a NULL ``new_value`` empties it).
    """
    named = fixes.withColumn("column_key", F.lower(F.trim("column_name")))
    aggs = [
        F.max(
            F.when(
                F.col("column_key") == name,
                F.struct("fixed_at", "fix_id", "new_value"),
            )
        ).alias(name)
        for name in FIXABLE_COLUMNS
    ]
    return named.where(F.col("column_key").isin(*FIXABLE_COLUMNS)).groupBy("order_id").agg(*aggs)


def apply_delivery_fixes(log: DataFrame, fixes: DataFrame) -> DataFrame:
    """Merge manual corrections into the raw delivery log, one output row per log row."""
    latest = latest_fixes(fixes).select(
        "order_id", *[F.col(c).alias(f"fix_{c}") for c in FIXABLE_COLUMNS]
    )
    joined = log.join(latest, "order_id", "left")
    return joined.select(
        "order_id",
        "runner_id",
        *[
            F.when(F.col(f"fix_{c}").isNotNull(), F.col(f"fix_{c}")["new_value"])
            .otherwise(F.col(c))
            .alias(c)
            for c in FIXABLE_COLUMNS
        ],
    )


def apply_corrections(df: DataFrame, corrections: DataFrame, key: str | list[str]) -> DataFrame:
    """Overwrite chosen cells of chosen rows: the general form of keyed ``UPDATE``s.

    ``corrections`` holds the key and any subset of ``df``'s columns, at most one
    row per key; a non-NULL cell replaces the original, a NULL cell keeps it.
    One left join on the key, then one projection.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fixed_cols = [c for c in corrections.columns if c not in keys]
    renamed = corrections.select(*keys, *[F.col(c).alias(f"_fix_{c}") for c in fixed_cols])
    joined = df.join(renamed, keys, "left")
    return joined.select(
        *[
            F.coalesce(F.col(f"_fix_{c}"), F.col(c)).cast(df.schema[c].dataType).alias(c) if c in fixed_cols else F.col(c)
            for c in df.columns
        ]
    )


def unmatched_fixes(log: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes that change nothing: unknown column names or orders absent from the log."""
    known_orders = log.select("order_id").where(F.col("order_id").isNotNull())
    unknown_order = fixes.join(known_orders, "order_id", "left_anti").withColumn(
        "problem", F.lit("unknown order")
    )
    unknown_column = fixes.where(
        ~F.lower(F.trim("column_name")).isin(*FIXABLE_COLUMNS)
    ).withColumn("problem", F.lit("unknown column"))
    return unknown_order.unionByName(unknown_column)


def order_starts(lines: DataFrame) -> DataFrame:
    """Order grain of lines: earliest line time, smallest customer and line count."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("order_start"),
            F.min("customer_id").alias("customer_id"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def _repair_condition(parsed, start):
    shifted = parsed + one_year()
    return (parsed < start) & (shifted >= start) & (shifted <= start + one_day())


def repair_pickup_year(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Pickups recorded one year too early, with the repaired time.

    A parsed pickup earlier than its order's first line is one year early when the
    time one year later lies 0 to 24 hours after that line.
    """
    starts = order_starts(lines).select("order_id", "order_start")
    parsed = (
        log.select("order_id", F.trim("pickup_time").alias("pickup_text"))
        .withColumn("parsed_pickup", pickup_timestamp("pickup_text"))
        .where(F.col("parsed_pickup").isNotNull())
        .distinct()
    )
    return (
        parsed.join(starts, "order_id")
        .where(_repair_condition(F.col("parsed_pickup"), F.col("order_start")))
        .select(
            "order_id",
            "pickup_text",
            "order_start",
            "parsed_pickup",
            (F.col("parsed_pickup") + one_year()).alias("repaired_pickup"),
        )
    )


def parse_log(fixed_log: DataFrame, starts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the (fixed) delivery log row by row, repairing pickup years; columns to ``keep`` stay as they are."""
    parsed = fixed_log.select(
        *keep,
        "order_id",
        "runner_id",
        pickup_timestamp("pickup_time").alias("parsed_pickup"),
        F.coalesce(distance_km("distance"), F.lit(0.0)).alias("distance"),
        F.coalesce(duration_min("duration"), F.lit(0.0)).alias("duration"),
        clean_text("cancellation").alias("cancellation"),
    )
    with_start = parsed.join(starts, "order_id", "left")
    pickup = F.when(
        _repair_condition(F.col("parsed_pickup"), F.col("order_start")),
        F.col("parsed_pickup") + one_year(),
    ).otherwise(F.col("parsed_pickup"))
    facts = [c for c in ORDER_FACTS if c in starts.columns]
    return with_start.select(
        *keep, "order_id", "runner_id", pickup.alias("pickup_time"), "distance", "duration", "cancellation", *facts
    )


def preference_key():
    """Struct whose minimum is the preferred log row of an order.

    Preference: a row with a pickup time, then the greatest runner id (NULL
    lowest), then the smallest cancellation (NULL lowest); the remaining fields
    break any tie so the choice never depends on row order.
    """
    return F.struct(
        F.col("pickup_time").isNull().alias("k1"),
        F.col("runner_id").isNull().alias("k2"),
        (-F.col("runner_id")).alias("k3"),
        F.col("cancellation").alias("k4"),
        F.col("pickup_time").alias("k5"),
        F.col("distance").alias("k6"),
        F.col("duration").alias("k7"),
        F.col("runner_id").alias("runner_id"),
    )


def from_preference(best: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Delivery columns from ``(order_id, best)`` rows of ``preference_key`` structs."""
    return best.select(
        "order_id",
        F.col("best.runner_id").alias("runner_id"),
        F.col("best.k5").alias("pickup_time"),
        F.col("best.k6").alias("distance"),
        F.col("best.k7").alias("duration"),
        F.col("best.k4").alias("cancellation"),
        *(extra or []),
    )


def one_row_per_order(parsed_log: DataFrame, keep_order_facts: bool = False) -> DataFrame:
    """Keep one delivery per order, the minimum of ``preference_key``.

    Expressed as a ``min`` aggregate so Spark combines rows map-side before the
    shuffle instead of sorting every row of an order.  With ``keep_order_facts``
    the order-grain facts of its lines (constant per order) are carried along,
    so reports needing both read the lines once.
    """
    facts = [c for c in ORDER_FACTS if keep_order_facts and c in parsed_log.columns]
    best = parsed_log.groupBy("order_id").agg(
        F.min(preference_key()).alias("best"), *[F.first(c).alias(c) for c in facts]
    )
    return from_preference(best, facts)


def delivery_outcomes(fixed_log: DataFrame) -> DataFrame:
    """Who delivered each order and how it ended: the same row per order as in ``deliveries``.

    The year repair moves a pickup but never makes or removes one, so questions about
    outcomes need no order lines. ``pickup_time`` is as logged: only test it for NULL.
    """
    pickup = pickup_timestamp("pickup_time")
    best = fixed_log.groupBy("order_id").agg(
        F.min(
            F.struct(
                pickup.isNull().alias("not_picked_up"),
                F.col("runner_id").isNull().alias("no_runner"),
                (-F.col("runner_id")).alias("runner_down"),
                clean_text("cancellation").alias("cancellation"),
                pickup.alias("pickup_time"),
                F.col("runner_id").alias("runner_id"),
            )
        ).alias("best")
    )
    return best.select("order_id", "best.runner_id", "best.pickup_time", "best.cancellation")


def clean_deliveries(log: DataFrame, fixes: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw delivery log to ``deliveries``: fixes, parsing, year repair, one row per order."""
    fixed = apply_delivery_fixes(log, fixes)
    return one_row_per_order(parse_log(fixed, order_starts(lines).select("order_id", "order_start")))


# Order-grain facts of an order's lines carried with its delivery by reports.
ORDER_FACTS = ("order_start", "customer_id", "line_count")


def join_order_facts(deliveries: DataFrame, starts: DataFrame, how: str = "inner") -> DataFrame:
    """Deliveries with the order facts of their lines (``inner``: only orders with lines).

    Deliveries that already carry the facts (``one_row_per_order(...,
    keep_order_facts=True)``) are used as they are, which saves a second scan
    and shuffle of the lines.
    """
    if all(c in deliveries.columns for c in ORDER_FACTS):
        return deliveries.where(F.col("order_start").isNotNull()) if how == "inner" else deliveries
    return deliveries.join(starts, "order_id", how)


def distance_values(log: DataFrame) -> DataFrame:
    """Every distinct raw distance text with the kilometres read from it."""
    parsed = distance_km("raw_distance")
    return (
        log.select(F.col("distance").alias("raw_distance"))
        .distinct()
        .select(
            "raw_distance",
            F.coalesce(parsed, F.lit(0.0)).alias("distance_km"),
            parsed.isNotNull().alias("parseable"),
        )
    )


def duration_values(log: DataFrame) -> DataFrame:
    """Every distinct raw duration text with the minutes read from it."""
    parsed = duration_min("raw_duration")
    return (
        log.select(F.col("duration").alias("raw_duration"))
        .distinct()
        .select(
            "raw_duration",
            F.coalesce(parsed, F.lit(0.0)).alias("duration_min"),
            parsed.isNotNull().alias("parseable"),
        )
    )


# Predicates over deliveries shared by the reports.
def picked_up():
    return F.col("pickup_time").isNotNull()


def timed():
    return F.col("duration") != 0


def not_cancelled():
    return F.col("cancellation").isNull()


# Reference SQL (DuckDB) for the clean layer, written independently of the
# DataFrame code above with string splitting, window functions and joins.  Tests
# run each report's reference query over the raw tables registered as views and
# compare it with the Spark result.  ``CLEAN_CTES`` defines lines, fixed_log,
# starts, deliveries, recipes, menu and tops (topping names).
def _sql_id_list(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR lower(trim({col})) IN ('', 'null', 'nan') THEN []::INTEGER[] "
        f"ELSE list_filter(list_transform(list_filter(list_transform(string_split({col}, ','), "
        f"lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+')), "
        f"lambda p: TRY_CAST(p AS INTEGER)), lambda x: x IS NOT NULL) END"
    )


def _sql_number(col: str, units: str) -> str:
    core = f"([0-9]+(\\.[0-9]+)?)\\s*({units})?"
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '(?i){core}') "
        f"THEN CAST(regexp_extract(trim({col}), '(?i)^{core}$', 1) AS DOUBLE) END"
    )


SQL_PICKUP = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(trim({c}), '%d-%m-%Y %H:%M:%S') END"
)

SQL_DISTANCE = _sql_number("{c}", "km|kms")
SQL_DURATION = _sql_number("{c}", "min|mins|minute|minutes")
SQL_ID_LIST = _sql_id_list("{c}")

CLEAN_CTES = f"""
lines AS (
  SELECT order_id, customer_id, pizza_id,
         {SQL_ID_LIST.format(c="exclusions")} AS exclusions,
         {SQL_ID_LIST.format(c="extras")} AS extras,
         order_time
  FROM customer_orders
),
fx AS (
  SELECT order_id, lower(trim(column_name)) AS col, new_value,
         row_number() OVER (PARTITION BY order_id, lower(trim(column_name))
                            ORDER BY fixed_at DESC, fix_id DESC) AS rn
  FROM delivery_fixes
  WHERE lower(trim(column_name)) IN ('pickup_time', 'distance', 'duration', 'cancellation')
),
fx_order AS (
  SELECT order_id,
         bool_or(col = 'pickup_time') AS has_p, max(new_value) FILTER (WHERE col = 'pickup_time') AS v_p,
         bool_or(col = 'distance') AS has_d, max(new_value) FILTER (WHERE col = 'distance') AS v_d,
         bool_or(col = 'duration') AS has_u, max(new_value) FILTER (WHERE col = 'duration') AS v_u,
         bool_or(col = 'cancellation') AS has_c, max(new_value) FILTER (WHERE col = 'cancellation') AS v_c
  FROM fx WHERE rn = 1 GROUP BY order_id
),
fixed_log AS (
  SELECT r.order_id, r.runner_id,
         CASE WHEN w.has_p THEN w.v_p ELSE r.pickup_time END AS pickup_time,
         CASE WHEN w.has_d THEN w.v_d ELSE r.distance END AS distance,
         CASE WHEN w.has_u THEN w.v_u ELSE r.duration END AS duration,
         CASE WHEN w.has_c THEN w.v_c ELSE r.cancellation END AS cancellation
  FROM runner_orders r LEFT JOIN fx_order w ON r.order_id = w.order_id
),
starts AS (
  SELECT order_id, min(order_time) AS order_start, min(customer_id) AS customer_id,
         count(*) AS line_count
  FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
),
parsed_log AS (
  SELECT f.order_id, f.runner_id,
         {SQL_PICKUP.format(c="f.pickup_time")} AS parsed_pickup,
         coalesce({SQL_DISTANCE.format(c="f.distance")}, 0.0::DOUBLE) AS distance,
         coalesce({SQL_DURATION.format(c="f.duration")}, 0.0::DOUBLE) AS duration,
         CASE WHEN f.cancellation IS NULL OR lower(trim(f.cancellation)) IN ('', 'null', 'nan')
              THEN NULL ELSE trim(f.cancellation) END AS cancellation,
         s.order_start
  FROM fixed_log f LEFT JOIN starts s ON f.order_id = s.order_id
),
repaired_log AS (
  SELECT order_id, runner_id, distance, duration, cancellation,
         CASE WHEN parsed_pickup < order_start
                   AND parsed_pickup + INTERVAL 1 YEAR >= order_start
                   AND parsed_pickup + INTERVAL 1 YEAR <= order_start + INTERVAL 24 HOURS
              THEN parsed_pickup + INTERVAL 1 YEAR ELSE parsed_pickup END AS pickup_time
  FROM parsed_log
),
deliveries AS (
  SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY pickup_time IS NULL, runner_id IS NULL, runner_id DESC,
               cancellation ASC NULLS FIRST, pickup_time ASC NULLS FIRST, distance, duration) AS rn
    FROM repaired_log) WHERE rn = 1
),
recipes AS (
  SELECT pizza_id, flatten(list(ids ORDER BY txt ASC NULLS FIRST)) AS toppings FROM (
    SELECT pizza_id, toppings AS txt, {SQL_ID_LIST.format(c="toppings")} AS ids
    FROM pizza_recipes WHERE pizza_id IS NOT NULL) GROUP BY pizza_id
),
menu AS (
  SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names
  WHERE pizza_id IS NOT NULL AND pizza_name IS NOT NULL GROUP BY pizza_id
),
tops AS (
  SELECT topping_id, min(topping_name) AS topping_name FROM pizza_toppings
  WHERE topping_id IS NOT NULL AND topping_name IS NOT NULL GROUP BY topping_id
),
picked_lines AS (
  SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM deliveries WHERE pickup_time IS NOT NULL)
)
"""


def with_clean_tables(body: str) -> str:
    """A full reference query: the clean-layer CTEs followed by ``body``."""
    return f"WITH {CLEAN_CTES}\n{body}"


CLEAN_ORDER_LINES_SQL = with_clean_tables("SELECT * FROM lines")

PARSE_RECIPES_SQL = with_clean_tables("SELECT pizza_id, toppings FROM recipes")

CLEAN_DELIVERIES_SQL = with_clean_tables("SELECT * FROM deliveries")

APPLY_DELIVERY_FIXES_SQL = with_clean_tables("SELECT * FROM fixed_log")

REPAIR_PICKUP_YEAR_SQL = with_clean_tables(
    """
SELECT DISTINCT p.order_id, p.pickup_text, s.order_start, p.parsed_pickup,
       p.parsed_pickup + INTERVAL 1 YEAR AS repaired_pickup
FROM (SELECT order_id, trim(pickup_time) AS pickup_text,
             """
    + SQL_PICKUP.format(c="pickup_time")
    + """ AS parsed_pickup
      FROM runner_orders) p
JOIN starts s ON p.order_id = s.order_id
WHERE p.parsed_pickup < s.order_start
  AND p.parsed_pickup + INTERVAL 1 YEAR >= s.order_start
  AND p.parsed_pickup + INTERVAL 1 YEAR <= s.order_start + INTERVAL 24 HOURS
"""
)

PARSE_DISTANCE_SQL = (
    "SELECT raw_distance, coalesce(v, 0.0::DOUBLE) AS distance_km, v IS NOT NULL AS parseable FROM "
    f"(SELECT raw_distance, {SQL_DISTANCE.format(c='raw_distance')} AS v FROM "
    "(SELECT DISTINCT distance AS raw_distance FROM runner_orders))"
)

PARSE_DURATION_SQL = (
    "SELECT raw_duration, coalesce(v, 0.0::DOUBLE) AS duration_min, v IS NOT NULL AS parseable FROM "
    f"(SELECT raw_duration, {SQL_DURATION.format(c='raw_duration')} AS v FROM "
    "(SELECT DISTINCT duration AS raw_duration FROM runner_orders))"
)
