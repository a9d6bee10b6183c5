"""Ratings: validated appends, the delivery report and rating summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.lookup import bounded_broadcast
from slicewise.functions.ranking import with_rank
from slicewise.operators.cleaning import join_order_facts, not_cancelled, with_clean_tables
from slicewise.operators.runners import seconds_between

RATING_COLUMNS = ("runner_id", "customer_id", "order_id", "rating")

# Prior weight, in ratings, of the overall mean in the smoothed runner rating.
SMOOTHING_WEIGHT = 10


def known_runner(df: DataFrame, runners: DataFrame, flag: str = "runner_known") -> DataFrame:
    """Add ``flag``: true when ``runner_id`` is NULL or present in ``runners``."""
    ids = bounded_broadcast(runners.select("runner_id").distinct().withColumn("_hit", F.lit(True)))
    return (
        df.join(ids, "runner_id", "left")
        .withColumn(flag, F.col("runner_id").isNull() | F.col("_hit").isNotNull())
        .drop("_hit")
    )


def validated_submissions(submissions: DataFrame, runners: DataFrame) -> DataFrame:
    """Submissions, copies removed, with ``batch_date`` and a ``valid`` flag."""
    unique = submissions.distinct()
    checked = known_runner(unique, runners)
    valid = (
        F.col("runner_known")
        & F.col("customer_id").isNotNull()
        & F.col("order_id").isNotNull()
        & (F.col("rating").isNull() | F.col("rating").between(1, 5))
    )
    return checked.withColumn("valid", valid).withColumn("batch_date", F.to_date("submitted_at"))


def rating_batches(validated: DataFrame) -> DataFrame:
    """One row per daily batch: its size, invalid rows and whether it is accepted."""
    return (
        validated.groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("rows_in_batch"), F.count_if(~F.col("valid")).alias("bad_rows"))
        .withColumn("accepted", F.col("bad_rows") == 0)
    )


def accepted_rows(validated: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of accepted batches, in the ratings table's columns plus ``batch_date``."""
    ok = batches.where("accepted").select("batch_date")
    return validated.join(ok, "batch_date", "left_semi").select(*RATING_COLUMNS, "batch_date")


def append_ratings(ratings: DataFrame, submissions: DataFrame, runners: DataFrame):
    """Validate daily batches; return ``(batch summary, ratings after the append)``."""
    validated = validated_submissions(submissions, runners)
    batches = rating_batches(validated)
    appended = ratings.select(*RATING_COLUMNS).unionByName(
        accepted_rows(validated, batches).drop("batch_date")
    )
    return batches, appended


def delivery_report(deliveries: DataFrame, starts: DataFrame, ratings: DataFrame) -> DataFrame:
    orders = join_order_facts(deliveries.where(not_cancelled()), starts)
    rated = orders.join(ratings.select("order_id", "rating"), "order_id", "left")
    return rated.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        F.col("order_start").alias("order_time"),
        "pickup_time",
        seconds_between("order_start", "pickup_time").alias("time_diff_seconds"),
        "duration",
        F.when(F.col("duration") != 0, F.col("distance") / F.col("duration")).alias("speed"),
        F.col("line_count").alias("total_pizzas"),
    )


def runner_rating_ranking(ratings: DataFrame, m: int = SMOOTHING_WEIGHT) -> DataFrame:
    rated = ratings.where(F.col("runner_id").isNotNull() & F.col("rating").isNotNull())
    per_runner = rated.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("ratings_count"), F.sum("rating").alias("rating_sum")
    )
    ratings_sum, count = per_runner.agg(F.sum("rating_sum"), F.sum("ratings_count")).first()
    overall_mean = F.lit(ratings_sum / count if count else None).cast("double")
    smoothed = (F.col("rating_sum") + F.lit(m) * overall_mean) / (F.col("ratings_count") + F.lit(m))
    means = per_runner.select(
        "runner_id",
        "ratings_count",
        (F.col("rating_sum") / F.col("ratings_count")).alias("avg_rating"),
        smoothed.alias("smoothed_rating"),
    )
    return with_rank(means, "smoothed_rating", "rating_rank", descending=True)


def rating_distribution_by_runner(ratings: DataFrame) -> DataFrame:
    counts = ratings.groupBy("runner_id", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    w = Window.partitionBy("runner_id")
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("ratings") / F.sum("ratings").over(w))


def rating_consistency(ratings: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Rating rows that disagree with the order they rate, with the issues found."""
    per_order = ratings.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n_ratings"))
    customers = (
        lines.where(F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("_c_order"), F.col("customer_id").alias("_line_customer"))
        .distinct()
        .withColumn("_match", F.lit(True))
    )
    has_lines = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_has_lines", F.lit(True)
    )
    d = deliveries.select(
        "order_id", F.col("runner_id").alias("_d_runner"), F.col("cancellation").alias("_d_cancel"),
        F.lit(True).alias("_delivered"),
    )
    joined = (
        ratings.join(d, "order_id", "left")
        .join(per_order, "order_id", "left")
        .join(has_lines, "order_id", "left")
        .join(
            customers,
            (F.col("order_id") == F.col("_c_order")) & (F.col("customer_id") == F.col("_line_customer")),
            "left",
        )
    )
    issues = F.filter(
        F.array(
            F.when(F.col("_delivered").isNull(), F.lit("no_delivery")),
            F.when(F.col("_d_cancel").isNotNull(), F.lit("cancelled")),
            F.when(
                F.col("runner_id").isNotNull() & F.col("_delivered").isNotNull()
                & ~F.col("runner_id").eqNullSafe(F.col("_d_runner")),
                F.lit("runner_mismatch"),
            ),
            F.when(F.col("_has_lines").isNotNull() & F.col("_match").isNull(), F.lit("customer_mismatch")),
            F.when(F.col("_n_ratings") > 1, F.lit("repeat_rating")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        joined.select("order_id", "runner_id", "customer_id", "rating", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


DELIVERY_REPORT_SQL = with_clean_tables(
    """
SELECT s.customer_id, d.order_id, d.runner_id, r.rating, s.order_start AS order_time, d.pickup_time,
       CAST(epoch(d.pickup_time) - epoch(s.order_start) AS BIGINT) AS time_diff_seconds,
       d.duration, CASE WHEN d.duration != 0 THEN d.distance / d.duration END AS speed,
       s.line_count AS total_pizzas
FROM deliveries d JOIN starts s ON d.order_id = s.order_id
LEFT JOIN runner_rating r ON r.order_id = d.order_id
WHERE d.cancellation IS NULL
"""
)

RUNNER_RATING_RANKING_SQL = """
WITH rated AS (SELECT * FROM runner_rating WHERE runner_id IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT CAST(sum(rating) AS DOUBLE) / count(*) AS mean FROM rated),
per AS (SELECT runner_id, count(*) AS n, sum(rating) AS s FROM rated GROUP BY runner_id)
SELECT runner_id, n AS ratings_count, CAST(s AS DOUBLE) / n AS avg_rating,
       (s + 10 * c.mean) / (n + 10) AS smoothed_rating,
       CAST(rank() OVER (ORDER BY (s + 10 * c.mean) / (n + 10) DESC) AS INTEGER) AS rating_rank
FROM per, c
"""

RATING_DISTRIBUTION_BY_RUNNER_SQL = """
SELECT runner_id, rating, count(*) AS ratings,
       CAST(100 AS DOUBLE) * count(*) / sum(count(*)) OVER (PARTITION BY runner_id) AS share_pct
FROM runner_rating GROUP BY runner_id, rating
"""

RATING_CONSISTENCY_SQL = with_clean_tables(
    """
SELECT * FROM (
  SELECT r.order_id, r.runner_id, r.customer_id, r.rating,
    list_filter([
      CASE WHEN d.order_id IS NULL THEN 'no_delivery' END,
      CASE WHEN d.cancellation IS NOT NULL THEN 'cancelled' END,
      CASE WHEN r.runner_id IS NOT NULL AND d.order_id IS NOT NULL
                AND r.runner_id IS DISTINCT FROM d.runner_id THEN 'runner_mismatch' END,
      CASE WHEN EXISTS (SELECT 1 FROM lines l WHERE l.order_id = r.order_id)
                AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.order_id = r.order_id
                                AND l.customer_id = r.customer_id) THEN 'customer_mismatch' END,
      CASE WHEN (SELECT count(*) FROM runner_rating x WHERE x.order_id = r.order_id) > 1
           THEN 'repeat_rating' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM runner_rating r LEFT JOIN deliveries d ON r.order_id = d.order_id)
WHERE len(issues) > 0
"""
)
