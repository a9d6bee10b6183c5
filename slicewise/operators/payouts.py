"""What runners were known to be owed on each payday, as manual corrections came in.

A correction counts from the first payday after it was made. Each order therefore has a few versions: the
log as it stands, and one for each payday on which more of its corrections are known. Only changes from one
version to the next are added up, so orders without corrections are counted once, whatever the
number of paydays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.cleaning import FIXABLE_COLUMNS, not_cancelled, parse_log, picked_up, preference_key
from slicewise.operators.insights import week_start
from slicewise.operators.pricing import DEFAULT_RATE_PER_KM
from slicewise.operators.runners import EXACT

#: Smaller changes are rounding.
LEAST_CHANGE = 0.005


def known_fixes(fixes: DataFrame) -> DataFrame:
    """``order_id, known_from`` and the winning fix of each column among those known on the payday ``known_from``.

    Orders with fixes also get a version without any, whose ``known_from`` is NULL.
    """
    named = fixes.select(
        "order_id", F.lower(F.trim("column_name")).alias("name"), F.date_add(week_start("fixed_at"), 7).alias("known_from"),
        F.struct("fixed_at", "fix_id", "new_value").alias("fix"),
    ).where(F.col("name").isin(*FIXABLE_COLUMNS))
    # The version without fixes is a row of its own that has none.
    rows = named.select(
        "order_id", F.explode(F.array(F.struct("known_from", "name", "fix"), F.lit(None))).alias("row")
    ).select("order_id", "row.*")
    latest = rows.groupBy("order_id", "known_from").agg(
        *(F.max(F.when(F.col("name") == name, F.col("fix"))).alias(name) for name in FIXABLE_COLUMNS)
    )
    so_far = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("known_from"))
    return latest.select("order_id", "known_from", *(F.max(name).over(so_far).alias(f"fix_{name}") for name in FIXABLE_COLUMNS))


def delivery_versions(log: DataFrame, fixes: DataFrame, starts: DataFrame) -> DataFrame:
    """One delivery for each order and ``known_from``: as the clean deliveries would be if no later fixes existed."""
    joined = log.join(known_fixes(fixes), "order_id", "left")
    fixed = joined.select(
        "known_from", "order_id", "runner_id",
        *(
            F.when(F.col(f"fix_{c}").isNotNull(), F.col(f"fix_{c}.new_value")).otherwise(F.col(c)).alias(c)
            for c in FIXABLE_COLUMNS
        ),
    )
    parsed = parse_log(fixed, starts, keep=("known_from",))
    best = parsed.groupBy("order_id", "known_from").agg(F.min(preference_key()).alias("best"))
    return best.select(
        "order_id", "known_from", "best.runner_id", F.col("best.k5").alias("pickup_time"),
        F.col("best.k6").alias("distance"), F.col("best.k4").alias("cancellation"),
    )


def payout_as_known(log: DataFrame, fixes: DataFrame, starts: DataFrame, rate_per_km: float = DEFAULT_RATE_PER_KM) -> DataFrame:
    """``runner_id, week_start, payday, known_payout, change`` for each payday that changes a week's pay.

    Paydays are Mondays; a week is first paid on the one after it. ``known_payout`` is what the fixes made
    before the payday give, ``change`` what it adds to the payday before.
    """
    paid = not_cancelled() & picked_up() & F.col("runner_id").isNotNull()
    share = F.when(paid, F.struct("runner_id", week_start("pickup_time").alias("week_start"), F.col("distance").cast(EXACT).alias("km")))
    versions = delivery_versions(log, fixes, starts).select("order_id", "known_from", share.alias("now"))
    in_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("known_from"))
    steps = versions.withColumn("before", F.lag("now").over(in_order)).select(
        "known_from", F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("now").alias("share")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("share"))
        )).alias("step")
    ).where("step.share is not null")
    changes = steps.select(
        "step.share.runner_id", "step.share.week_start",
        F.greatest("known_from", F.date_add("step.share.week_start", 7)).alias("payday"),
        (F.col("step.sign") * F.col("step.share.km")).alias("km"),
    ).groupBy("runner_id", "week_start", "payday").agg(F.sum("km").alias("km"))
    so_far = Window.partitionBy("runner_id", "week_start").orderBy("payday")
    known = changes.withColumn("known_km", F.sum("km").over(so_far))
    return known.select(
        "runner_id", "week_start", "payday",
        (F.lit(rate_per_km) * F.col("known_km").cast("double")).alias("known_payout"),
        (F.lit(rate_per_km) * F.col("km").cast("double")).alias("change"),
    ).where(F.abs("change") >= LEAST_CHANGE)
