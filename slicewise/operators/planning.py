"""Planning from past demand: unusual hours, and when to buy how much of each ingredient."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hours are reported if so many or so few orders are less likely than this.
TAIL = 0.001
#: What a purchase costs, in the cost of keeping a portion for a night.
PURCHASE_COST = 10_000


def _log_factorial(k: Column) -> Column:
    """The logarithm of ``k!``, from Stirling's series where the factorial doesn't fit a long number."""
    x = F.greatest(k, F.lit(20)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def poisson_tail(k: Column, mean: Column) -> Column:
    """The probability that a Poisson variable is at least as far from its ``mean`` as ``k``, on the same side.

    Terms are added from ``k`` outwards, each a ratio below one of the term before. Ten standard
    deviations hold all that counts.
    """
    up = k > mean
    first = F.exp(k * F.log(mean) - mean - _log_factorial(k))
    steps = F.when(up, 20 + 10 * F.sqrt(k.cast("double"))).otherwise(F.least(k, 20 + 10 * F.sqrt(mean))).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(state: Column, step: Column) -> Column:
        term = state["term"] * F.when(up, mean / (k + step)).otherwise((k - step + 1) / mean)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    return first * F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")), start, add)["sum"]


def volume_anomalies(lines: DataFrame, tail: float = TAIL) -> DataFrame:
    """``hour_start, orders, expected_orders, direction``: hours with far more or fewer orders than usual.

    An order counts in the hour of its earliest line. ``expected_orders`` is the mean over all hours of the same weekday
    and time, from the first hour with an order to the last, hours without any included.
    """
    starts = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_time").alias("time"))
    # Cutting times off to the hour would go through the session's time zone.
    hour = F.expr("make_timestamp_ntz(year(time), month(time), day(time), hour(time), 0, 0)")
    counts = starts.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("orders"))
    hours = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start")
    )
    every = hours.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("orders", F.lit(0)).alias("orders"), F.dayofweek("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")
    )
    usual = every.groupBy("weekday", "hour").agg((F.sum("orders") / F.count(F.lit(1))).alias("expected_orders"))
    unlike = every.join(usual, ["weekday", "hour"]).where("orders != expected_orders")
    return unlike.where(poisson_tail(F.col("orders"), F.col("expected_orders")) < tail).select(
        "hour_start", "orders", "expected_orders", F.when(F.col("orders") > F.col("expected_orders"), "high").otherwise("low").alias("direction")
    )


def restock_plan(demand: DataFrame, purchase_cost: int = PURCHASE_COST) -> DataFrame:
    """``topping_name, purchase_date, portions``: the cheapest purchases that meet each day's ``demand``.

    ``demand`` has ``topping_name, order_date, quantity``. A purchase costs ``purchase_cost``, and each portion 1 for each
    night that it is kept. Of equally cheap plans the one with the latest last purchase wins, then
    with the latest before it, and so on.

    The cheapest plan up to a day ends with a purchase on some day, after the cheapest plan up to the day before
    (Wagner and Whitin, 1958). Each ingredient is one row with its days in order, at most those of the calendar.
    """
    day = F.unix_date("order_date").cast("long")
    rows = demand.where("quantity > 0").groupBy("topping_name").agg(
        F.array_sort(F.collect_list(F.struct(day.alias("day"), F.col("quantity").cast("long").alias("quantity")))).alias("days")
    )
    # Few rows, but much work in each.
    rows = rows.repartition(demand.sparkSession.sparkContext.defaultParallelism, "topping_name")
    # Portions, and portions times days, needed before each day; then the cost of storage is a difference.
    sums = rows.selectExpr("topping_name", "days", """
        aggregate(days, array(struct(0L as portions, 0L as moments)), (done, d) -> array_append(done,
          struct(element_at(done, -1).portions + d.quantity as portions, element_at(done, -1).moments + d.quantity * d.day as moments))) as sums
    """)
    # plans[j]: cost up to the j-th day and, negated so that the latest wins, the day of the last purchase.
    # A day's portions are never kept for more nights than a purchase of their own would cost.
    plans = sums.selectExpr("topping_name", "days", "sums", f"""
        aggregate(sequence(1, size(days)), array(struct(0L as cost, 0 as bought)), (done, j) -> array_append(done, array_min(
          transform(sequence(cast(greatest(1L, j - {int(purchase_cost)}L div days[j - 1].quantity) as int), j), i -> struct(
            done[i - 1].cost + {int(purchase_cost)}L + sums[j].moments - sums[i - 1].moments
              - days[i - 1].day * (sums[j].portions - sums[i - 1].portions) as cost, -i as bought))))) as plans
    """)
    purchases = plans.selectExpr("topping_name", """
        explode(aggregate(days, struct(size(days) as upto, cast(array() as array<struct<day: bigint, portions: bigint>>) as found),
          (s, d) -> if(s.upto = 0, s, struct(-plans[s.upto].bought - 1 as upto, array_append(s.found, struct(
            days[-plans[s.upto].bought - 1].day as day,
            sums[s.upto].portions - sums[-plans[s.upto].bought - 1].portions as portions)) as found))).found) as purchase
    """)
    return purchases.select("topping_name", F.date_from_unix_date(F.col("purchase.day").cast("int")).alias("purchase_date"), "purchase.portions")
