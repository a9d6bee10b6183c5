"""Approximate aggregates for dashboards over very large histories.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``, exact
for small counts, where the sketch still lists its items) and quantiles
Spark's Greenwald-Khanna summaries (``percentile_approx``): both are mergeable
partial aggregates with bounded state, so they cost one pass and a small
shuffle however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.cleaning import timed

# log2 of the number of buckets of the HLL sketches: relative error about
# 1.04 / sqrt(2 ** lg_k), i.e. 0.8% per day and 0.4% over all orders.
DAILY_LG_K = 14
ORDERS_LG_K = 16
# Rank accuracy of the quantile summaries (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Share of all additions above which an extra counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def distinct_estimate(col: str, lg_k: int):
    """Estimated distinct count of ``col`` from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_customers_daily(lines: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    return lines.groupBy(F.to_date("order_time").alias("order_date")).agg(
        distinct_estimate("customer_id", lg_k).alias("distinct_customers")
    )


def approx_unique_orders(lines: DataFrame, lg_k: int = ORDERS_LG_K) -> DataFrame:
    return lines.agg(distinct_estimate("order_id", lg_k).alias("unique_customer_orders_approx"))


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        deliveries.where(timed() & F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("timed_deliveries"), q.alias("q"))
        .select(
            "runner_id",
            "timed_deliveries",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_extras(lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Extras added at least ``share`` of the time.

    The id domain is the ingredient list, so per-id counts are an aggregation
    with a handful of keys: partial counts are combined map-side and the counts
    are exact, which is within any error bound.  The total is attached with a
    window over those few per-id rows.
    """
    counts = lines.select(F.explode("extras").alias("add_on")).groupBy("add_on").agg(
        F.count(F.lit(1)).alias("estimated_count")
    )
    total = F.sum("estimated_count").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("estimated_count") >= F.lit(share) * F.col("_total")).drop(
        "_total"
    )
