"""Ranks over all rows of a table, without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.sources.storage import checkpointed


def value_ranks(df: DataFrame, column: str, weight: str | None = None, descending: bool = False) -> DataFrame:
    """``value, rows, before``: each distinct value of ``column``, how many rows have it, and how many come before it.

    Rows with ``before + 1`` have the usual rank with gaps; ``before + (rows + 1) / 2`` is the mean of
    the ranks that equal values take up. With a ``weight`` column each row counts that many times.

    Values are counted first, so a value that most rows share is one row here. They are then
    sorted into ranges; each range adds up its own rows and starts from the total of the ranges
    before it. The ranges are written to the checkpoint folder, so that both steps see the same ones.
    """
    order = F.desc("value") if descending else F.asc("value")
    counts = df.groupBy(F.col(column).alias("value")).agg(
        (F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("rows")
    )
    ranges = checkpointed(counts.repartitionByRange(order).withColumn("range", F.spark_partition_id()))
    # One row for each range, however many values there are.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum("rows").alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    lower = Window.partitionBy("range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("lower", F.coalesce(F.sum("rows").over(lower), F.lit(0)))
        .join(F.broadcast(starts), "range")
        .select("value", "rows", (F.col("start") + F.col("lower")).alias("before"))
    )


def with_rank(df: DataFrame, column: str, name: str, descending: bool = False) -> DataFrame:
    """``df`` with the rank of ``column`` over all rows; equal values share a rank and leave a gap."""
    ranks = value_ranks(df, column, descending=descending).select("value", (F.col("before") + 1).cast("int").alias(name))
    return df.join(ranks, F.col(column).eqNullSafe(F.col("value"))).select(*df.columns, name)
