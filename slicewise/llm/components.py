"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import settled


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots, the least node of each component.

    Alternating large-star and small-star steps (Kiveris and others, 2014): each hangs
    neighbours on the least node near them, until only stars are left. Both are aggregations
    and joins, so that no task holds a component. Long numbers serve as nodes.
    """
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    while True:
        stars = settled(_small_star(_large_star(stars)))
        ends = stars.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
            stars.select(F.col("root").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
        )
        uses = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if uses.filter("hangs > 1 or hangs = 1 and holds = 1").isEmpty():
            return stars


def _large_star(stars: DataFrame) -> DataFrame:
    """Larger neighbours of each node hang on its least neighbour or on itself."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours hang on the least of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    others = stars.join(least, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return others.unionByName(least.withColumnRenamed("least", "root")).distinct()
