"""Removing lines that many sites share.

A line's spread is the number of distinct sites that have it. HyperLogLog sketches, one for
each line hash, estimate it: tasks build them on their rows and Spark merges them, so that
a line on every page costs no more than another. Lines whose estimate is close to the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import join_small, settled

#: Sites from which on a line is boilerplate, and how far off an estimate may be.
MIN_SITES, MARGIN = 8, 0.25


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _rows(docs: DataFrame, site: str) -> DataFrame:
    """A row for each line with more than blanks; null sites are one site."""
    lines = docs.select("doc_id", F.coalesce(F.col(site), F.lit("")).alias("site"),
                        F.xxhash64("doc_id", "text").alias("doc"), F.explode(_lines(F.col("text"))).alias("line"))
    return lines.filter(F.col("line").rlike(r"[^\s]")).select("doc_id", "site", "doc", F.xxhash64("line").alias("line"))


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` (hash), ``sites`` and ``owner`` for lines of at least ``min_sites`` sites; the owner is the least doc_id."""
    lines = _rows(docs, site)
    spread = settled(
        lines.groupBy("line").agg(F.hll_sketch_agg("site").alias("sketch"), F.min("doc_id").alias("owner"), F.count("*").alias("n"))
        .filter(F.col("n") >= min_sites)
        .select("line", "owner", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    close = spread.filter(F.col("sites") <= min_sites * (1 + MARGIN)).select("line", F.lit(True).alias("close"))
    exact = join_small(lines.select("line", "site"), settled(close), ["line"]).filter("close").distinct()
    exact = exact.groupBy("line").agg(F.count("*").alias("exact"))
    sites = F.coalesce("exact", "sites")
    return settled(spread.join(exact, "line", "left").filter(sites >= min_sites).select("line", "owner", sites.alias("sites")))


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_lines, n_removed, text``.

    Lines of at least ``min_sites`` sites are removed wherever they stand but in the document
    with the least doc_id, so that nothing is lost. Lines of blanks stay. A null text is empty.
    """
    shared = shared_lines(docs, site, min_sites)
    found = join_small(_rows(docs, site), shared, ["line"]).filter("sites is not null and not doc_id <=> owner")
    drop = settled(found.groupBy("doc").agg(F.collect_set("line").alias("drop")))
    lines = _lines(F.col("text"))
    marked = join_small(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc")), drop, ["doc"])
    kept = F.when(F.col("drop").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("drop", F.xxhash64(line)))
    )
    return marked.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(kept)).cast("long").alias("n_removed"),
        F.array_join(kept, "\n").alias("text"),
    )
