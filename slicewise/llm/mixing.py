"""Mixing sources to target weights by entropy balancing.

Each source has a number of words that the mix should take from it. Document rates start at
one copy and are changed as little as possible, in relative entropy, so that the expected
words of each source meet its target. The solution tilts rates exponentially in the
document's size, bent so that it stays below the most copies a document may have:
``rate = cap * e^u / (cap - 1 + e^u)`` with ``u = tilt * size / mean size``. The tilt is the
root of the convex dual's gradient, found by Newton's method. The dual falls apart by source,
so Spark solves all sources side by side, each on sums over bands of document sizes.

Rates are then rounded into whole copies. The remainders are drawn in a random but
repeatable order until the source's target is met, so that a total is off by about half a
document, and by a few ten-thousandths for large sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.llm.common import join_small, settled, word_count

WEIGHTS = (5, 2, 1)
CAP = 3
SIZE_BANDS_PER_DOUBLING = 16
DRAW_BANDS = 4096
NEWTON_STEPS = 60
#: Beyond this tilt, rates are 0 or the cap for documents of any realistic size.
MAX_TILT = 1e7


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = CAP) -> DataFrame:
    """Adds ``target`` to ``sizes``, a row for each source with its ``source_size``.

    Sources in order of their names' code points, null last, weigh ``weights`` in turn and
    share the sum of all sizes. None gets more than ``cap`` times its size; what is over is
    shared among the others by weight, until none is above. That is the level at which
    ``least(cap * size, weight * level)`` adds up to the sum: the largest that any split into
    capped and other sources gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sizes.withColumn(
        "weight", F.element_at(turn, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * float(cap))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "most", "level")
    )


def _rate(tilt: Column, relative_size: Column, cap: float) -> Column:
    return cap / (1 + (cap - 1) * F.exp(-tilt * relative_size))


def _solve_tilt(bands: Column, mean: Column, target: Column, cap: float) -> Column:
    """The tilt at which the expected words of a source's size bands meet its target.

    Newton's steps, kept inside the interval that is known to hold the root; a step that
    would leave it halves it instead.
    """

    def add(sums: Column, band: Column) -> Column:
        x = band["words"] / band["docs"] / mean
        rate = _rate(sums["tilt"], x, cap)
        return F.struct(
            sums["tilt"].alias("tilt"),
            (sums["over"] + band["words"] * rate).alias("over"),
            (sums["slope"] + band["words"] * x * rate * (1 - rate / cap)).alias("slope"),
        )

    def step(state: Column, _: Column) -> Column:
        start = F.struct(state["tilt"].alias("tilt"), (-target).alias("over"), F.lit(0.0).alias("slope"))

        def move(sums: Column) -> Column:
            low = F.when(sums["over"] < 0, state["tilt"]).otherwise(state["low"])
            high = F.when(sums["over"] > 0, state["tilt"]).otherwise(state["high"])
            return F.struct(low.alias("low"), high.alias("high"),
                            (state["tilt"] - F.try_divide(sums["over"], sums["slope"])).alias("next"))

        def inside(s: Column) -> Column:
            ok = (s["next"] >= s["low"]) & (s["next"] <= s["high"])
            return F.struct(F.when(ok, s["next"]).otherwise((s["low"] + s["high"]) / 2).alias("tilt"),
                            s["low"].alias("low"), s["high"].alias("high"))

        moved = F.transform(F.array(F.aggregate(bands, start, add)), move)
        return F.transform(moved, inside)[0]

    first = F.struct(F.lit(0.0).alias("tilt"), F.lit(-MAX_TILT).alias("low"), F.lit(MAX_TILT).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), first, step)["tilt"]


def _draw() -> Column:
    """Where a document stands when its source's remainders are drawn: early if its remainder is large.

    A number in [0, 1) from the document's id and text, so that reruns agree, divided by the
    remainder; then mapped to a band.
    """
    u = F.pmod(F.col("draw_key"), F.lit(1 << 40)) / float(1 << 40)
    odds = F.try_divide(u, F.col("rate") - F.floor("rate"))
    return F.least(F.floor(odds / (1 + odds) * DRAW_BANDS), F.lit(DRAW_BANDS)).cast("int")


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": word_count(), "draw_key": F.xxhash64("doc_id", "text")})


def _rated(rows: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    joined = join_small(rows, sources, ["source"])
    rate = F.when(F.col("size") == 0, 0.0).otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean_size"), cap))
    return joined.withColumn("rate", F.when(rate > cap - 1e-9, F.lit(float(cap))).otherwise(rate))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = CAP) -> tuple[DataFrame, DataFrame]:
    """What each source takes, a row for each, and the measured documents without their texts."""
    rows = settled(_measured(docs).select("doc_id", "source", "size", "draw_key"))
    band = F.floor(F.log2(F.greatest("size", F.lit(1))) * SIZE_BANDS_PER_DOUBLING)
    bands = rows.groupBy("source", band.alias("band"), (F.col("size") > 0).alias("full")).agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    sizes = bands.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.when(F.col("full"), F.col("docs"))).alias("full_docs"),
        F.collect_list(F.when(F.col("full"), F.struct("words", "docs"))).alias("bands"),
    )
    mean = F.coalesce(F.col("source_size") / F.col("full_docs"), F.lit(1.0))
    # Bands are put in order, as sums of doubles depend on it.
    tilt = _solve_tilt(F.array_sort("bands"), F.col("mean_size"), F.col("target"), float(cap))
    sources = settled(
        source_targets(sizes, weights, cap).withColumn("mean_size", mean)
        .select("source", "source_size", "target", "mean_size", tilt.alias("tilt"))
    )

    drawn = _rated(rows, sources, cap).groupBy("source", "target", _draw().alias("draw")).agg(
        F.sum(F.floor("rate") * F.col("size")).alias("whole"),
        F.sum(F.when(F.col("rate") > F.floor("rate"), F.col("size")).otherwise(0)).alias("more"),
    )
    so_far = Window.partitionBy("source").orderBy(F.col("draw").asc_nulls_last())
    missing = F.col("target") - F.sum("whole").over(Window.partitionBy("source"))
    taken = F.sum("more").over(so_far) - F.col("more") / 2 <= missing
    last = (
        drawn.select("source", F.when(taken & (F.col("more") > 0), F.col("draw")).alias("draw"))
        .groupBy("source").agg(F.coalesce(F.max("draw"), F.lit(-1)).alias("last_draw"))
    )
    return settled(join_small(sources, settled(last), ["source"])), rows


def _copies(rows: DataFrame, sources: DataFrame, cap: int) -> DataFrame:
    more = (F.col("rate") > F.floor("rate")) & (_draw() <= F.col("last_draw"))
    return _rated(rows, sources, cap).withColumn("copies", F.floor("rate") + F.coalesce(more, F.lit(False)).cast("long"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """How the mix takes each document: ``doc_id, size, source_size, target, taken, copies, rate``.

    ``size`` counts words, 0 for a null text; ``taken`` is ``copies`` times ``size``, and
    ``source_size`` and ``target`` belong to the document's source. Documents without words
    are never taken. An empty table gives an empty report.
    """
    sources, rows = plan_mix(docs, weights, cap)
    return _copies(rows, sources, cap).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, columns unchanged."""
    sources, _ = plan_mix(docs, weights, cap)
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "doc_id", "source", "text")
    rows = _copies(_measured(own), sources, cap)
    repeated = F.explode(F.array_repeat("doc", F.col("copies").cast("int")))
    return rows.select(repeated.alias("doc")).select("doc.*")
