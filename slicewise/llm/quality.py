"""Quality rules whose thresholds come from the corpus itself.

Two fixed rules reject texts that are too short or repeat themselves. What else counts as
odd depends on where a text is from: tables are normal for one source and junk for another.
So each language and source gets its own thresholds, from quantile sketches that tasks build
over their rows and Spark merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import join_small, settled, text_bytes
from slicewise.llm.words import run_hashes, word_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: Shares that mark junk when they are high, each with the least spread that it is allowed.
#: A text is odd where a share is over the group's median by SPREADS times the distance from
#: the tenth percentile to the median, or times the least spread if that is more.
MEASURES = {
    "symbols_per_word": 0.05,
    "word_length": 1.5,
    "duplicate_lines": 0.15,
    "doubled_words": 0.05,
    "capital_letters": 0.1,
}
SPREADS = 4.0

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_doubled", "n_capital")


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many words stand in a window of ``window`` words that occurs twice or more, the first one included."""
    windows = run_hashes(words, window)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = order[np.append(same, False) | np.append(False, same)]
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` for one text."""
    words = word_hashes(text)
    data = np.frombuffer(text, np.uint8)
    seen: set[bytes] = set()
    repeated = lines = 0
    for line in text.split(b"\n"):
        if line.strip():
            lines += 1
            repeated += line in seen
            seen.add(line)
    letters = len(text.decode()) - sum(map(text.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    return (
        len(words), letters, sum(text.count(s) for s in SYMBOLS), repeated, repeated_words(words), lines,
        int((words[1:] == words[:-1]).sum()), int(((data >= ord("A")) & (data <= ord("Z"))).sum()),
    )


def _count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_counts(t) for t in batch], columns=list(_COUNTS), dtype="int64")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed`` and ``shares``, the measures that thresholds apply to."""
    n = F.greatest(F.col("counts.n_words"), F.lit(1))
    shares = {
        "symbols_per_word": F.col("counts.n_symbols") / n,
        "word_length": F.col("counts.word_chars") / n,
        "duplicate_lines": F.col("counts.n_dup_lines") / F.greatest(F.col("counts.n_lines"), F.lit(1)),
        "doubled_words": F.col("counts.n_doubled") / n,
        "capital_letters": F.col("counts.n_capital") / F.greatest(F.col("counts.word_chars"), F.lit(1)),
    }
    failed = (F.col("counts.n_words") < MIN_WORDS) | (
        100 * F.col("counts.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("counts.n_words")
    )
    count = F.pandas_udf(_count, ", ".join(f"{c} long" for c in _COUNTS))
    return docs.withColumn("counts", count(text_bytes())).withColumns(
        {"base_failed": failed, "shares": F.struct(*(shares[m].alias(m) for m in MEASURES))}
    )


def thresholds(rows: DataFrame) -> DataFrame:
    """The highest accepted share of each measure by ``lang`` and ``source``, from the rows that pass the fixed rules."""
    sketches = rows.filter("not base_failed").groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(f"shares.{m}").alias(m) for m in MEASURES)
    )

    def most(measure: str, least_spread: float) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.1, 0.5))
        return middle + SPREADS * F.greatest(middle - low, F.lit(least_spread))

    return settled(sketches.select("lang", "source", F.struct(*(most(m, s).alias(m) for m, s in MEASURES.items())).alias("most")))


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` with ``kept``; a group without thresholds has no row that passes the fixed rules."""
    odd = F.lit(False)
    for m in MEASURES:
        odd = odd | F.coalesce(F.col(f"shares.{m}") > F.col(f"most.{m}"), F.lit(False))
    return join_small(rows, limits, ["lang", "source"]).withColumn("kept", ~F.col("base_failed") & ~odd)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    A null text has no words and fails. Null languages and sources are groups of their own.
    """
    rows = settled(measured(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    return judged(rows, thresholds(rows)).select(
        "doc_id", *(f"counts.{c}" for c in _COUNTS[:5]), "base_failed", "kept"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that all rules accept, columns unchanged.

    Texts are counted twice, for thresholds and for the verdict, so that they are never moved.
    """
    limits = thresholds(measured(docs.select("lang", "source", "text")))
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "lang", "source", "text")
    return judged(measured(own), limits).filter("kept").select("doc.*")
