"""Lookups against small dimension tables (menu, ingredients).

The menu and the ingredient list do not grow with order volume, but their size
is still checked before they are shipped to every task: a table over the bound
is joined the ordinary way instead (sort-merge or shuffled hash join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000
# Largest lookup inlined into the plan as a literal map (it travels with every task).
MAX_INLINE_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df``."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def literal_map(df: DataFrame, key: str, value: str, max_rows: int | None = None) -> Column | None:
    """A literal ``map<key, value>`` column built from a small table, or None.

    Returns None when the table has more than ``max_rows`` rows, so callers fall
    back to a join.  Keys must be unique.
    """
    max_rows = min(MAX_INLINE_ROWS, MAX_BROADCAST_ROWS) if max_rows is None else max_rows
    rows = df.select(key, value).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    if not rows:
        key_type = df.schema[key].dataType.simpleString()
        value_type = df.schema[value].dataType.simpleString()
        return F.lit(None).cast(f"map<{key_type},{value_type}>")
    keys = F.array(*[F.lit(r[0]) for r in rows]).cast(f"array<{df.schema[key].dataType.simpleString()}>")
    values = F.array(*[F.lit(r[1]) for r in rows]).cast(f"array<{df.schema[value].dataType.simpleString()}>")
    return F.map_from_arrays(keys, values)
