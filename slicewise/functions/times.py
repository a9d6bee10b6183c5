"""Differences of zone-less timestamps that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _between(start, end) -> Column:
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval second")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, cut towards zero."""
    return _between(start, end).cast("bigint")


def exact_seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with their microseconds, as a decimal."""
    return _between(start, end).cast("decimal(18,6)")
