"""Parsing of the text columns of the raw tables into typed values.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (end of text) rather than $, which would also accept a
# trailing line break.

# Placeholder texts that mean "no value", compared after trimming and lower-casing.
MISSING_TOKENS = ("", "null", "nan")

# A whole, unsigned decimal integer: one element of an id list.
INTEGER_PATTERN = r"^[0-9]+\z"

# Distance text: a number, optional spaces, then an optional kilometre suffix.
DISTANCE_PATTERN = r"(?i)^([0-9]+(\.[0-9]+)?)\s*(km|kms)?\z"

# Duration text: a number, optional spaces, then an optional minute suffix.
DURATION_PATTERN = r"(?i)^([0-9]+(\.[0-9]+)?)\s*(min|mins|minute|minutes)?\z"

# Pickup text in the delivery log's own format, dd-MM-yyyy HH:mm:ss.
PICKUP_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

PICKUP_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the text is NULL or a placeholder for "no value"."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*MISSING_TOKENS)


def clean_text(c) -> Column:
    """The trimmed text, or NULL when it is a placeholder for "no value"."""
    c = _col(c)
    return F.when(~is_missing(c), F.trim(c))


def id_list(c) -> Column:
    """Parse an id list written as text, such as ``'4, 6'``, into ``array<int>``.

    Missing text gives an empty list, never NULL.  Pieces are split on commas and
    trimmed; pieces that are not whole integers (junk text) are dropped.  Order and
    repeats are kept.
    """
    c = _col(c)
    pieces = F.filter(
        F.transform(F.split(c, ","), lambda p: F.trim(p)),
        lambda p: p.rlike(INTEGER_PATTERN),
    )
    ids = F.filter(F.transform(pieces, lambda p: p.try_cast("int")), lambda x: x.isNotNull())
    return F.when(is_missing(c), F.array().cast("array<int>")).otherwise(ids)


def junk_pieces(c) -> Column:
    """The pieces of an id list that are not whole integers, trimmed and lower-cased; none if the text is missing."""
    c = _col(c)
    pieces = F.filter(
        F.transform(F.split(c, ","), lambda p: F.lower(F.trim(p))),
        lambda p: (p != "") & ~p.rlike(INTEGER_PATTERN),
    )
    return F.when(is_missing(c), F.array().cast("array<string>")).otherwise(pieces)


def has_unparseable_piece(c) -> Column:
    """True when a non-missing id list holds a piece that is not an integer."""
    c = _col(c)
    bad = F.exists(
        F.transform(F.split(c, ","), lambda p: F.trim(p)),
        lambda p: ~p.rlike(INTEGER_PATTERN),
    )
    return F.when(is_missing(c), F.lit(False)).otherwise(bad)


def _number(c, pattern: str) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1).cast("double"))


def distance_km(c) -> Column:
    """Kilometres from text such as ``'13.4 km'``; NULL when nothing parses."""
    return _number(c, DISTANCE_PATTERN)


def duration_min(c) -> Column:
    """Minutes from text such as ``'20 mins'``; NULL when nothing parses."""
    return _number(c, DURATION_PATTERN)


def pickup_timestamp(c) -> Column:
    """Parse ``dd-MM-yyyy HH:mm:ss`` text into a zone-less timestamp.

    Built from the matched fields so that the result does not depend on the
    session time zone; text of another form or an impossible date gives NULL.
    """
    t = F.trim(_col(c))
    # After the pattern check the text is exactly six numbers joined by '-', ' ' and ':'.
    parts = F.split(t, "[- :]")

    def part(i):
        return parts[i].cast("int")

    ts = F.try_make_timestamp_ntz(part(2), part(1), part(0), part(3), part(4), part(5))
    return F.when(t.rlike(PICKUP_PATTERN), F.when(part(5) < 60, ts))


def normalised_reason(c) -> Column:
    """Cancellation text lower-cased, white-space runs collapsed, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))
