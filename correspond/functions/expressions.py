"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 'Last, First' display-name rule: two capitalised ASCII words separated by
# a comma and an optional space, with an optional middle initial, are
# rewritten as "First M. Last".  ``\z`` anchors at the true end of the value
# (``$`` would also match before a final newline).
LAST_FIRST_PATTERN = r"^([A-Z][a-z]*),[ ]?([A-Z][a-z]*)([ ][A-Z][.]?)?\z"
LAST_FIRST_REPLACEMENT = "$2$3 $1"


def rewrite_last_first(name: Column) -> Column:
    """'Stone, Ada B.' -> 'Ada B. Stone'; names not matching stay unchanged."""
    return F.regexp_replace(name, F.lit(LAST_FIRST_PATTERN), F.lit(LAST_FIRST_REPLACEMENT))


def matches_last_first(name: Column) -> Column:
    return name.rlike(LAST_FIRST_PATTERN)


def display_name(name: Column, address: Column, rewrite: bool = True) -> Column:
    """The name, rewritten, or the address as written when the name is NULL or ''."""
    shown = rewrite_last_first(name) if rewrite else name
    return F.coalesce(F.nullif(shown, F.lit("")), address)


def event_time(received: Column | None = None, date: Column | None = None) -> Column:
    """A message's event time: ``received``, or ``date`` when it is NULL."""
    return F.coalesce(received if received is not None else F.col("received"),
                      date if date is not None else F.col("date"))


def event_day(received: Column | None = None, date: Column | None = None) -> Column:
    """UTC calendar day of the event time (the session runs in UTC)."""
    return F.to_date(event_time(received, date))


def clip_text(text: Column, length: int) -> Column:
    """The first ``length`` characters."""
    return F.substring(text, 1, length)


def one_year_before(as_of: str) -> Column:
    """The same month and day one calendar year earlier (29 Feb -> 28 Feb)."""
    return F.add_months(F.to_date(F.lit(as_of)), -12)


def hex_of_decimal(digits: Column) -> Column:
    """Unsigned 64-bit decimal text -> lower-case unpadded hexadecimal; NULL if it is larger."""
    fits = digits.try_cast("decimal(38,0)") <= F.lit(str(2 ** 64 - 1)).cast("decimal(38,0)")
    return F.when(fits, F.lower(F.conv(digits, 10, 16)))


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))
