"""Typing of raw text columns, as native Spark expressions (no Python in the hot path).

Raw exports carry numbers and times as text.  Bad text must become NULL rather than fail
the job (the session may run with ANSI mode on), so every conversion is guarded by a
pattern and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A wall-clock time written yyyy-MM-dd HH:mm:ss, or a date written yyyy-MM-dd (midnight).  The pattern
# ends with \z since $ would also match before a line break.
WALLCLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_from_text(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The decimal value of text that is a plain number once surrounding spaces are trimmed.

    Anything else (currency prefixes, words, NULL) gives NULL.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(f"decimal({precision},{scale})"))


def wallclock_from_text(c: Column | str) -> Column:
    """A ``timestamp_ntz`` from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text, else NULL.

    No time-zone shift is applied: the written wall-clock time is kept.  Impossible dates
    (for example February 30) give NULL.
    """
    text = _col(c)
    return F.when(text.rlike(WALLCLOCK_TEXT), text.try_cast("timestamp_ntz"))


def calendar_date(c: Column | str) -> Column:
    """The calendar date of ``yyyy-MM-dd[ HH:mm:ss]`` text, else NULL."""
    return F.to_date(wallclock_from_text(c))


def year_month(ts: Column | str) -> Column:
    """A ``yyyy-MM`` month bucket of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")
