"""Column expressions shared by the jobs."""

from tallyframe.functions.parsing import (
    calendar_date,
    decimal_from_text,
    wallclock_from_text,
    year_month,
)

__all__ = ["calendar_date", "decimal_from_text", "wallclock_from_text", "year_month"]
