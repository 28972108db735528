"""Week keys used by the promotion and alert analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending(date_col: str | Column) -> Column:
    """The Sunday on or after the date: a Sunday maps to itself, Monday..Saturday to the next Sunday."""
    return F.next_day(F.date_sub(_col(date_col), 1), "Sun")


def week_start_sunday_before(date_col: str | Column) -> Column:
    """The Sunday just before the Monday that starts the (Monday-based) week holding the date."""
    return F.date_sub(F.trunc(_col(date_col), "week"), 1)


def date_as_midnight(date_col: str | Column) -> Column:
    """A date read as the timestamp of its midnight, for comparison with timestamp bounds."""
    return F.to_timestamp(_col(date_col))
