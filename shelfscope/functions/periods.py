"""Months written as 'YYYY-MM' text: ordinals, shifts and month boundaries.

Periods sort correctly as text, so ``max`` and ``orderBy`` work on them
directly. Arithmetic goes through an ordinal (year * 12 + month - 1), which
keeps window frames in calendar months: a missing month leaves a gap instead
of shifting the frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(period: Column) -> Column:
    """Ordinal of a 'YYYY-MM' period: year * 12 + month - 1."""
    return (period.substr(1, 4).cast("int") * 12 + period.substr(6, 2).cast("int") - 1).cast("int")


def period_of_index(index: Column) -> Column:
    """'YYYY-MM' text of a month ordinal."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def shift_period(period: Column, months: int) -> Column:
    """The period ``months`` calendar months later (earlier when negative)."""
    return period_of_index(month_index(period) + F.lit(months))


def month_start(period: Column) -> Column:
    """First day of the period, as a date."""
    return F.to_date(F.concat(period, F.lit("-01")))


def days_after_month_end(period: Column, ts: Column) -> Column:
    """Whole days, rounded down, from 00:00 of the day after the period's last
    day to ``ts``; negative when ``ts`` is earlier.

    The start is a midnight, so flooring the elapsed days equals counting
    calendar days between the two dates.
    """
    start = F.add_months(month_start(period), 1)
    return F.datediff(F.to_date(ts), start).cast("int")


def periods_between(first: str, last: str) -> Column:
    """Array of every period from ``first`` to ``last``, both included."""
    lo = month_index(F.lit(first))
    hi = month_index(F.lit(last))
    return F.transform(F.sequence(lo, hi), lambda i: period_of_index(i))


def shift_period_text(period: str, months: int) -> str:
    """The same shift as ``shift_period`` for a period given as plain text."""
    index = int(period[:4]) * 12 + int(period[5:7]) - 1 + months
    return f"{index // 12:04d}-{index % 12 + 1:02d}"
