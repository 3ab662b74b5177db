"""Column expressions: durations, calendar parts, keys, rounding and safe ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Timestamps are wall-clock ``timestamp_ntz`` values; nothing here depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_boundaries_crossed(start: Column, end: Column) -> Column:
    """Whole minutes between two timestamps, each truncated to its minute.

    10:00:59 -> 10:01:00 is 1 and 10:00:00 -> 10:00:59 is 0. Built from the calendar day
    difference and the hour and minute fields, so it is exact for wall-clock values and
    unaffected by daylight-saving gaps of the session time zone.
    """
    return (
        F.datediff(end.cast("date"), start.cast("date")) * 1440
        + (F.hour(end) - F.hour(start)) * 60
        + (F.minute(end) - F.minute(start))
    ).cast("int")


def average_speed_mph(distance: Column, minutes: Column) -> Column:
    """Miles per hour for a positive duration in minutes, else NULL (double division)."""
    return F.when(minutes > 0, distance / (minutes.cast("double") / F.lit(60.0)))


def weekday_sunday0(d: Column) -> Column:
    """Warehouse weekday numbering: Sunday 0 .. Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def weekday_monday0(d: Column) -> Column:
    """Forecasting weekday numbering: Monday 0 .. Sunday 6."""
    return F.weekday(d).cast("int")


def date_key(d: Column) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round half to even on the binary value, as NumPy's ``round`` does."""
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    return F.rint(x * scale) / scale


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def exact_cents_sum(c: Column) -> Column:
    """Exact sum of a two-decimal column, as a decimal.

    Sums of doubles depend on the order of addition; summing whole cents does not, so two
    layers holding the same values reconcile exactly. Only values with more than two decimals
    take the slow way, through a decimal that rounds them.
    """
    whole = F.rint(c * 100)
    plain = (F.abs(c) < 1e12) & (whole / 100 == c)
    cents = F.when(plain, whole.cast("long")).otherwise((c.cast("decimal(18,2)") * 100).cast("long"))
    return (F.sum(cents).cast("decimal(20,0)") / 100).cast("decimal(28,2)")
