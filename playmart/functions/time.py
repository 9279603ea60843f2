"""Time expressions.

Event times arrive as epoch milliseconds.  The warehouse stores whole-second,
zone-less timestamps, so every conversion here goes through ``timestamp_add``
on a zone-less epoch literal: the result does not move with the session
time zone and stays correct past 2038.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Whole-second zone-less timestamp: epoch plus ``ms div 1000`` seconds.

    Integer division truncates toward zero, so milliseconds are dropped, not
    rounded.  NULL in gives NULL out.
    """
    return F.timestamp_add("SECOND", int_div(_col(ms), 1000), _epoch())


def int_div(c: Column, n: int) -> Column:
    """Integral division truncating toward zero, as SQL's ``div`` does.

    ``c % n`` keeps the dividend's sign, so ``c - c % n`` is an exact multiple
    of ``n`` and the division below has no fraction to lose.
    """
    c = c.cast("long")
    return ((c - c % F.lit(n)) / F.lit(n)).cast("long")


def epoch_ms_to_instant_ntz(ms: str | Column) -> Column:
    """The exact instant of epoch milliseconds as a zone-less UTC wall-clock value."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("long"), _epoch())


def epoch_ms_to_utc_date(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_instant_ntz(ms))


def hour_start_utc(ms: str | Column) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a zone-less timestamp."""
    return F.date_trunc("hour", epoch_ms_to_instant_ntz(ms))


def weekday_sunday0(ts: str | Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = F.to_date(_col(day))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def date_parts(ts: str | Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday 0) of a timestamp."""
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
