"""Calendar helpers over day keys: shifts, week and month bounds, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.cleanse import col_of

DAY_KEY = "yyyyMMdd"


def day_of_key(c) -> Column:
    """A ``yyyyMMdd`` key (text or int) as a date; an impossible day gives NULL."""
    c = col_of(c)
    return F.try_to_date(c.cast("string"), DAY_KEY)


def key_of_day(c) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(col_of(c), DAY_KEY)


def shift_day_key(c, days_back: int) -> Column:
    """Move a ``yyyyMMdd`` key back by calendar days (forward when negative)."""
    return key_of_day(F.date_sub(day_of_key(c), days_back))


def reformat_day(c, in_format: str = DAY_KEY, out_format: str = "yyyy-MM-dd") -> Column:
    """Day text in ``in_format`` rewritten in ``out_format``; an impossible day gives NULL."""
    return F.date_format(F.try_to_date(col_of(c).cast("string"), in_format), out_format)


def today_key(days_back: int = 0) -> Column:
    """The session's current day (UTC here) moved back ``days_back`` days, as ``yyyyMMdd`` text."""
    return key_of_day(F.date_sub(F.current_date(), days_back))


def epoch_millis_of_day(c) -> Column:
    """Epoch milliseconds of 00:00 UTC on the day."""
    return F.unix_millis(F.to_timestamp(day_of_key(c)))


def week_start(c) -> Column:
    """The Monday on or before the date; weeks run Monday to Sunday."""
    return F.date_trunc("week", col_of(c)).cast("date")


def week_end(c) -> Column:
    return F.date_add(week_start(c), 6)


def month_start(c) -> Column:
    return F.trunc(col_of(c), "month")


def month_end(c) -> Column:
    return F.last_day(col_of(c))


def bucket_start(ts, minutes: int = 10) -> Column:
    """Time floored to a multiple of ``minutes``; NULL times stay NULL (unlike ``window``)."""
    seconds = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / seconds) * seconds)


def bucket_label(ts, minutes: int = 10) -> Column:
    """``yyyyMMddHHmm`` label of the bucket holding the time."""
    return F.date_format(bucket_start(ts, minutes), "yyyyMMddHHmm")
