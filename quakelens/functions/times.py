"""Time functions: feed time text, UTC conversions, time grains and cursor text.

All functions return native Spark ``Column`` expressions and assume a session
in UTC (see :func:`quakelens.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time as the feed sends it: 'T' or a space between date and
# time, an optional fraction and an optional 'Z' or +hh:mm / -hh:mm offset.
_FEED_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def feed_timestamp(text: Column) -> Column:
    """Feed time text to a zoneless timestamp, or null when unreadable.

    The wall-clock digits are kept as sent: an offset is dropped, not applied,
    and fraction digits past microseconds are cut.
    """
    # All parts but the fraction have fixed places, so one pattern match per text is enough.
    fraction = F.substring_index(F.translate(F.substring(text, 20, 7), "Z+-", "ZZZ"), "Z", 1)
    wall = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), fraction)
    return F.when(text.rlike(_FEED_TIME_SHAPE), wall.try_cast("timestamp_ntz"))


def utc_instant(ts_ntz: Column) -> Column:
    """A zoneless UTC wall-clock time as an instant (session in UTC)."""
    return ts_ntz.cast("timestamp")


def utc_wall_clock(ts: Column) -> Column:
    """An instant as zoneless UTC wall-clock time (session in UTC)."""
    return ts.cast("timestamp_ntz")


# The 22 time grains the exploration layer offers on a timestamp, by name.
TIME_GRAINS = (
    "raw", "millisecond", "second", "minute", "hour", "day", "day_of_week_index",
    "day_of_week_name", "day_of_month_num", "day_of_year_num", "week", "week_num",
    "month", "month_num", "month_name", "quarter", "quarter_num", "quarter_name",
    "year", "year_num", "hour_of_day_num", "minute_of_hour_num",
)


def time_grain(ts: Column, grain: str) -> Column:
    """One time grain of a timestamp, in UTC. Null in, null out."""
    g = grain.lower()
    trunc_units = {"millisecond", "second", "minute", "hour", "day", "week", "month",
                   "quarter", "year"}
    if g == "raw":
        return ts
    if g in trunc_units:
        # 'week' truncates to the Monday that starts the ISO week.
        return F.date_trunc(g, ts)
    if g == "day_of_week_index":
        return F.dayofweek(ts) - 1
    if g == "day_of_week_name":
        return F.date_format(ts, "EEEE")
    if g == "day_of_month_num":
        return F.dayofmonth(ts)
    if g == "day_of_year_num":
        return F.dayofyear(ts)
    if g == "week_num":
        return F.weekofyear(ts)
    if g == "month_num":
        return F.month(ts)
    if g == "month_name":
        return F.date_format(ts, "MMMM")
    if g == "quarter_num":
        return F.quarter(ts)
    if g == "quarter_name":
        return F.concat(F.lit("Q"), F.quarter(ts).cast("string"))
    if g == "year_num":
        return F.year(ts)
    if g == "hour_of_day_num":
        return F.hour(ts)
    if g == "minute_of_hour_num":
        return F.minute(ts)
    raise ValueError(f"unknown time grain {grain!r}")


def cursor_text(ts: Column) -> Column:
    """A time as the poller writes it in a request: year,month,day,HH,minute,second[,fraction].

    Only the hour is zero-padded; the fraction is the microseconds with
    trailing zeros removed, and a zero fraction is left out with its comma.
    """
    base = F.date_format(ts, "y,M,d,HH,m,s")
    micros = F.date_format(ts, "SSSSSS")
    trimmed = F.regexp_replace(micros, "0+$", "")
    return F.when(trimmed == "", base).otherwise(F.concat_ws(",", base, trimmed))
