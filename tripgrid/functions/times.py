"""Trip time parsing and time-derived labels.

Trip times are local wall-clock times written ``dd/MM/yyyy HH:mm`` with no
zone.  They become ``TIMESTAMP_NTZ`` values, so no session time zone or
daylight-saving gap can move them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"

# Period-of-day labels and the last hour each one covers.
PERIODS = [("Dawn", 5), ("Morning", 11), ("Afternoon", 17), ("Night", 23)]


def parse_trip_time(text: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of an exact ``dd/MM/yyyy HH:mm`` text, else NULL.

    Every field must have its full width, the hour must be 00-23, the minute
    00-59 and the date must exist (``30/02`` does not).  One pattern test
    guards fixed-position substrings, so each text is scanned once.
    """
    text = F.coalesce(text, F.lit(""))

    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    hour, minute = field(12, 2), field(15, 2)
    stamp = F.try_make_timestamp_ntz(field(7, 4), field(4, 2), field(1, 2), hour, minute, F.lit(0))
    return F.when(text.rlike(TIME_PATTERN) & (hour <= 23) & (minute <= 59), stamp)


def period_of_day(ts: Column) -> Column:
    """``Dawn`` for hours 0-5, ``Morning`` 6-11, ``Afternoon`` 12-17, ``Night`` 18-23.

    A NULL time stays NULL rather than falling through to ``Night``.
    """
    hour = F.hour(ts)
    label = None
    for name, last_hour in PERIODS:
        label = F.when(hour <= last_hour, F.lit(name)) if label is None else label.when(hour <= last_hour, F.lit(name))
    return label


def trip_date(ts: Column) -> Column:
    """Calendar date of a wall-clock time; all of 23:59 stays on its day."""
    return F.to_date(ts)


def epoch_minutes_utc(ts_ntz: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock time read as UTC."""
    days = F.datediff(F.to_date(ts_ntz), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts_ntz) * 60 + F.minute(ts_ntz)


def epoch_seconds_utc(ts_ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    days = F.datediff(F.to_date(ts_ntz), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.second(ts_ntz)


def instant_epoch_minutes(ts: Column) -> Column:
    """Whole minutes since the epoch of an instant (``TIMESTAMP``), rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long")


def utc_date(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
