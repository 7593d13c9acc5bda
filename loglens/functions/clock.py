"""Clock-time helpers on ``HH:mm:ss.SSS`` text and on timestamps.

Log lines carry only a clock time; the date lives in the file name.  The
helpers here bucket clock times without going through a time zone, so
results do not depend on the session's zone setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def second_of_day(time: Column) -> Column:
    """Whole seconds since midnight of an ``HH:mm:ss...`` text."""
    return (
        time.substr(1, 2).cast("int") * 3600
        + time.substr(4, 2).cast("int") * 60
        + time.substr(7, 2).cast("int")
    )


def format_clock(seconds: Column) -> Column:
    """``HH:mm:ss`` text for a number of seconds since midnight."""
    return F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        ((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )


def interval_start(time: Column, seconds: int = 1) -> Column:
    """Start of the half-open bucket of ``seconds`` width, counted from midnight."""
    if seconds < 1:
        raise ValueError("interval width must be at least one second")
    if seconds == 1:
        return time.substr(1, 8)
    if seconds == 60:
        return F.concat(time.substr(1, 5), F.lit(":00"))
    s = second_of_day(time)
    return format_clock(s - s % seconds)


def minute_label(time: Column) -> Column:
    """``HH:mm:00`` of a clock time."""
    return F.concat(time.substr(1, 5), F.lit(":00"))


def clock_of(ts: Column) -> Column:
    """``HH:mm:ss.SSS`` of a timestamp, truncated to the millisecond."""
    micros = F.date_part(F.lit("SECOND"), ts) * 1000000
    ms = (micros.cast("bigint") / 1000).cast("bigint") % 1000
    return F.format_string("%02d:%02d:%02d.%03d", F.hour(ts), F.minute(ts), F.second(ts), ms)


def at_clock(log_date: Column, time: Column) -> Column:
    """Timestamp (without zone) of a date and an ``HH:mm:ss.SSS`` clock time."""
    return F.to_timestamp_ntz(F.concat_ws(" ", log_date.cast("string"), time), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
