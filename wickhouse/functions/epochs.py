"""Epoch arithmetic.

Spark's ``hour`` and ``date_trunc`` depend on the session time zone. These expressions work on epoch
milliseconds instead, so a job gives the same result on every cluster.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import ColumnOrName, as_column, integer_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Raw timestamps up to this value are interpreted as seconds, larger ones as milliseconds.
MAX_EPOCH_SECONDS = 10_000_000_000

# Spark timestamps span about 292,000 years on either side of 1970. This limit leaves a margin.
_MAX_TIMESTAMP_MS = 9 * 10**15

# 1970-01-05, the first Monday after the Unix epoch.
FIRST_MONDAY_MS = 4 * DAY_MS

TIMEFRAMES = ("1h", "4h", "1d", "1w", "1mth")


def is_millis(epoch: ColumnOrName = "timestamp") -> Column:
    """Check whether a raw timestamp is in milliseconds rather than seconds."""
    return as_column(epoch) > MAX_EPOCH_SECONDS


def epoch_ms(epoch: ColumnOrName = "timestamp") -> Column:
    """Normalize epoch seconds or milliseconds to milliseconds; null on bigint overflow."""
    epoch = as_column(epoch)
    return F.when(is_millis(epoch), epoch).otherwise(
        F.try_multiply(epoch, F.lit(SECOND_MS))
    )


def is_in_timestamp_range(epoch: ColumnOrName = "timestamp") -> Column:
    """Check whether a raw timestamp is in Spark's supported range; epoch nanoseconds are not."""
    return as_column(epoch).between(-_MAX_TIMESTAMP_MS // SECOND_MS, _MAX_TIMESTAMP_MS)


def epoch_to_utc(epoch: ColumnOrName = "timestamp") -> Column:
    """Convert epoch seconds or milliseconds to a Spark timestamp; null if out of range."""
    return F.timestamp_millis(F.when(is_in_timestamp_range(epoch), epoch_ms(epoch)))


def epoch_sort_key(epoch: ColumnOrName = "timestamp") -> Column:
    """Build a bigint sort key that orders raw timestamps by instant, then by raw value.

    A struct would sort the same way, but would force ``min_by`` from hash to sort aggregation.
    """
    return epoch_ms(epoch) * 2 + is_millis(epoch).cast("long")


def floor_ms(ms: ColumnOrName, step_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``step_ms``."""
    ms = as_column(ms)
    return ms - F.pmod(ms, F.lit(step_ms))


def utc_date(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(integer_div(floor_ms(ms, DAY_MS), DAY_MS).cast("int"))


def utc_hour(ms: ColumnOrName) -> Column:
    """Extract the UTC hour (0-23) from epoch milliseconds."""
    return integer_div(F.pmod(as_column(ms), F.lit(DAY_MS)), HOUR_MS).cast("int")


def minute_of_hour(ms: ColumnOrName) -> Column:
    """Extract the minute (0-59) from epoch milliseconds."""
    return integer_div(F.pmod(as_column(ms), F.lit(HOUR_MS)), MINUTE_MS).cast("int")


def midnight_ms(date: ColumnOrName) -> Column:
    """Return the start of a UTC date in epoch milliseconds."""
    return F.unix_date(date).cast("long") * DAY_MS


def minutes_spanned(first_ms: ColumnOrName, last_ms: ColumnOrName) -> Column:
    """Count the minutes between two minute-aligned timestamps, inclusive."""
    return integer_div(as_column(last_ms) - as_column(first_ms), MINUTE_MS) + 1


def timeframe_start(ms: ColumnOrName, timeframe: str) -> Column:
    """Truncate ``ms`` to the start of its ``timeframe`` bar, in milliseconds."""
    match timeframe:
        case "1h":
            return floor_ms(ms, HOUR_MS)
        case "4h":
            return floor_ms(ms, 4 * HOUR_MS)
        case "1d":
            return floor_ms(ms, DAY_MS)
        case "1w":
            return floor_ms(as_column(ms) - FIRST_MONDAY_MS, WEEK_MS) + FIRST_MONDAY_MS
        case "1mth":
            return midnight_ms(F.trunc(utc_date(ms), "month"))
    raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {TIMEFRAMES}")


def local_ms(ms: ColumnOrName, zone: str) -> Column:
    """Convert epoch milliseconds to local time in ``zone``, as milliseconds since 1970-01-01."""
    if zone.startswith(("+", "-")):
        offset = datetime.strptime(zone, "%z").utcoffset()
        return as_column(ms) + offset // timedelta(milliseconds=1)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def local_ms_to_ntz(ms: ColumnOrName) -> Column:
    """Convert a :func:`local_ms` value to ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", ms, _ntz_epoch())


def bar_time(start_ms: Column, zone: str | None) -> Column:
    """Return a bar's ``tf_time``: a timestamp, or a local ``timestamp_ntz`` if ``zone`` is set."""
    return F.timestamp_millis(start_ms) if zone is None else local_ms_to_ntz(start_ms)


def bar_start_ms(zone: str | None) -> Column:
    """Convert the ``tf_time`` column to milliseconds; the inverse of :func:`bar_time`."""
    if zone is None:
        return F.unix_millis("tf_time")
    return (F.col("tf_time") - _ntz_epoch()).cast("long") * SECOND_MS
