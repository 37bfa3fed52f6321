"""The time dimension: calendar and trading attributes keyed by raw candle epoch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.epochs import (
    epoch_ms,
    epoch_to_utc,
    is_in_timestamp_range,
    minute_of_hour,
    utc_date,
    utc_hour,
)
from wickhouse.functions.sessions import trading_session, zone_flags
from wickhouse.schemas import CANDLE_SCHEMA, ZONE_FLAGS_SCHEMA

# Dimension columns added to candles during enrichment.
CANDLE_ATTRIBUTES = ["utc_timestamp", "session", *ZONE_FLAGS_SCHEMA.names]

_SATURDAY = 5


def distinct_epochs(candles: DataFrame) -> DataFrame:
    """Return the distinct raw timestamps as ``epoch``."""
    return candles.select(F.col("timestamp").alias("epoch")).distinct()


def find_missing_epochs(candles: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the raw timestamps that have no dimension row yet."""
    return distinct_epochs(candles).join(dimension, "epoch", "left_anti")


def build_time_dimension(epochs: DataFrame) -> DataFrame:
    """Build a dimension row for each ``epoch`` in the supported timestamp range.

    Monday is weekday 0. ``year`` is the calendar year even when ``iso_week`` belongs to the next
    or previous year, so the two must not be used together to group by week.
    """
    ms = epoch_ms("epoch")
    date, weekday = F.col("date"), F.weekday("date")
    valid_epochs = epochs.filter(is_in_timestamp_range("epoch"))
    return valid_epochs.select(
        "epoch", utc_date(ms).alias("date"), utc_hour(ms).alias("hour")
    ).select(
        "epoch",
        epoch_to_utc("epoch").alias("utc_timestamp"),
        date,
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        "hour",
        minute_of_hour(ms).alias("minute"),
        F.weekofyear(date).alias("iso_week"),
        weekday.alias("weekday"),
        (weekday >= _SATURDAY).alias("is_weekend"),
        trading_session("hour").alias("session"),
        *zone_flags("hour"),
    )


def enrich_candles(candles: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the UTC timestamp, session and zone flags. Candles with no dimension row are dropped.

    The dimension grows over time, so the planner decides from its size whether to broadcast it.
    """
    joined = candles.join(dimension, F.col("timestamp") == F.col("epoch"))
    return joined.select(*CANDLE_SCHEMA.names, *CANDLE_ATTRIBUTES)
