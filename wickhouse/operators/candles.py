"""Filters and validation for stored and incoming candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.epochs import is_in_timestamp_range
from wickhouse.functions.validation import (
    has_positive_prices,
    has_valid_numbers,
    is_accepted,
    is_complete,
    is_minute_interval,
    is_on_minute_grid,
)
from wickhouse.schemas import CANDLE_KEY


def filter_valid_minutes(candles: DataFrame) -> DataFrame:
    """Keep minute candles valid for aggregation. Allows zero prices and irregular timestamps."""
    return candles.filter(is_minute_interval() & has_valid_numbers())


def filter_dated_minutes(candles: DataFrame) -> DataFrame:
    """Keep valid minute candles whose timestamp is in the supported range.

    Out-of-range timestamps, such as nanosecond epochs, cannot be assigned to a bar. The time
    dimension load logs them as rejects.
    """
    return filter_valid_minutes(candles).filter(is_in_timestamp_range())


def filter_aligned_minutes(candles: DataFrame) -> DataFrame:
    """Keep minute candles whose millisecond timestamp is aligned to a minute boundary.

    Gap detection counts these as present regardless of their OHLCV values.
    """
    return candles.filter(is_minute_interval() & is_on_minute_grid())


def filter_clean_minutes(candles: DataFrame) -> DataFrame:
    """Keep valid, aligned minute candles with positive prices, so ratios and logarithms are safe.

    The bronze key guarantees at most one such row per series and minute. The analytics rely on
    this: a series never has more than 60 rows per hour or 1,440 per day.
    """
    return filter_dated_minutes(candles).filter(
        is_complete() & is_on_minute_grid() & has_positive_prices()
    )


def filter_accepted_deliveries(feed: DataFrame) -> DataFrame:
    """Keep deliveries of any interval that pass validation for bronze ingestion."""
    return feed.filter(is_accepted())


def filter_accepted_minutes(feed: DataFrame) -> DataFrame:
    """Keep deliveries of valid minute candles that had closed by their arrival time."""
    return feed.filter(is_minute_interval() & is_accepted())


def require_fields(candles: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that no candle column is null."""
    key = F.to_json(F.struct(CANDLE_KEY))
    message = F.concat(F.lit("a required field is null in candle "), key)
    return candles.filter(F.assert_true(is_complete(), message).isNull())
