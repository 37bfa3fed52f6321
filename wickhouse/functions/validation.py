"""Candle validation rules, expressed as predicates over the nine candle columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import ColumnOrName, all_of, as_column, first_match
from wickhouse.functions.epochs import MINUTE_MS, is_millis
from wickhouse.schemas import (
    CANDLE_SCHEMA,
    MINUTE_INTERVAL,
    OHLCV_COLUMNS,
    PRICE_COLUMNS,
)


def is_complete() -> Column:
    """Check that all nine candle columns are non-null."""
    return all_of(F.isnotnull(name) for name in CANDLE_SCHEMA.names)


def is_minute_interval() -> Column:
    """Check that the candle interval is one minute."""
    return F.col("interval") == MINUTE_INTERVAL


def starts_on_minute() -> Column:
    """Check that the timestamp, interpreted as milliseconds, is minute-aligned."""
    return F.col("timestamp") % MINUTE_MS == 0


def is_on_minute_grid() -> Column:
    """Check that the timestamp is in milliseconds and is minute-aligned."""
    return is_millis() & starts_on_minute()


def _body_within_range() -> Column:
    low, high = F.col("low"), F.col("high")
    return F.col("open").between(low, high) & F.col("close").between(low, high)


def has_valid_numbers() -> Column:
    """Check that OHLCV values are finite and non-negative, with open and close in [low, high].

    Spark orders NaN above infinity, so the upper bound excludes both. The bounds are applied to
    expressions to prevent Parquet predicate pushdown, which would prune no row groups but
    cost a pass over each column's dictionary.
    """
    return (
        F.isnotnull("volume")
        & (F.least("low", "volume") >= 0)
        & (F.greatest("high", "volume") < math.inf)
        & _body_within_range()
    )


def has_positive_prices() -> Column:
    """Check that no price is zero or negative."""
    return F.least(*PRICE_COLUMNS) > 0


def reject_reason(received_ms: ColumnOrName | None = None) -> Column:
    """Return the first validation rule that the candle fails, or null if it is valid.

    If ``received_ms`` is given, a minute candle must also be minute-aligned and have closed by
    then. Otherwise a partial candle would be stored first and block its final version.
    """
    max_abs_value = F.greatest(*[F.abs(name) for name in OHLCV_COLUMNS])
    rules = [
        (~is_complete(), "missing_field"),
        (max_abs_value >= math.inf, "non_finite"),
        (F.least(*OHLCV_COLUMNS) < 0, "negative_value"),
        (~_body_within_range(), "bad_range"),
    ]
    if received_ms is not None:
        is_unclosed = F.col("timestamp") > as_column(received_ms) - MINUTE_MS
        rules.append((is_minute_interval() & ~starts_on_minute(), "off_grid"))
        rules.append((is_minute_interval() & is_unclosed, "unclosed"))
    return first_match(rules)


def is_accepted(received_ms: ColumnOrName = "received_ms") -> Column:
    """Check that a delivery passes all :func:`reject_reason` rules; supports predicate pushdown."""
    is_closed = F.col("timestamp") <= as_column(received_ms) - MINUTE_MS
    return (
        is_complete()
        & has_valid_numbers()
        & (~is_minute_interval() | (starts_on_minute() & is_closed))
    )
