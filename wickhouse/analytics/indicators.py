"""Technical indicators on hourly bars, treated as consecutive across gaps. Input: cleaned minute candles."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickhouse.operators.bars import series_window, hourly_bars
from wickhouse.operators.kernels import Kernel, apply_kernel, decayed_sum
from wickhouse.schemas import DOUBLE, LONG, SERIES_KEY, schema_of

_HOURLY_CLOSE_SCHEMA = schema_of(hour_ms=LONG, close=DOUBLE)
_MACD_SCHEMA = schema_of(
    _HOURLY_CLOSE_SCHEMA, ema_12=DOUBLE, ema_26=DOUBLE, macd=DOUBLE, signal=DOUBLE
)
_RSI_ATR_SCHEMA = schema_of(_HOURLY_CLOSE_SCHEMA, rsi=DOUBLE, atr=DOUBLE)


def _bar_time() -> Column:
    return F.timestamp_millis("hour_ms").alias("tf_time")


def compute_bollinger_bands(minutes: DataFrame) -> DataFrame:
    """Compute 20- and 50-bar SMAs, Bollinger Bands (two standard deviations) and relative volume.

    Each indicator is null until its window is full.
    """
    window = series_window("hour_ms")

    def rolling_agg(length: int, aggregate: Column) -> Column:
        is_window_full = F.row_number().over(window) >= length
        return F.when(is_window_full, aggregate.over(window.rowsBetween(1 - length, 0)))

    rolling_stats = hourly_bars(minutes).withColumns(
        {
            "sma_20": rolling_agg(20, F.avg("close")),
            "sma_50": rolling_agg(50, F.avg("close")),
            "half_width": 2 * rolling_agg(20, F.stddev_pop("close")),
            "usual_volume": rolling_agg(20, F.avg("volume")),
        }
    )
    return rolling_stats.select(
        *SERIES_KEY,
        _bar_time(),
        "close",
        "sma_20",
        "sma_50",
        (F.col("sma_20") + F.col("half_width")).alias("upper_band"),
        (F.col("sma_20") - F.col("half_width")).alias("lower_band"),
        F.try_divide("volume", "usual_volume").alias("relative_volume"),
    )


def _apply_recursive_indicator(
    minutes: DataFrame, input_cols: list[str], kernel: Kernel, output_schema: StructType
) -> DataFrame:
    indicators = apply_kernel(
        hourly_bars(minutes),
        SERIES_KEY,
        ["hour_ms", *input_cols],
        kernel,
        output_schema,
    )
    return indicators.select(*SERIES_KEY, _bar_time(), *output_schema.names[1:])


def _exponential_average(values: np.ndarray, length: int) -> np.ndarray:
    alpha = 2 / (length + 1)
    return decayed_sum(np.concatenate([values[:1], alpha * values[1:]]), 1 - alpha)


def _macd_kernel(hour_ms: np.ndarray, close: np.ndarray) -> dict:
    fast_ema = _exponential_average(close, 12)
    slow_ema = _exponential_average(close, 26)
    signal = _exponential_average(fast_ema - slow_ema, 9)
    return dict(
        zip(
            _MACD_SCHEMA.names,
            [hour_ms, close, fast_ema, slow_ema, fast_ema - slow_ema, signal],
        )
    )


def compute_macd(minutes: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of the close, the MACD line and its 9-bar signal line.

    Each EMA is seeded with its first input value and computed over the full history.
    """
    return _apply_recursive_indicator(minutes, ["close"], _macd_kernel, _MACD_SCHEMA)


def _wilder_average(changes: np.ndarray, length: int) -> np.ndarray:
    """Apply Wilder's smoothing, returning one value per bar; NaN until ``length`` changes exist."""
    smoothed = np.full(len(changes) + 1, np.nan)
    if len(changes) >= length:
        terms = np.concatenate([[changes[:length].sum()], changes[length:]]) / length
        smoothed[length:] = decayed_sum(terms, (length - 1) / length)
    return smoothed


def _rsi_atr_kernel(
    hour_ms: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
    close: np.ndarray,
    length: int,
) -> dict:
    change, prev_close = np.diff(close), close[:-1]
    avg_gain = _wilder_average(np.maximum(change, 0), length)
    avg_abs_change = avg_gain + _wilder_average(np.maximum(-change, 0), length)
    rsi = np.divide(
        100 * avg_gain,
        avg_abs_change,
        out=np.full_like(avg_gain, 50),
        where=avg_abs_change != 0,
    )
    atr = _wilder_average(
        np.maximum(high[1:], prev_close) - np.minimum(low[1:], prev_close), length
    )
    return dict(zip(_RSI_ATR_SCHEMA.names, [hour_ms, close, rsi, atr]))


def compute_rsi_atr(minutes: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range (ATR); null for the first ``length`` bars."""
    kernel = partial(_rsi_atr_kernel, length=length)
    return _apply_recursive_indicator(
        minutes, ["high", "low", "close"], kernel, _RSI_ATR_SCHEMA
    )
