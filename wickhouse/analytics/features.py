"""Point-in-time features with no look-ahead bias. Input: cleaned minute candles."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import relative_change
from wickhouse.functions.epochs import (
    DAY_MS,
    HOUR_MS,
    floor_ms,
    timeframe_start,
    utc_hour,
)
from wickhouse.functions.sessions import SESSION_HOURS, trading_session
from wickhouse.operators.bars import series_window, hourly_bars
from wickhouse.operators.timeblocks import repartition_by_block, cumulative_frame
from wickhouse.schemas import OHLCV_COLUMNS, SERIES_KEY

FEATURE_TIMEFRAMES = ("1h", "4h", "1d")

# Days of a series processed in one task for the trailing window, plus one lookback day per block.
_DAYS_PER_BLOCK = 8


def with_completed_bars(minutes: DataFrame) -> DataFrame:
    """Add the close and return of the last completed hourly, four-hour and daily bar to each candle.

    All minutes in an hour share the same completed bars, so the features are computed on hourly
    bars and joined back.
    """
    window = series_window("hour_ms")

    def previous_bar_value(col_name: str, timeframe: str) -> Column:
        bucket = timeframe_start("hour_ms", timeframe)
        is_new_bucket = bucket != F.lag(bucket).over(window)
        boundary_value = F.when(is_new_bucket, F.lag(col_name).over(window))
        return F.last(boundary_value, ignorenulls=True).over(cumulative_frame(window))

    closes = {
        f"close_{tf}": previous_bar_value("close", tf) for tf in FEATURE_TIMEFRAMES
    }
    returns = {
        f"pct_change_{tf}": relative_change(
            f"close_{tf}", previous_bar_value(f"close_{tf}", tf)
        )
        for tf in FEATURE_TIMEFRAMES
    }
    feature_cols = [name for pair in zip(closes, returns) for name in pair]
    hourly_features = hourly_bars(minutes).withColumns(closes).withColumns(returns)
    return (
        minutes.withColumn("hour_ms", floor_ms("timestamp", HOUR_MS))
        .join(
            hourly_features.select("hour_ms", *SERIES_KEY, *feature_cols),
            ["hour_ms", *SERIES_KEY],
        )
        .select(*SERIES_KEY, "timestamp", "close", *feature_cols)
    )


def _window_aggregates(
    prefix: str, condition: Column, window: WindowSpec
) -> dict[str, Column]:
    """Build count, high, low and volume aggregates over rows in ``window`` matching ``condition``."""
    return {
        f"{prefix}_candles": F.count_if(condition).over(window),
        f"{prefix}_high": F.max(F.when(condition, F.col("high"))).over(window),
        f"{prefix}_low": F.min(F.when(condition, F.col("low"))).over(window),
        f"{prefix}_volume": F.sum(F.when(condition, F.col("volume"))).over(window),
    }


def trailing_day(minutes: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour open, high, low, volume and price change for each candle.

    Spark recomputes a sliding frame for every row, scanning up to 1,440 rows each time. The window
    is instead split at midnight into two cumulative aggregates: a reverse one over the rest of the
    previous day and a forward one over the current day. Nothing is subtracted, so a large volume
    causes no floating-point error after it leaves the window.
    """
    is_today = F.col("is_today")
    effective_timestamp = F.when(is_today, F.col("timestamp")).otherwise(
        F.col("timestamp") + DAY_MS
    )
    block_ms = _DAYS_PER_BLOCK * DAY_MS
    candles = minutes.select(*SERIES_KEY, "timestamp", *OHLCV_COLUMNS)
    # Each candle is used on its own day and again 24 hours later. Duplicate it after the shuffle.
    exploded_candles = (
        repartition_by_block(candles, SERIES_KEY, block_ms, back_ms=DAY_MS)
        .withColumn("is_today", F.explode(F.lit([True, False])))
        .withColumn("timestamp", effective_timestamp)
        .withColumn("midnight", floor_ms("timestamp", DAY_MS))
        .filter(floor_ms("timestamp", block_ms) == F.col("block"))
    )
    day_window = Window.partitionBy("midnight", *SERIES_KEY, "block")
    # Sort the current day's row first on ties to exclude the candle exactly 24 hours earlier.
    reverse_window = cumulative_frame(
        day_window.orderBy(F.desc("timestamp"), F.desc("is_today"))
    )
    forward_window = cumulative_frame(day_window.orderBy("timestamp"))
    prev_aggs = _window_aggregates("old", ~is_today, reverse_window)
    curr_aggs = _window_aggregates("new", F.lit(True), forward_window)
    prev_aggs["old_open"] = F.last(
        F.when(~is_today, F.col("open")), ignorenulls=True
    ).over(reverse_window)
    curr_aggs["new_open"] = F.min_by("open", "timestamp").over(forward_window)
    return (
        exploded_candles.withColumns(prev_aggs)
        .filter(is_today)
        .withColumns(curr_aggs)
        .select(
            *SERIES_KEY,
            "timestamp",
            "close",
            (F.col("old_candles") + F.col("new_candles")).alias("candles_24h"),
            F.coalesce("old_open", "new_open").alias("open_24h"),
            F.greatest("old_high", "new_high").alias("high_24h"),
            F.least("old_low", "new_low").alias("low_24h"),
            (F.zeroifnull("old_volume") + F.col("new_volume")).alias("volume_24h"),
        )
        .withColumn("change_24h", relative_change("close", "open_24h"))
    )


def compute_running_vwap(minutes: DataFrame) -> DataFrame:
    """Compute the running VWAP of the typical price per day and per trading session."""
    hour = utc_hour("timestamp")
    typical_price = (F.col("high") + F.col("low") + F.col("close")) / 3
    session_index = sum(
        (hour > last_hour).cast("int") for _, last_hour in SESSION_HOURS.values()
    )
    candles = minutes.withColumns(
        {
            "midnight": floor_ms("timestamp", DAY_MS),
            "session_no": session_index,
            "traded": typical_price * F.col("volume"),
        }
    )
    # Both windows require the same row order, so they share one shuffle and one sort.
    day_window = cumulative_frame(
        Window.partitionBy("midnight", *SERIES_KEY).orderBy("session_no", "timestamp")
    )
    session_window = cumulative_frame(
        Window.partitionBy("midnight", *SERIES_KEY, "session_no").orderBy("timestamp")
    )
    return (
        candles.withColumn("day_volume", F.sum("volume").over(day_window))
        .withColumn("day_traded", F.sum("traded").over(day_window))
        .withColumn("session_volume", F.sum("volume").over(session_window))
        .withColumn("session_traded", F.sum("traded").over(session_window))
        .select(
            *SERIES_KEY,
            "timestamp",
            trading_session(hour).alias("session"),
            "day_volume",
            F.try_divide("day_traded", "day_volume").alias("day_vwap"),
            F.try_divide("session_traded", "session_volume").alias("session_vwap"),
        )
    )
