"""Volatility, return quantiles and drawdowns. Input: cleaned minute candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import relative_change
from wickhouse.functions.epochs import DAY_MS, MINUTE_MS, floor_ms, utc_date
from wickhouse.operators.bars import series_window
from wickhouse.operators.quantiles import approximate_quantiles
from wickhouse.operators.timeblocks import (
    preceding_frame,
    assign_blocks,
    cumulative_frame,
)
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.scratch import materialize

_SERIES_DAY_KEY = ["midnight", *SERIES_KEY]

# Well above the rounding error of a division, so floating-point error alone never prunes a day.
_BOUND_TOLERANCE = 1e-12


def compute_daily_volatility(minute_candles: DataFrame) -> DataFrame:
    """Compute realized, downside and trailing 7-day volatility from consecutive-minute returns."""
    block_window = Window.partitionBy("block", *SERIES_KEY).orderBy("timestamp")
    is_consecutive = (
        F.col("timestamp") - F.lag("timestamp").over(block_window) == MINUTE_MS
    )
    ratio = F.when(is_consecutive, F.col("close") / F.lag("close").over(block_window))
    squared_return = F.log("ratio") * F.log("ratio")
    daily_variance = (
        assign_blocks(minute_candles, DAY_MS, back_ms=MINUTE_MS)
        .withColumn("ratio", ratio)
        .filter(F.isnotnull("ratio"))
        .groupBy("block", *SERIES_KEY)
        .agg(
            F.count("*").alias("return_count"),
            F.sum(squared_return).alias("variance"),
            F.sum(F.when(F.col("ratio") < 1, squared_return).otherwise(0)).alias(
                "downside_variance"
            ),
        )
    )
    window_7d = series_window("block").rangeBetween(-6 * DAY_MS, 0)
    return daily_variance.select(
        *SERIES_KEY,
        utc_date("block").alias("day"),
        "return_count",
        F.sqrt("variance").alias("volatility"),
        F.sqrt("downside_variance").alias("downside_volatility"),
        F.sqrt(F.sum("variance").over(window_7d)).alias("volatility_7d"),
    )


def compute_return_quantiles(minute_candles: DataFrame) -> DataFrame:
    """Compute approximate quantiles of open-to-close returns per symbol across all exchanges."""
    probabilities = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    returns = minute_candles.select(
        "symbol", relative_change("close", "open").alias("change")
    )
    candle_count = F.count("*").alias("candles")
    return approximate_quantiles(
        returns.groupBy("symbol"), "change", probabilities, candle_count
    )


def _drawdown(peak: Column, close: Column) -> Column:
    return (peak - close) / peak


def _daily_extremes(candles: DataFrame) -> DataFrame:
    """Compute each day's min close, max close and prior peak, and flag candidate trough days.

    A day's drawdown is bounded below by the decline from the prior peak to its lowest close. The
    upper bound uses the day's highest close instead if that exceeds the prior peak. Most days can
    be pruned because their upper bound is below the largest lower bound in the series.
    """
    min_close = F.col("lowest")
    prior_peak = F.col("earlier_peak")
    max_lower_bound = F.max(_drawdown(prior_peak, min_close)).over(
        Window.partitionBy(*SERIES_KEY)
    )
    upper_bound = _drawdown(F.greatest(prior_peak, "highest"), min_close)
    return (
        candles.groupBy(*_SERIES_DAY_KEY)
        .agg(F.max("close").alias("highest"), F.min("close").alias("lowest"))
        .withColumn(
            "earlier_peak",
            F.max("highest").over(preceding_frame(series_window("midnight"))),
        )
        .withColumn(
            "is_suspect",
            upper_bound >= F.zeroifnull(max_lower_bound) - _BOUND_TOLERANCE,
        )
    )


def _find_troughs(candles: DataFrame, daily_extremes: DataFrame) -> DataFrame:
    """Return the earliest maximum-drawdown candle and its peak for each series with a drawdown."""
    timestamp = F.col("timestamp")
    close = F.col("close")
    peak = F.col("peak_close")
    intraday_peak = F.max(close).over(
        cumulative_frame(Window.partitionBy(*_SERIES_DAY_KEY).orderBy(timestamp))
    )
    trough = F.struct(timestamp.alias("trough_ms"), close.alias("trough_close"), peak)
    return (
        candles.join(
            materialize(daily_extremes.filter("is_suspect"), "deep-days"),
            _SERIES_DAY_KEY,
        )
        .withColumn("peak_close", F.greatest("earlier_peak", intraday_peak))
        .filter(close < peak)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max_by(trough, F.struct(_drawdown(peak, close), -timestamp)).alias(
                "trough"
            )
        )
        .select(*SERIES_KEY, "trough.*")
    )


def compute_max_drawdown(minute_candles: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each series' close, with its peak, trough and recovery.

    A series whose close never falls has a drawdown of 0 and nulls in the other result columns.
    Daily extremes prune the search to the days that can contain the trough, peak or recovery.
    """
    timestamp = F.col("timestamp")
    day_start = F.col("midnight")
    peak = F.col("peak_close")
    trough_cols = [*SERIES_KEY, "peak_close", "trough_ms", "trough_close"]
    candles = minute_candles.withColumn("midnight", floor_ms(timestamp, DAY_MS))
    daily_extremes = materialize(_daily_extremes(candles), "daily-extremes")

    # Search the peak day, the trough day, and the first later day that recovers to the peak.
    recovery_day = F.min(F.when(day_start > F.col("trough_ms"), day_start))
    candidate_days = F.array_distinct(
        F.array(F.min(day_start), floor_ms("trough_ms", DAY_MS), recovery_day)
    )
    days_to_search = (
        daily_extremes.join(_find_troughs(candles, daily_extremes), SERIES_KEY)
        .filter(F.col("highest") >= peak)
        .groupBy(*trough_cols)
        .agg(candidate_days.alias("key_days"))
        .select(*trough_cols, F.explode("key_days").alias("midnight"))
    )
    drawdown_periods = (
        candles.join(materialize(days_to_search, "drawdown-days"), _SERIES_DAY_KEY)
        .filter(F.col("close") >= peak)
        .groupBy(*trough_cols)
        .agg(
            F.min(timestamp).alias("peak_ms"),
            F.min(F.when(timestamp > F.col("trough_ms"), timestamp)).alias(
                "recovery_ms"
            ),
        )
    )
    max_drawdown = F.zeroifnull(_drawdown(peak, F.col("trough_close"))).alias(
        "max_drawdown"
    )
    return (
        daily_extremes.select(*SERIES_KEY)
        .distinct()
        .join(drawdown_periods, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            max_drawdown,
            "peak_ms",
            "peak_close",
            "trough_ms",
            "trough_close",
            "recovery_ms",
        )
    )
