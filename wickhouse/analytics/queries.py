"""Entry points for running analytics queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wickhouse.analytics import (
    correlation,
    exchanges,
    features,
    indicators,
    market,
    resampling,
    risk,
    sessions,
    swings,
    valuation,
)
from wickhouse.operators.bars import roll_up, roll_up_by_window, with_returns
from wickhouse.operators.candles import filter_dated_minutes
from wickhouse.sources.datasets import read_clean_minutes, read_table
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import new_scratch_path


def _build_gold_bars(
    spark: SparkSession, data_dir: str, timeframe: str, zone: str | None = None
) -> DataFrame:
    minutes = filter_dated_minutes(read_table(spark, data_dir, "raw_ohlc"))
    return with_returns(roll_up(minutes, timeframe, zone))


def gold_ohlc_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars and returns from valid bronze minute candles."""
    return _build_gold_bars(spark, data_dir, "1h")


def gold_ohlc_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four-hour bars (aligned to midnight) and returns from valid bronze minute candles."""
    return _build_gold_bars(spark, data_dir, "4h")


def gold_ohlc_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars and returns, the main analytics table, from valid bronze minute candles."""
    return _build_gold_bars(spark, data_dir, "1d")


def gold_ohlc_1w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly bars (starting on Monday) and returns from valid bronze minute candles."""
    return _build_gold_bars(spark, data_dir, "1w")


def gold_ohlc_1mth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar-month bars and returns from valid bronze minute candles."""
    return _build_gold_bars(spark, data_dir, "1mth")


def gold_ohlc_1d_utc8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars and returns with day boundaries and timestamps in UTC+8."""
    return _build_gold_bars(spark, data_dir, "1d", zone="+08:00")


def ohlc_full_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars with window functions to cross-check the aggregated bars."""
    return roll_up_by_window(
        filter_dated_minutes(read_table(spark, data_dir, "raw_ohlc")), "1h"
    )


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars and returns per trading session and day."""
    return sessions.build_session_bars(read_clean_minutes(spark, data_dir))


def killzone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, range and daily extremes for each killzone and the session overlap."""
    return sessions.compute_zone_activity(read_clean_minutes(spark, data_dir))


def asia_range_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and direction of each day's first breakout from the Asian session range."""
    return sessions.find_asia_breakouts(read_clean_minutes(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' typical volume and range by weekday and hour, with subtotals."""
    return sessions.compute_weekly_profile(read_clean_minutes(spark, data_dir))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Binance close with the latest KuCoin close at most five minutes old."""
    return exchanges.compute_exchange_spread(read_clean_minutes(spark, data_dir))


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where prices diverged across exchanges by more than 0.5%."""
    return exchanges.find_divergences(read_clean_minutes(spark, data_dir))


def consolidated_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a volume-weighted price across all exchanges per symbol and minute."""
    return exchanges.consolidate_prices(read_clean_minutes(spark, data_dir))


def best_source_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's candles from its most complete exchange, filling gaps from others."""
    return exchanges.select_best_source(read_clean_minutes(spark, data_dir))


def usdt_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily USDT turnover and market shares."""
    markets = read_table(spark, data_dir, "markets")
    return valuation.compute_daily_turnover(
        read_clean_minutes(spark, data_dir), markets
    )


def cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross pair's price per minute with the rate implied by its two USDT pairs."""
    markets = read_table(spark, data_dir, "markets")
    return valuation.compare_cross_rates(read_clean_minutes(spark, data_dir), markets)


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each asset in USDT per exchange and day using the shortest conversion path."""
    markets = read_table(spark, data_dir, "markets")
    return valuation.find_usdt_routes(read_clean_minutes(spark, data_dir), markets)


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars per series, forward-filling missing hours with the last close."""
    return resampling.forward_fill_hourly_bars(read_clean_minutes(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-volume bars, which sample high-volume periods more often."""
    return resampling.build_volume_bars(read_clean_minutes(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each series' daily volume into 24 price levels and flag the highest-volume levels."""
    return resampling.compute_volume_profile(read_clean_minutes(spark, data_dir))


def multi_timeframe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute to its last completed hourly, four-hour and daily bar and save the result."""
    timeframe_features = features.with_completed_bars(
        read_clean_minutes(spark, data_dir)
    )
    return save_table(timeframe_features, new_scratch_path(spark, "timeframe-features"))


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour open, high, low, volume and price change for each minute."""
    return features.trailing_day(read_clean_minutes(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) per day and per session."""
    return features.compute_running_vwap(read_clean_minutes(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Bollinger Bands and relative volume on hourly bars."""
    return indicators.compute_bollinger_bands(read_clean_minutes(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs and MACD over each series' full hourly history."""
    return indicators.compute_macd(read_clean_minutes(spark, data_dir))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and ATR over each series' full hourly history."""
    return indicators.compute_rsi_atr(read_clean_minutes(spark, data_dir))


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternating swing highs and lows, each confirmed by a 3% reversal."""
    return swings.find_swings(read_clean_minutes(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing weekly realized volatility from minute returns."""
    return risk.compute_daily_volatility(read_clean_minutes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each symbol's minute returns for value-at-risk estimates."""
    return risk.compute_return_quantiles(read_clean_minutes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and when it recovered."""
    return risk.compute_max_drawdown(read_clean_minutes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five gainers and losers per exchange and day."""
    return market.find_top_movers(read_clean_minutes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' beta against an equal-weighted market index."""
    return market.compute_betas(read_clean_minutes(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols on an exchange."""
    return correlation.pairwise_correlation(read_clean_minutes(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each exchange's symbols into connected components of highly correlated daily returns."""
    return correlation.linked_clusters(read_clean_minutes(spark, data_dir))
