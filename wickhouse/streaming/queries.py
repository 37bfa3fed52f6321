"""Streaming queries that process all available data in a dataset and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from wickhouse.operators.dimension import enrich_candles
from wickhouse.plans.sandbox import create_empty_warehouse
from wickhouse.sources.datasets import stream_table
from wickhouse.storage.scratch import new_scratch_path
from wickhouse.streaming.bars import DailyGold, HourlyBars, MoveAlerts
from wickhouse.streaming.live import LiveTable
from wickhouse.streaming.monitors import ExchangeSpread, OpenGaps, SeriesStatus


def _run_streaming_query(
    spark: SparkSession, data_dir: str, kind: type[LiveTable]
) -> DataFrame:
    table = kind(spark, new_scratch_path(spark, kind.__name__))
    table.follow(stream_table(spark, data_dir, "candle_feed"))
    return table.read()


def stream_ohlc_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars from the feed, dropping duplicates and including late candles."""
    return _run_streaming_query(spark, data_dir, HourlyBars)


def stream_gold_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars and returns from the feed, with corrections applied."""
    return _run_streaming_query(spark, data_dir, DailyGold)


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for 15-minute sliding windows in which the price range exceeds 1%."""
    return _run_streaming_query(spark, data_dir, MoveAlerts)


def stream_missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that remain open after the whole feed is processed."""
    return _run_streaming_query(spark, data_dir, OpenGaps)


def stream_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' high watermark, latest close, and redelivered and late candle counts."""
    return _run_streaming_query(spark, data_dir, SeriesStatus)


def stream_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spread for each minute delivered by both Binance and KuCoin."""
    return _run_streaming_query(spark, data_dir, ExchangeSpread)
