"""Queries that run the data quality audits on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wickhouse.plans.rollups import build_silver_bars
from wickhouse.plans.sandbox import read_dataset_bars, read_dataset_dimension
from wickhouse.quality import (
    deliveries,
    gaps,
    listings,
    prices,
    reconciliation,
    staleness,
)
from wickhouse.sources.datasets import read_clean_minutes, read_table
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import new_scratch_path


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of missing minutes within each bronze series."""
    return gaps.find_series_gaps(read_table(spark, data_dir, "raw_ohlc"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest requests of up to 1000 minutes needed to backfill every gap in bronze."""
    return gaps.plan_backfill_requests(read_table(spark, data_dir, "raw_ohlc"))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected, present and valid minutes per series and day."""
    return gaps.completeness_by_day(read_table(spark, data_dir, "raw_ohlc"))


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of 15 minutes or more with no candles from an entire exchange."""
    return gaps.find_outages(read_table(spark, data_dir, "raw_ohlc"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate feed keys, distinguishing exact duplicates from conflicting versions."""
    return deliveries.find_duplicate_keys(read_table(spark, data_dir, "candle_feed"))


def first_write_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars whose minute candles differ between the first and latest delivery."""
    return deliveries.find_drifted_bars(read_table(spark, data_dir, "candle_feed"))


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed or bronze series as collected, missing, misspelled or unlisted."""
    bronze = read_table(spark, data_dir, "raw_ohlc")
    return listings.compare_with_markets(bronze, read_table(spark, data_dir, "markets"))


def approx_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candles and minutes per day, week and overall from saved daily sketches."""
    sketches = deliveries.build_daily_sketches(
        read_table(spark, data_dir, "candle_feed")
    )
    return deliveries.estimate_distinct_counts(
        save_table(sketches, new_scratch_path(spark, "daily-sketches"))
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival latency percentiles for closed candles, per exchange and day."""
    return deliveries.compute_arrival_delays(read_table(spark, data_dir, "candle_feed"))


def series_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze and silver high-water marks and the lag of each series."""
    bronze = read_table(spark, data_dir, "raw_ohlc")
    return reconciliation.compute_load_progress(
        bronze, read_table(spark, data_dir, "fact_candles")
    )


def interval_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exchanges' 5-minute and 15-minute candles with the stored minute candles."""
    return reconciliation.reconcile_intervals(read_table(spark, data_dir, "raw_ohlc"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes more than 5% from the rolling median over ten minutes on either side."""
    return prices.find_spikes(read_clean_minutes(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three or more consecutive minutes with a constant price."""
    return prices.find_stale_runs(read_clean_minutes(spark, data_dir))


def stale_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that are missing, orphaned or changed since the last refresh."""
    fact = read_table(spark, data_dir, "fact_candles")
    fresh_hourly = build_silver_bars(
        fact, read_dataset_dimension(spark, data_dir), "1h"
    )
    return staleness.find_stale_bars(fresh_hourly, read_dataset_bars(spark, data_dir))
