"""Queries that train each model on a dataset directory and save its artifacts to scratch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickhouse.models.anomalies import train_anomaly_scores
from wickhouse.models.direction import train_direction_classifier
from wickhouse.models.factors import train_factors
from wickhouse.models.garch import fit_garch
from wickhouse.models.range_forecast import train_range_forecast
from wickhouse.models.regimes import train_regimes
from wickhouse.sources.datasets import read_clean_minutes, read_table
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import new_scratch_path

HOLDOUT_FROM = date(2025, 2, 1)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holdout day's median minute range using one model for all series."""
    minutes = read_clean_minutes(spark, data_dir)
    return train_range_forecast(
        minutes, HOLDOUT_FROM, new_scratch_path(spark, "range-forecast")
    )


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each hourly bar is followed by a higher close."""
    minutes = read_clean_minutes(spark, data_dir)
    return train_direction_classifier(
        minutes, HOLDOUT_FROM, new_scratch_path(spark, "direction")
    )


def day_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trading day to one of four regimes."""
    return train_regimes(
        read_clean_minutes(spark, data_dir), new_scratch_path(spark, "regime-centres")
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' loadings on the top three statistical factors of daily returns."""
    return train_factors(
        read_clean_minutes(spark, data_dir), new_scratch_path(spark, "return-factors")
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a GARCH(1,1) model per series, with the forecast for its next hourly bar."""
    return save_table(
        fit_garch(read_clean_minutes(spark, data_dir)), new_scratch_path(spark, "garch")
    )


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bronze candle relative to its series."""
    candles = read_table(spark, data_dir, "raw_ohlc")
    return train_anomaly_scores(candles, new_scratch_path(spark, "anomaly-profiles"))
