"""Queries over the raw source data in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wickhouse.operators.candles import require_fields
from wickhouse.schemas import OHLCV_COLUMNS
from wickhouse.sources.datasets import read_payloads, read_table


def candle_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze under its declared schema; the read fails if a required field is null."""
    return require_fields(read_table(spark, data_dir, "raw_ohlc"))
