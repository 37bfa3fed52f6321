"""Naive pandas reference implementations of the inputs to recursive and model-fitting queries."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.builders import MINUTE
from wickhouse.schemas import OHLCV_COLUMNS, SERIES_KEY
from wickhouse.sources.datasets import table_path


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def has_valid_numbers(df: pd.DataFrame) -> pd.Series:
    ohlcv = df[OHLCV_COLUMNS]
    in_range = df.open.between(df.low, df.high) & df.close.between(df.low, df.high)
    return (np.isfinite(ohlcv) & (ohlcv >= 0)).all(axis=1) & in_range


def clean_minutes(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(table_path(data_dir, "raw_ohlc"))
    is_aligned = (
        (df.interval == "1m") & (df.timestamp > 10**10) & (df.timestamp % MINUTE == 0)
    )
    return df[is_aligned & has_valid_numbers(df) & (df.low > 0)].sort_values(
        "timestamp"
    )


def bars(minute_candles: pd.DataFrame, span_ms: int) -> pd.DataFrame:
    """Resample minute candles into OHLCV bars, sorted by series key and ``start``."""
    start = minute_candles.timestamp // span_ms * span_ms
    groups = minute_candles.assign(start=start).groupby([*SERIES_KEY, "start"])
    return groups.agg(
        dict(zip(OHLCV_COLUMNS, ["first", "max", "min", "last", "sum"]))
    ).reset_index()
