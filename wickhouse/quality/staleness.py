"""Detection of stored bars that no longer match their candles, for incremental refresh."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import all_of, first_match
from wickhouse.functions.epochs import TIMEFRAMES, timeframe_start
from wickhouse.operators.bars import ohlcv
from wickhouse.schemas import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS

# Relative tolerance for comparing volumes, since floating-point sums depend on summation order.
VOLUME_TOLERANCE = 1e-9

_KEY = ["timeframe", *BAR_KEY]


def _roll_up_all_timeframes(hourly_bars: DataFrame) -> DataFrame:
    buckets = [
        F.struct(
            F.lit(timeframe).alias("timeframe"),
            F.timestamp_millis(timeframe_start("hour_ms", timeframe)).alias("tf_time"),
        )
        for timeframe in TIMEFRAMES
    ]
    bars = hourly_bars.withColumn("hour_ms", F.unix_millis("tf_time")).drop("tf_time")
    return (
        bars.select("*", F.inline(F.array(buckets)))
        .groupBy(*_KEY)
        .agg(*ohlcv("hour_ms"))
    )


def _volumes_match(fresh: Column, stored: Column) -> Column:
    max_abs = F.greatest(F.abs(fresh), F.abs(stored))
    is_close = (max_abs < math.inf) & (
        F.abs(fresh - stored) <= VOLUME_TOLERANCE * max_abs
    )
    return (fresh == stored) | is_close


def find_stale_bars(fresh_hourly: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the UTC bars of each ``timeframe`` that differ from a rollup of fresh hourly bars.

    ``status`` is ``missing`` if the bar is not stored, ``orphaned`` if it has no source candles and
    ``changed`` if its values differ. The OHLCV columns hold the recomputed values.
    """
    stored_ohlcv = F.col("old")
    prices_match = all_of(F.col(name) == stored_ohlcv[name] for name in PRICE_COLUMNS)
    status = first_match(
        [
            (stored_ohlcv.isNull(), "missing"),
            (F.isnull("close"), "orphaned"),
            (
                ~(
                    prices_match
                    & _volumes_match(F.col("volume"), stored_ohlcv["volume"])
                ),
                "changed",
            ),
        ]
    )
    return (
        _roll_up_all_timeframes(fresh_hourly)
        .join(
            stored_bars.select(*_KEY, F.struct(OHLCV_COLUMNS).alias("old")),
            _KEY,
            "full",
        )
        .select(
            *_KEY,
            status.alias("status"),
            *OHLCV_COLUMNS,
            stored_ohlcv["close"].alias("stored_close"),
            stored_ohlcv["volume"].alias("stored_volume"),
        )
        .filter(F.isnotnull("status"))
    )
