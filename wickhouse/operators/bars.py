"""Aggregate candles into OHLCV bars and compute bar-to-bar returns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import ColumnOrName, relative_change
from wickhouse.functions.epochs import (
    HOUR_MS,
    bar_start_ms,
    bar_time,
    epoch_ms,
    epoch_sort_key,
    floor_ms,
    local_ms,
    timeframe_start,
    utc_date,
)
from wickhouse.schemas import BAR_SCHEMA, BAR_KEY, OHLCV_COLUMNS, SERIES_KEY


def series_window(*order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by series and sorted by ``order_by``.

    Each partition holds a series' full history, so use this for hourly or coarser data (at most
    8,784 rows per series per year). Minute-level windows are partitioned into time blocks instead.
    """
    return Window.partitionBy(*SERIES_KEY).orderBy(*order_by)


def ohlcv(
    opens_at: ColumnOrName, closes_at: ColumnOrName | None = None
) -> list[Column]:
    """Return the OHLCV aggregates: first open, max high, min low, last close and total volume."""
    return [
        F.min_by("open", opens_at).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", opens_at if closes_at is None else closes_at).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def _assign_buckets(
    candles: DataFrame, timeframe: str, timezone: str | None
) -> DataFrame:
    clock_ms = epoch_ms() if timezone is None else local_ms(epoch_ms(), timezone)
    start = bar_time(timeframe_start(clock_ms, timeframe), timezone)
    return candles.select(
        *SERIES_KEY,
        start.alias("tf_time"),
        epoch_sort_key().alias("order"),
        *OHLCV_COLUMNS
    )


def roll_up(
    candles: DataFrame, timeframe: str, timezone: str | None = None
) -> DataFrame:
    """Build one bar per series and non-empty ``timeframe`` bucket, labelled by its start time.

    Buckets are aligned to UTC by default. With a ``timezone`` such as ``"+08:00"`` or
    ``"Europe/London"`` they are aligned to local time, and ``tf_time`` is a timezone-naive local
    timestamp.
    """
    return (
        _assign_buckets(candles, timeframe, timezone)
        .groupBy(*BAR_KEY)
        .agg(*ohlcv("order"))
    )


def partial_bars(candles: DataFrame, timeframe: str) -> DataFrame:
    """Build bars with ``opens_at`` and ``closes_at`` so :func:`ohlcv` can merge overlapping bars."""
    bounds = [F.min("order").alias("opens_at"), F.max("order").alias("closes_at")]
    return (
        _assign_buckets(candles, timeframe, None)
        .groupBy(*BAR_KEY)
        .agg(*ohlcv("order"), *bounds)
    )


def roll_up_by_window(candles: DataFrame, timeframe: str) -> DataFrame:
    """Compute the same bars as :func:`roll_up` using window functions, as a cross-check.

    This shuffles every candle, so the load jobs do not use it.
    """
    window = Window.partitionBy(*BAR_KEY).orderBy("order")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    agg_fns = dict(zip(OHLCV_COLUMNS, [F.first, F.max, F.min, F.last, F.sum]))
    return (
        _assign_buckets(candles, timeframe, None)
        .withColumns(
            {name: agg_fn(name).over(frame) for name, agg_fn in agg_fns.items()}
        )
        .select(*BAR_SCHEMA.names)
        .distinct()
    )


def resample_bars(
    bars: DataFrame, timeframe: str, timezone: str | None = None
) -> DataFrame:
    """Downsample bars aligned to ``timezone``. Each must fit within one ``timeframe`` bucket."""
    start = bar_time(timeframe_start(bar_start_ms(timezone), timeframe), timezone)
    bucketed = bars.select(
        *SERIES_KEY,
        start.alias("tf_time"),
        F.col("tf_time").alias("order"),
        *OHLCV_COLUMNS
    )
    return bucketed.groupBy(*BAR_KEY).agg(*ohlcv("order"))


def with_returns(bars: DataFrame, order_by: ColumnOrName = "tf_time") -> DataFrame:
    """Add ``pct_change``, the fractional change in close from the previous available bar."""
    previous_close = F.lag("close").over(series_window(order_by))
    return bars.withColumn("pct_change", relative_change("close", previous_close))


def recompute_returns(changed_bars: DataFrame, existing_bars: DataFrame) -> DataFrame:
    """Return the gold bars to write when upserting ``changed_bars`` into ``existing_bars``.

    Returns are recomputed for each changed bar and for any existing bar directly after one, whose
    return depends on the changed close. ``is_changed`` distinguishes the two cases.
    """
    unchanged_bars = (
        existing_bars.select(*BAR_SCHEMA.names)
        .join(changed_bars, SERIES_KEY, "left_semi")
        .join(changed_bars, BAR_KEY, "left_anti")
        .withColumn("is_changed", F.lit(False))
    )
    bars = changed_bars.withColumn("is_changed", F.lit(True))
    return (
        with_returns(bars.unionByName(unchanged_bars, allowMissingColumns=True))
        .withColumn(
            "follows_change", F.lag("is_changed").over(series_window("tf_time"))
        )
        .filter(F.col("is_changed") | F.col("follows_change"))
        .drop("follows_change")
    )


def hourly_bars(minutes: DataFrame) -> DataFrame:
    """Aggregate aligned minute candles into bars by ``hour_ms``, with a ``candles`` count."""
    hour = floor_ms("timestamp", HOUR_MS).alias("hour_ms")
    return minutes.groupBy(*SERIES_KEY, hour).agg(
        *ohlcv("timestamp"), F.count("*").alias("candles")
    )


def daily_bars(minutes: DataFrame) -> DataFrame:
    """Aggregate aligned minute candles into bars by UTC ``day``, with a ``candles`` count."""
    day = utc_date("timestamp").alias("day")
    return minutes.groupBy(*SERIES_KEY, day).agg(
        *ohlcv("timestamp"), F.count("*").alias("candles")
    )


def daily_returns(minutes: DataFrame) -> DataFrame:
    """Return the daily close and ``pct_change``, excluding the first day of each series."""
    returns = with_returns(daily_bars(minutes), "day").filter(F.isnotnull("pct_change"))
    return returns.select(*SERIES_KEY, "day", "close", "pct_change")
