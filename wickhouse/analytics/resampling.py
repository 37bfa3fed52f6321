"""Forward-filled bars, volume bars and volume profiles. Input: cleaned minute candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import integer_div
from wickhouse.functions.epochs import HOUR_MS, utc_date
from wickhouse.operators.bars import series_window, daily_bars, hourly_bars, ohlcv
from wickhouse.operators.timeblocks import preceding_frame, explode_time_range
from wickhouse.schemas import PRICE_COLUMNS, SERIES_KEY

# Floating-point tolerance for volume sums that should exactly equal a bar boundary or peak volume.
_EDGE_TOLERANCE = 1e-9


def forward_fill_hourly_bars(minutes: DataFrame) -> DataFrame:
    """Build hourly bars, forward-filling gaps with the last close; ``hours_stale`` gives its age."""
    next_hour = F.lead("hour_ms").over(series_window("hour_ms"))
    bars = hourly_bars(minutes).withColumn(
        "last_hour", F.coalesce(next_hour - HOUR_MS, "hour_ms")
    )
    hours_stale = integer_div(F.col("start_ms") - F.col("hour_ms"), HOUR_MS)
    is_filled = hours_stale > 0
    return explode_time_range(
        bars, "hour_ms", "last_hour", HOUR_MS, "start_ms", spread=True
    ).select(
        *SERIES_KEY,
        F.timestamp_millis("start_ms").alias("tf_time"),
        *[
            F.when(is_filled, F.col("close")).otherwise(F.col(p)).alias(p)
            for p in PRICE_COLUMNS
        ],
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        hours_stale.alias("hours_stale"),
    )


def build_volume_bars(minutes: DataFrame, candles_per_bar: int = 60) -> DataFrame:
    """Build volume bars of roughly ``candles_per_bar`` times the series' mean candle volume.

    Cumulative volume is the sum of prior daily totals plus the intraday running total. Candles are
    never split, so a high-volume candle can leave gaps in the bar numbers.
    """
    series_day_key = ["day", *SERIES_KEY]
    full_series_window = Window.partitionBy(*SERIES_KEY)
    mean_volume = F.sum("volume").over(full_series_window) / F.sum("candles").over(
        full_series_window
    )
    daily_offsets = daily_bars(minutes).select(
        *series_day_key,
        F.sum("volume")
        .over(preceding_frame(series_window("day")))
        .alias("earlier_days"),
        (candles_per_bar * mean_volume).alias("bar_size"),
    )
    intraday_volume = F.sum("volume").over(
        preceding_frame(Window.partitionBy(*series_day_key).orderBy("timestamp"))
    )
    cumulative_volume = F.zeroifnull("earlier_days") + F.zeroifnull("earlier_today")
    bar_no = F.zeroifnull(
        F.floor(F.try_divide(cumulative_volume, "bar_size") + _EDGE_TOLERANCE)
    )
    return (
        minutes.withColumn("day", utc_date("timestamp"))
        .withColumn("earlier_today", intraday_volume)
        .join(daily_offsets, series_day_key)
        .groupBy(*SERIES_KEY, bar_no.alias("bar_no"))
        .agg(
            F.min("timestamp").alias("start_ms"),
            F.max("timestamp").alias("end_ms"),
            F.count("*").alias("candles"),
            *ohlcv("timestamp"),
        )
    )


def compute_volume_profile(minutes: DataFrame, num_levels: int = 24) -> DataFrame:
    """Bin each series' daily volume into equal-width price levels between the day's low and high.

    Each candle's volume is distributed uniformly over its price range. A day with zero range has
    one level. ``is_peak`` flags the highest-volume levels. Candles are shuffled once and never
    exploded.
    """
    series_day_key = [*SERIES_KEY, "day"]
    bound_cols = ["day_low", "day_high"]
    day_window = Window.partitionBy(*series_day_key)
    day_range = F.col("day_high") - F.col("day_low")
    start = F.col("start")
    end = F.col("end")

    def scale_to_levels(price_col: str) -> Column:
        return F.zeroifnull(
            F.try_divide(F.col(price_col) - F.col("day_low"), day_range) * num_levels
        )

    def volume_fraction(level: int) -> Column:
        overlap = F.least(end, F.lit(level + 1)) - F.greatest(start, F.lit(level))
        contains_price = F.least(F.floor(start), F.lit(num_levels - 1)) == level
        overlap_fraction = F.greatest(overlap, F.lit(0)) / (end - start)
        return F.when(end > start, overlap_fraction).otherwise(
            contains_price.cast("double")
        )

    level_totals = F.array(
        [F.sum(F.col("volume") * volume_fraction(level)) for level in range(num_levels)]
    )
    trimmed_totals = F.slice(
        "totals", 1, F.when(day_range > 0, num_levels).otherwise(1)
    )
    volume = F.col("volume")
    return (
        minutes.select(
            *SERIES_KEY, utc_date("timestamp").alias("day"), "low", "high", "volume"
        )
        .withColumn("day_low", F.min("low").over(day_window))
        .withColumn("day_high", F.max("high").over(day_window))
        .withColumns({"start": scale_to_levels("low"), "end": scale_to_levels("high")})
        .groupBy(*series_day_key, *bound_cols)
        .agg(level_totals.alias("totals"))
        .withColumn("near_peak", F.array_max("totals") * (1 - _EDGE_TOLERANCE))
        .select("*", F.posexplode(trimmed_totals).alias("level", "volume"))
        .select(
            *series_day_key,
            "level",
            (F.col("day_low") + (F.col("level") + 0.5) * day_range / num_levels).alias(
                "mid_price"
            ),
            volume,
            ((volume > 0) & (volume >= F.col("near_peak"))).alias("is_peak"),
        )
    )
