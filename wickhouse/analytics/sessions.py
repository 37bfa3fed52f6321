"""Market statistics by session, killzone, weekday and hour. Input: cleaned minute candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import any_of
from wickhouse.functions.arrays import sorted_median
from wickhouse.functions.epochs import utc_date, utc_hour
from wickhouse.functions.sessions import ZONE_HOURS, in_zone, trading_session
from wickhouse.operators.bars import ohlcv, with_returns
from wickhouse.operators.quantiles import median_of_chunks
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.scratch import materialize

# Sentinel for "all weekdays" or "all hours" in subtotal rows.
SUBTOTAL = -1


def _session() -> Column:
    return trading_session(utc_hour("timestamp"))


def _day() -> Column:
    return utc_date("timestamp").alias("day")


def _relative_range() -> Column:
    return (F.col("high") - F.col("low")) / F.col("open")


def build_session_bars(minute_candles: DataFrame) -> DataFrame:
    """Build one bar per series, day and session, with its return since the previous session bar."""
    bars = minute_candles.groupBy(*SERIES_KEY, _day(), _session().alias("session")).agg(
        *ohlcv("timestamp"),
        F.count("*").alias("candles"),
        F.min("timestamp").alias("first_ms"),
    )
    return with_returns(bars, "first_ms").drop("first_ms")


def compute_zone_activity(minute_candles: DataFrame) -> DataFrame:
    """Compute volume, mean range and the number of daily highs and lows per series and zone.

    Zones overlap, so the volume shares of a series can add up to more than 1.
    """
    hourly_stats = minute_candles.groupBy(
        *SERIES_KEY, _day(), utc_hour("timestamp").alias("hour")
    ).agg(
        F.count("*").alias("candles"),
        F.sum("volume").alias("volume"),
        F.sum(_relative_range()).alias("range_sum"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )

    def is_first_extreme_hour(sort_key: Column) -> Column:
        first_extreme = F.min(F.struct(sort_key, "hour")).over(
            Window.partitionBy(*SERIES_KEY, "day")
        )
        return F.col("hour") == first_extreme["hour"]

    zone_conditions = {zone: in_zone("hour", zone) for zone in ZONE_HOURS}
    zone_conditions["outside"] = ~any_of(zone_conditions.values())
    zones = F.array(
        [F.when(condition, zone) for zone, condition in zone_conditions.items()]
    )
    return (
        hourly_stats.withColumn(
            "series_volume", F.sum("volume").over(Window.partitionBy(*SERIES_KEY))
        )
        .withColumn("sets_high", is_first_extreme_hour(-F.col("high")))
        .withColumn("sets_low", is_first_extreme_hour(F.col("low")))
        .withColumn("zone", F.explode(zones))
        .filter(F.isnotnull("zone"))
        .groupBy(*SERIES_KEY, "zone")
        .agg(
            F.sum("candles").alias("candles"),
            F.sum("volume").alias("volume"),
            F.try_divide(F.sum("volume"), F.max("series_volume")).alias("volume_share"),
            (F.sum("range_sum") / F.sum("candles")).alias("mean_range"),
            F.count_if("sets_high").alias("day_highs"),
            F.count_if("sets_low").alias("day_lows"),
        )
    )


def find_asia_breakouts(minute_candles: DataFrame) -> DataFrame:
    """Find the first close outside the Asian range per series and day, and whether it held."""
    join_keys = ["day", *SERIES_KEY]
    close = F.col("close")
    asia_high = F.col("asia_high")
    asia_low = F.col("asia_low")
    is_asia = _session() == "ASIA"
    asia_ranges = (
        minute_candles.filter(is_asia)
        .groupBy(_day(), *SERIES_KEY)
        .agg(F.max("high").alias("asia_high"), F.min("low").alias("asia_low"))
    )
    post_asia_closes = minute_candles.filter(~is_asia).select(
        _day(), *SERIES_KEY, "timestamp", "close"
    )
    side = F.when(close > asia_high, 1).when(close < asia_low, -1).otherwise(0)
    breakout_ms = F.when(side != 0, F.col("timestamp"))
    daily_breakouts = (
        asia_ranges.join(post_asia_closes, join_keys, "left")
        .groupBy(*join_keys, asia_high, asia_low)
        .agg(
            F.min(breakout_ms).alias("break_ms"),
            F.min_by(side, breakout_ms).alias("break_side"),
            F.max_by(side, "timestamp").alias("final_side"),
        )
    )
    break_side = F.col("break_side")
    direction = (
        F.when(break_side > 0, "up").when(break_side < 0, "down").otherwise("none")
    )
    return daily_breakouts.select(
        *SERIES_KEY,
        "day",
        asia_high,
        asia_low,
        direction.alias("direction"),
        "break_ms",
        F.when(break_side != 0, trading_session(utc_hour("break_ms"))).alias(
            "break_session"
        ),
        (break_side == F.col("final_side")).alias("held"),
    )


def compute_weekly_profile(minute_candles: DataFrame) -> DataFrame:
    """Compute volume, range and direction statistics per series, weekday and hour, with subtotals.

    The candles are shuffled once, into 168 weekday-hour buckets per series. Subtotals, including
    their exact medians, are rolled up from those buckets.
    """
    group_keys = [*SERIES_KEY, "weekday", "hour"]
    weekday = F.weekday(utc_date("timestamp"))
    hour = utc_hour("timestamp")
    buckets = minute_candles.groupBy(
        *SERIES_KEY, weekday.alias("weekday"), hour.alias("hour")
    ).agg(
        F.count("*").alias("candles"),
        F.sum("volume").alias("volume_sum"),
        F.sum(_relative_range()).alias("range_sum"),
        F.count_if(F.col("close") > F.col("open")).alias("rises"),
        F.sort_array(F.collect_list("volume")).alias("values"),
    )
    buckets = materialize(buckets, "weekly-cells")

    def subtotal_key(weekday: Column, hour: Column) -> Column:
        return F.struct(weekday.alias("weekday"), hour.alias("hour"))

    sentinel = F.lit(SUBTOTAL)
    grouping_sets = F.array(
        subtotal_key(F.col("weekday"), sentinel),
        subtotal_key(sentinel, F.col("hour")),
        subtotal_key(sentinel, sentinel),
    )
    sum_cols = ["candles", "volume_sum", "range_sum", "rises"]
    partial_aggs = buckets.select(
        *SERIES_KEY, F.inline(grouping_sets), *sum_cols, "values"
    )
    subtotals = partial_aggs.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    aggregates = subtotals.join(
        median_of_chunks(partial_aggs, group_keys), group_keys
    ).unionByName(
        buckets.select(*group_keys, *sum_cols, sorted_median("values").alias("median"))
    )
    candle_count = F.col("candles")
    return aggregates.select(
        *group_keys,
        candle_count,
        (F.col("volume_sum") / candle_count).alias("mean_volume"),
        F.col("median").alias("median_volume"),
        (F.col("range_sum") / candle_count).alias("mean_range"),
        (F.col("rises") / candle_count).alias("up_share"),
    )
