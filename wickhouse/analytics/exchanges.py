"""Cross-exchange price comparison and consolidation. Input: cleaned minute candles."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import relative_change
from wickhouse.functions.epochs import DAY_MS, MINUTE_MS, floor_ms
from wickhouse.operators.timeblocks import find_runs, assign_blocks, cumulative_frame
from wickhouse.schemas import OHLCV_COLUMNS, SERIES_KEY
from wickhouse.storage.scratch import materialize


def _argmin_exchange(value: Column) -> Column:
    """Aggregate to the exchange with the smallest ``value``, breaking ties alphabetically."""
    return F.min(F.struct(value, "exchange"))["exchange"]


def _group_by_symbol_minute(minutes: DataFrame) -> GroupedData:
    """Group by symbol and minute, for aggregates that contain strings and so require a sort.

    Each group has one row per exchange, and those rows are rarely in the same partition.
    Repartitioning first avoids sorting for a partial aggregation that would merge very few rows.
    """
    return minutes.repartition("timestamp", "symbol").groupBy("symbol", "timestamp")


def compute_exchange_spread(
    minutes: DataFrame,
    base: str = "binance",
    other: str = "kucoin",
    max_age_minutes: int = 5,
) -> DataFrame:
    """Compute the spread between each ``base`` candle and the latest ``other`` candle at or before it.

    Matches older than ``max_age_minutes`` yield nulls. This as-of join sorts both exchanges' rows
    once per symbol and day, avoiding a range join.
    """
    max_age_ms = max_age_minutes * MINUTE_MS
    is_base = F.col("is_base")
    timestamp = F.col("timestamp")
    quotes = minutes.filter(F.col("exchange").isin(base, other)).select(
        "symbol", "timestamp", "close", (F.col("exchange") == base).alias("is_base")
    )
    asof_window = cumulative_frame(
        Window.partitionBy("block", "symbol").orderBy(timestamp, is_base)
    )

    def last_other_value(col_name: str) -> Column:
        return F.last(F.when(~is_base, F.col(col_name)), ignorenulls=True).over(
            asof_window
        )

    is_fresh = timestamp - F.col("partner_ms") <= max_age_ms
    return (
        assign_blocks(quotes, DAY_MS, back_ms=max_age_ms)
        .withColumns(
            {
                "partner_ms": last_other_value("timestamp"),
                "partner_close": last_other_value("close"),
            }
        )
        .filter(is_base & F.col("is_own"))
        .select(
            "symbol",
            "timestamp",
            F.col("close").alias(f"{base}_close"),
            F.when(is_fresh, F.col("partner_ms")).alias(f"{other}_timestamp"),
            F.when(is_fresh, F.col("partner_close")).alias(f"{other}_close"),
            F.when(is_fresh, relative_change("partner_close", "close")).alias("spread"),
        )
    )


def find_divergences(
    minutes: DataFrame, threshold: float = 0.005, max_gap_minutes: int = 5
) -> DataFrame:
    """Find episodes where the relative spread of closes across exchanges exceeds ``threshold``.

    Exchange names are joined afterwards, for the peaks only, so that the pass over all candles
    is a purely numeric hash aggregation.
    """
    spread = relative_change(F.max("close"), F.min("close")).alias("spread")
    divergent_minutes = (
        minutes.groupBy("symbol", "timestamp")
        .agg(spread)
        .filter(F.col("spread") > threshold)
        .withColumn(
            "peak", F.struct("spread", (-F.col("timestamp")).alias("earliness"))
        )
    )
    peak_agg = F.max("peak").alias("peak")
    runs = find_runs(
        divergent_minutes, ["symbol"], max_gap_minutes * MINUTE_MS, [peak_agg]
    )
    episodes = runs.select(
        "symbol",
        "start_ms",
        "end_ms",
        F.col("length").alias("minutes"),
        F.col("peak.spread").alias("peak_spread"),
        (-F.col("peak.earliness")).alias("peak_ms"),
    )
    episodes = materialize(episodes, "episodes")
    quotes = minutes.select(*SERIES_KEY, F.col("timestamp").alias("peak_ms"), "close")
    return (
        episodes.join(quotes, ["peak_ms", "symbol"])
        .groupBy(*episodes.columns)
        .agg(
            _argmin_exchange(-F.col("close")).alias("high_exchange"),
            _argmin_exchange(F.col("close")).alias("low_exchange"),
        )
    )


def consolidate_prices(minutes: DataFrame) -> DataFrame:
    """Compute a volume-weighted price per symbol and minute, with the top exchange's volume share."""
    total_volume = F.sum("volume")
    weighted_price = F.try_divide(F.sum(F.col("close") * F.col("volume")), total_volume)
    return _group_by_symbol_minute(minutes).agg(
        F.count("*").alias("exchanges"),
        F.coalesce(weighted_price, F.avg("close")).alias("price"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        total_volume.alias("volume"),
        _argmin_exchange(-F.col("volume")).alias("top_exchange"),
        F.try_divide(F.max("volume"), total_volume).alias("top_share"),
    )


def select_best_source(minutes: DataFrame) -> DataFrame:
    """Select candles from the most complete exchange per symbol and day, filling gaps from others.

    A ``source_rank`` above 1 marks a candle from a fallback exchange. Values are never blended.
    """
    series_day_key = ["midnight", *SERIES_KEY]
    candles = minutes.withColumn("midnight", floor_ms("timestamp", DAY_MS))
    coverage_window = Window.partitionBy("symbol", "midnight").orderBy(
        F.desc("count"), "exchange"
    )
    ranks = candles.groupBy(*series_day_key).count()
    ranks = ranks.select(
        *series_day_key, F.row_number().over(coverage_window).alias("source_rank")
    )
    best_candle = F.min_by(
        F.struct("exchange", *OHLCV_COLUMNS, "source_rank"), "source_rank"
    ).alias("chosen")
    ranked_candles = candles.join(materialize(ranks, "source-ranks"), series_day_key)
    return (
        _group_by_symbol_minute(ranked_candles)
        .agg(best_candle)
        .select("symbol", "timestamp", "chosen.*")
    )
