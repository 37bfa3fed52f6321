"""Performance of each series relative to the market. Input: cleaned minute candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.epochs import HOUR_MS
from wickhouse.operators.bars import (
    series_window,
    daily_returns,
    hourly_bars,
    with_returns,
)
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.scratch import materialize


def find_top_movers(minutes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers per exchange and day, with each side's symbol count.

    Spark applies the rank limit within each task before the shuffle, so a large exchange is never
    sorted in a single partition.
    """
    group_cols = ["exchange", "day", "side"]
    change = F.col("pct_change")
    side = F.when(change > 0, "gainer").otherwise("loser")
    movers = materialize(
        daily_returns(minutes).filter(change != 0).withColumn("side", side), "moves"
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        movers.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(
            movers.groupBy(*group_cols).agg(F.count("*").alias("side_count")),
            group_cols,
        )
        .select(*group_cols, "rank", "symbol", "close", "pct_change", "side_count")
    )


def compute_betas(minutes: DataFrame, min_hours: int = 3) -> DataFrame:
    """Compute beta and correlation of each series' hourly returns against an equal-weighted index."""
    is_consecutive = (
        F.col("hour_ms") - F.lag("hour_ms").over(series_window("hour_ms")) == HOUR_MS
    )
    returns = (
        with_returns(hourly_bars(minutes), "hour_ms")
        .select(
            *SERIES_KEY,
            "hour_ms",
            F.when(is_consecutive, F.col("pct_change")).alias("own")
        )
        .filter(F.isnotnull("own"))
    )
    returns = materialize(returns, "hourly-returns")
    market_returns = returns.groupBy("hour_ms").agg(F.avg("own").alias("market"))

    def stddev_or_null(col_name: str) -> Column:
        """Return the standard deviation, or null for a constant, where rounding may not give exactly 0."""
        return F.when(F.max(col_name) > F.min(col_name), F.stddev_pop(col_name))

    covariance = F.covar_pop("own", "market")
    market_stddev = stddev_or_null("market")
    return (
        returns.join(market_returns, "hour_ms")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.try_divide(covariance, market_stddev * market_stddev).alias("beta"),
            F.try_divide(covariance, market_stddev * stddev_or_null("own")).alias(
                "correlation"
            ),
        )
        .filter(F.col("hours") >= min_hours)
    )
