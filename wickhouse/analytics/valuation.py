"""Conversion of prices and traded value to USDT. Input: cleaned minute candles and markets."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.epochs import DAY_MS, MINUTE_MS, utc_date
from wickhouse.operators.bars import daily_bars
from wickhouse.operators.kernels import apply_kernel
from wickhouse.operators.timeblocks import assign_blocks
from wickhouse.schemas import DOUBLE, INT, SERIES_KEY, STRING, schema_of
from wickhouse.storage.scratch import materialize

USDT = "USDT"

_ROUTE_SCHEMA = schema_of(asset=STRING, hops=INT, via_symbol=STRING, usdt_price=DOUBLE)


def _forward_fill_usdt_rates(
    minute_candles: DataFrame, assets: DataFrame, max_age_ms: int
) -> DataFrame:
    """Return the forward-filled USDT ``rate`` per ``exchange``, ``asset`` and minute.

    A close is valid until the next one, for at most ``max_age_ms``. Exploding to one row per minute
    makes the lookup an equi-join on timestamp, which spreads a hot asset over all tasks.
    """
    usdt_pairs = assets.distinct().withColumn("symbol", F.concat("asset", F.lit(USDT)))
    quotes = assign_blocks(
        minute_candles.join(usdt_pairs, SERIES_KEY), DAY_MS, back_ms=max_age_ms
    )
    block_window = Window.partitionBy("block", "exchange", "asset").orderBy("timestamp")
    timestamp = F.col("timestamp")
    block = F.col("block")
    superseded_at = F.least(F.lead(timestamp).over(block_window), block + DAY_MS)
    validity_ranges = quotes.select(
        "exchange",
        "asset",
        F.col("close").alias("rate"),
        F.greatest(timestamp, block).alias("from_ms"),
        F.least(timestamp + max_age_ms, superseded_at - MINUTE_MS).alias("to_ms"),
    )
    minute_timestamp = F.explode(
        F.sequence("from_ms", "to_ms", F.lit(MINUTE_MS))
    ).alias("timestamp")
    return validity_ranges.filter("from_ms <= to_ms").select(
        "exchange", "asset", minute_timestamp, "rate"
    )


def compare_cross_rates(
    minute_candles: DataFrame, markets: DataFrame, max_age_minutes: int = 5
) -> DataFrame:
    """Compare each close of a non-USDT pair with the cross rate implied by its two USDT pairs.

    Each leg uses the same exchange's latest price as of the candle, up to ``max_age_minutes`` old.
    ``ratio`` is 1 where the three markets agree, and null where a price is missing.
    """
    legs = {"base_asset": "base_price", "quote_asset": "quote_price"}
    is_cross = (F.col("base_asset") != USDT) & (F.col("quote_asset") != USDT)
    cross_pairs = materialize(
        markets.filter(is_cross).select(*SERIES_KEY, *legs).distinct(), "crosses"
    )
    assets = cross_pairs.select("exchange", F.explode(F.array(*legs)).alias("asset"))
    rates = _forward_fill_usdt_rates(
        minute_candles, assets, max_age_minutes * MINUTE_MS
    )
    cross_candles = minute_candles.select(*SERIES_KEY, "timestamp", "close").join(
        cross_pairs, SERIES_KEY
    )
    for asset_col, price_col in legs.items():
        leg_rates = rates.withColumnsRenamed({"asset": asset_col, "rate": price_col})
        cross_candles = cross_candles.join(
            leg_rates, ["timestamp", "exchange", asset_col], "left"
        )
    implied_rate = F.col("base_price") / F.col("quote_price")
    return cross_candles.select(
        *SERIES_KEY,
        "timestamp",
        "close",
        *legs.values(),
        implied_rate.alias("implied"),
        F.try_divide("close", implied_rate).alias("ratio"),
    )


def compute_daily_turnover(
    minute_candles: DataFrame, markets: DataFrame, max_age_minutes: int = 60
) -> DataFrame:
    """Compute traded value in USDT per series and day, with its share of the daily total.

    Other quote assets are converted at the same exchange's latest rate. Candles whose rate is
    missing or stale are counted as ``unpriced``.
    """
    traded_value = (F.col("close") * F.col("volume")).alias("traded")
    quote_asset = F.col("quote_asset")
    listings = markets.select(*SERIES_KEY, quote_asset).distinct()
    candles = minute_candles.select(
        *SERIES_KEY, "timestamp", utc_date("timestamp").alias("day"), traded_value
    )

    assets = listings.filter(quote_asset != USDT).select(
        "exchange", quote_asset.alias("asset")
    )
    rates = _forward_fill_usdt_rates(
        minute_candles, assets, max_age_minutes * MINUTE_MS
    )
    rates = rates.withColumnRenamed("asset", "quote_asset")
    converted_turnover = (
        candles.join(listings.filter(quote_asset != USDT), SERIES_KEY)
        .join(rates, ["timestamp", "exchange", "quote_asset"])
        .groupBy(*SERIES_KEY, "day")
        .agg(
            F.count("*").alias("priced"),
            F.sum(F.col("traded") * F.col("rate")).alias("value"),
        )
    )
    priced_count = F.when(quote_asset == USDT, F.col("candles")).otherwise(
        F.zeroifnull("priced")
    )
    turnover = F.when(quote_asset == USDT, F.col("traded")).otherwise(
        F.zeroifnull("value")
    )
    daily_turnover = (
        candles.groupBy(*SERIES_KEY, "day")
        .agg(F.count("*").alias("candles"), F.sum("traded").alias("traded"))
        .join(converted_turnover, [*SERIES_KEY, "day"], "left")
        .join(listings, SERIES_KEY, "left")
        .withColumns(
            {"unpriced": F.col("candles") - priced_count, "turnover": turnover}
        )
        .select(*SERIES_KEY, "day", "candles", "unpriced", "turnover")
    )
    daily_turnover = materialize(daily_turnover, "turnover")
    daily_totals = daily_turnover.groupBy("day").agg(
        F.sum("turnover").alias("day_total")
    )
    share = F.try_divide("turnover", "day_total").alias("share")
    return daily_turnover.join(daily_totals, "day").select(
        *daily_turnover.columns, share
    )


def _bfs_from_usdt(
    symbols: np.ndarray,
    base_assets: np.ndarray,
    quote_assets: np.ndarray,
    closes: np.ndarray,
) -> dict:
    """Search one exchange's pairs breadth-first from USDT, breaking ties by smallest symbol."""
    adjacency = defaultdict(list)
    for symbol, base, quote, close in zip(
        symbols, base_assets, quote_assets, closes.tolist()
    ):
        adjacency[quote].append((symbol, base, quote, close))
        adjacency[base].append((symbol, quote, base, 1 / close))

    prices, frontier, hops = {USDT: 1.0}, [USDT], 0
    routes = {name: [] for name in _ROUTE_SCHEMA.names}
    while frontier:
        edges = sorted(edge for asset in frontier for edge in adjacency[asset])
        frontier, hops = [], hops + 1
        for symbol, asset, parent_asset, rate in edges:
            if asset not in prices:
                prices[asset] = rate * prices[parent_asset]
                frontier.append(asset)
                for column, value in zip(
                    routes.values(), (asset, hops, symbol, prices[asset])
                ):
                    column.append(value)
    return routes


def find_usdt_routes(minute_candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Price each asset in USDT per exchange and day, using the shortest path of traded pairs.

    Candles are aggregated to daily closes first, so each search processes one row per listed pair,
    regardless of the number of candles or the path length.
    """
    listings = markets.dropna(subset=["base_asset", "quote_asset"]).distinct()
    pairs = daily_bars(minute_candles).join(listings, SERIES_KEY)
    input_cols = ["symbol", "base_asset", "quote_asset", "close"]
    return apply_kernel(
        pairs, ["exchange", "day"], input_cols, _bfs_from_usdt, _ROUTE_SCHEMA
    )
