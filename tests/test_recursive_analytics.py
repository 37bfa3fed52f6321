"""Test recursive analytics with no SQL equivalent against iterative reference implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force import bars, clean_minutes
from tests.builders import DAY, HOUR, MINUTE, T0, candle, frame
from tests.comparison import assert_same_rows
from wickhouse.analytics import queries
from wickhouse.analytics.swings import find_swings
from wickhouse.analytics.valuation import find_usdt_routes
from wickhouse.operators.kernels import decayed_sum
from wickhouse.schemas import MARKET_SCHEMA, SERIES_KEY
from wickhouse.sources.datasets import table_path


def instant(ms: int) -> pd.Timestamp:
    return pd.Timestamp(ms, unit="ms")


def exponential_average(values: list[float], length: int) -> list[float]:
    averages = values[:1]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (length + 1) * (value - averages[-1]))
    return averages


def reference_wilder_average(values: list[float]) -> list[float | None]:
    averages = [None] * 14 + [sum(values[:14]) / 14]
    for value in values[14:]:
        averages.append((13 * averages[-1] + value) / 14)
    return averages[: len(values) + 1]


def reference_swings(price_path: list[tuple[int, float]]) -> list[tuple]:
    swings = []
    candidates = []
    allowed_kinds = {"high", "low"}
    for ts, price in price_path:
        candidates.append((ts, price))
        peak = max(candidates, key=lambda p: p[1])
        trough = min(candidates, key=lambda p: p[1])
        if "high" in allowed_kinds and price <= 0.97 * peak[1]:
            swings.append((len(swings) + 1, "high", *peak, ts))
            candidates, allowed_kinds = [(ts, price)], {"low"}
        elif "low" in allowed_kinds and price >= 1.03 * trough[1]:
            swings.append((len(swings) + 1, "low", *trough, ts))
            candidates = [(ts, price)]
            allowed_kinds = {"high"}
    return swings


@given(st.lists(st.floats(0, 1e6), max_size=70), st.floats(0, 0.999))
def test_decayed_sum_matches_recurrence(values, decay):
    expected = [0.0]
    for value in values:
        expected.append(value + decay * expected[-1])
    assert decayed_sum(np.array(values), decay).tolist() == pytest.approx(expected[1:])


def test_macd_matches_recurrence(spark, data_dir):
    expected = []
    for series_key, hourly_bars in bars(clean_minutes(data_dir), HOUR).groupby(
        SERIES_KEY
    ):
        closes = hourly_bars.close.tolist()
        fast_ema, slow_ema = exponential_average(closes, 12), exponential_average(
            closes, 26
        )
        macd = [a - b for a, b in zip(fast_ema, slow_ema)]
        signal = exponential_average(macd, 9)
        columns = [
            map(instant, hourly_bars.start),
            closes,
            fast_ema,
            slow_ema,
            macd,
            signal,
        ]
        expected += [(*series_key, *row) for row in zip(*columns)]
    assert_same_rows(queries.ema_macd(spark, data_dir), expected)


def test_rsi_and_atr_match_recurrence(spark, data_dir):
    expected = []
    for series_key, hourly_bars in bars(clean_minutes(data_dir), HOUR).groupby(
        SERIES_KEY
    ):
        steps = list(zip(hourly_bars.close, hourly_bars.iloc[1:].itertuples()))
        gains = reference_wilder_average([max(bar.close - p, 0) for p, bar in steps])
        losses = reference_wilder_average([max(p - bar.close, 0) for p, bar in steps])
        atrs = reference_wilder_average(
            [max(bar.high, p) - min(bar.low, p) for p, bar in steps]
        )
        for bar, gain, loss, atr in zip(hourly_bars.itertuples(), gains, losses, atrs):
            rsi = (
                None
                if gain is None
                else 100 * gain / (gain + loss) if gain + loss else 50.0
            )
            expected.append((*series_key, instant(bar.start), bar.close, rsi, atr))
    assert_same_rows(queries.rsi_atr(spark, data_dir), expected)


def test_swings_match_sequential_scan(spark, data_dir):
    expected = [
        (*series_key, *swing)
        for series_key, minutes in clean_minutes(data_dir).groupby(SERIES_KEY)
        for swing in reference_swings(list(zip(minutes.timestamp, minutes.close)))
    ]
    assert expected
    assert_same_rows(queries.swing_points(spark, data_dir), expected)


def test_swing_in_low_volatility_hour_is_confirmed_by_first_close_at_threshold(spark):
    price_path = {0: 99, 1: 100, 2: 100, 60: 98, 61: 97, 62: 96, 63: 96, 120: 98.9}
    minutes = frame(
        spark, [candle(T0 + i * MINUTE, price) for i, price in price_path.items()]
    )
    assert_same_rows(
        find_swings(minutes).drop(*SERIES_KEY),
        [
            (1, "high", T0 + MINUTE, 100.0, T0 + 61 * MINUTE),
            (2, "low", T0 + 62 * MINUTE, 96.0, T0 + 120 * MINUTE),
        ],
    )


def test_routes_match_breadth_first_search(spark, data_dir):
    markets = (
        pd.read_parquet(table_path(data_dir, "markets")).dropna().drop_duplicates()
    )
    closes = bars(clean_minutes(data_dir), DAY).merge(markets, on=SERIES_KEY)
    expected = []
    for (exchange, start), pairs in closes.groupby(["exchange", "start"]):
        edges = [
            (p.base_asset, p.quote_asset, p.symbol, p.close) for p in pairs.itertuples()
        ]
        edges += [
            (quote, base, symbol, 1 / close) for base, quote, symbol, close in edges
        ]
        routes = {"USDT": (0, None, 1.0)}
        for hops in range(1, len(pairs) + 1):
            frontier = {
                asset for asset, route in routes.items() if route[0] == hops - 1
            }
            for asset in {edge[0] for edge in edges} - routes.keys():
                candidates = [
                    (symbol, rate * routes[target][2])
                    for source, target, symbol, rate in edges
                    if source == asset and target in frontier
                ]
                if candidates:
                    routes[asset] = (hops, *min(candidates))
        del routes["USDT"]
        expected += [
            (exchange, instant(start).date(), a, *route) for a, route in routes.items()
        ]
    assert_same_rows(queries.conversion_routes(spark, data_dir), expected)


def test_routes_have_no_hop_limit(spark):
    assets = ["USDT", *(f"A{i}" for i in range(300))]
    pairs = [
        {
            "symbol": base + quote,
            "exchange": "binance",
            "base_asset": base,
            "quote_asset": quote,
        }
        for quote, base in zip(assets, assets[1:])
    ]
    minutes = frame(spark, [candle(T0, 2, symbol=pair["symbol"]) for pair in pairs])
    longest = (
        find_usdt_routes(minutes, frame(spark, pairs, MARKET_SCHEMA))
        .orderBy("hops")
        .tail(1)[0]
    )
    assert (longest.asset, longest.hops, longest.usdt_price) == ("A299", 300, 2.0**300)
