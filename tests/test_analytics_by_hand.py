"""Analytics tests on synthetic rows with hand-computed results, covering ties, bounds and nulls."""

from datetime import date
from math import log, sqrt

import pytest

from tests.builders import HOUR, MINUTE, T0, candle, utc
from tests.comparison import assert_same_rows
from wickhouse.schemas import SERIES_KEY

JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))
# Minutes per hour and per day.
H, D = 60, 1440


def at(minute):
    return T0 + minute * MINUTE


def path(prices, **overrides):
    """Build flat candles from prices keyed by minute offset from the start of 2024."""
    return [candle(at(minute), price, **overrides) for minute, price in prices.items()]


def make_market_row(symbol, base, quote):
    return {
        "symbol": symbol,
        "exchange": "binance",
        "base_asset": base,
        "quote_asset": quote,
    }


@pytest.fixture
def of_one_series(run_query):
    return lambda query_name, candles: run_query(query_name, raw_ohlc=candles).drop(
        *SERIES_KEY
    )


def test_session_bars_split_at_session_boundaries(of_one_series):
    prices = {0: 1, 8 * H - 1: 2, 8 * H: 4, 22 * H - 1: 2, 22 * H: 3, 2 * D + 13 * H: 6}
    assert_same_rows(
        of_one_series("session_bars", path(prices)),
        [
            (JAN_1, "ASIA", 1, 2, 1, 2, 2, 2, None),
            (JAN_1, "LONDON", 4, 4, 4, 4, 1, 1, 1),
            (JAN_1, "NEW_YORK", 2, 2, 2, 2, 1, 1, -0.5),
            (JAN_1, "OFF", 3, 3, 3, 3, 1, 1, 0.5),
            (JAN_3, "NEW_YORK", 6, 6, 6, 6, 1, 1, 1),
        ],
    )


def test_killzones_overlap_and_use_earliest_extreme_on_ties(of_one_series):
    candles = [*path({7 * H: 10}), *path({13 * H: 10, 16 * H: 10}, high=12, volume=2)]
    assert_same_rows(
        of_one_series("killzone_activity", candles),
        [
            ("london_killzone", 1, 1, 0.2, 0, 0, 1),
            ("ny_killzone", 1, 2, 0.4, 0.2, 1, 0),
            ("london_ny_overlap", 1, 2, 0.4, 0.2, 1, 0),
            ("outside", 1, 2, 0.4, 0.2, 0, 0),
        ],
    )


def test_price_at_asia_range_boundary_is_neither_breakout_nor_hold(of_one_series):
    prices = {0: 5, 1: 9, 8 * H: 9, 13 * H: 10, 23 * H: 9, D: 5, D + 8 * H: 4, 2 * D: 5}
    assert_same_rows(
        of_one_series("asia_range_breaks", path(prices | {3 * D + 9 * H: 1})),
        [
            (JAN_1, 9, 5, "up", at(13 * H), "NEW_YORK", False),
            (JAN_2, 5, 5, "down", at(D + 8 * H), "LONDON", True),
            (JAN_3, 5, 5, "none", None, None, None),
        ],
    )


def test_weekday_hour_profile_has_exact_medians_in_every_subtotal(of_one_series):
    candles = [
        *path({0: 3}, open=2, low=2),
        *path({1: 3}, volume=2),
        *path({D: 3}, volume=9),
    ]
    monday = (2, 1.5, 1.5, 0.25, 0.5)
    tuesday = (1, 9, 9, 0, 0)
    overall = (3, 4, 2, 1 / 6, 1 / 3)
    stats_by_weekday = {0: monday, 1: tuesday, -1: overall}
    expected = [
        (day, hour, *stats)
        for day, stats in stats_by_weekday.items()
        for hour in (0, -1)
    ]
    assert_same_rows(of_one_series("weekday_hour_profile", candles), expected)


def test_spread_uses_five_minute_lookback_across_midnight(run_query):
    candles = [
        *path({-2: 100, 4: 100, 5: 100, 6: 50}),
        *path({-1: 110, 6: 40}, exchange="kucoin"),
    ]
    assert_same_rows(
        run_query("cross_exchange_spread", raw_ohlc=candles).drop("symbol"),
        [
            (at(-2), 100, None, None, None),
            (at(4), 100, at(-1), 110, 0.1),
            (at(5), 100, None, None, None),
            (at(6), 50, at(6), 40, -0.2),
        ],
    )


def test_divergence_episode_spans_five_minute_gap_and_uses_earliest_peak(run_query):
    premium_prices = {-1: 1100, 4: 1100, 10: 1010, 11: 1005}
    candles = path(dict.fromkeys(premium_prices, 1000), exchange="c") + path(
        premium_prices, exchange="a"
    )
    assert_same_rows(
        run_query(
            "divergence_episodes", raw_ohlc=candles + path({-1: 1100}, exchange="Z")
        ),
        [
            ("BTCUSDT", at(-1), at(4), 2, 0.1, at(-1), "Z", "c"),
            ("BTCUSDT", at(10), at(10), 1, 0.01, at(10), "a", "c"),
        ],
    )


def test_consolidated_price_uses_unweighted_mean_when_volume_is_zero(run_query):
    quotes = [
        (0, 10, 2, "b"),
        (0, 20, 2, "c"),
        (0, 40, 1, "a"),
        (1, 10, 0, "b"),
        (1, 30, 0, "a"),
    ]
    candles = [
        candle(at(minute), price, volume=volume, exchange=exchange)
        for minute, price, volume, exchange in quotes
    ]
    assert_same_rows(
        run_query("consolidated_price", raw_ohlc=candles).drop("symbol"),
        [(at(0), 3, 20, 40, 10, 5, "b", 0.4), (at(1), 2, 20, 30, 10, 0, "a", None)],
    )


def test_best_source_is_ranked_per_day(run_query):
    candles = path({0: 1, 1: 1, D: 1}, exchange="b") + path({1: 2, 2: 2}, exchange="a")
    best_source_df = run_query("best_source_candles", raw_ohlc=candles)
    assert_same_rows(
        best_source_df.select("timestamp", "exchange", "close", "source_rank"),
        [
            (at(0), "b", 1, 2),
            (at(1), "a", 2, 1),
            (at(2), "a", 2, 1),
            (at(D), "b", 1, 1),
        ],
    )


def test_turnover_uses_rates_at_most_one_hour_old(run_query):
    markets = [
        make_market_row("BTCUSDT", "BTC", "USDT"),
        *[make_market_row("EB", "E", "BTC")] * 2,
    ]
    candles = (
        path({1: 10})
        + path({0: 3, 61: 3, 62: 3}, symbol="EB")
        + path({0: 7}, symbol="X")
    )
    assert_same_rows(
        run_query("usdt_turnover", raw_ohlc=candles, markets=markets).drop(
            "exchange", "day"
        ),
        [("BTCUSDT", 1, 0, 10, 0.25), ("EB", 3, 2, 30, 0.75), ("X", 1, 1, 0, 0)],
    )


def test_cross_rate_requires_recent_prices_for_both_legs(run_query):
    markets = [
        make_market_row("EB", "E", "BTC"),
        make_market_row("EUSDT", "E", "USDT"),
        make_market_row("X", None, "E"),
    ] * 2
    candles = (
        path({-1: 10}) + path({0: 20, 5: 30}, symbol="EUSDT") + path({0: 1}, symbol="X")
    )
    candles += path({-1: 3, 4: 3, 5: 3}, symbol="EB")
    assert_same_rows(
        run_query("cross_rate_check", raw_ohlc=candles, markets=markets).drop(
            *SERIES_KEY
        ),
        [
            (at(-1), 3, None, 10, None, None),
            (at(4), 3, 20, 10, 2, 1.5),
            (at(5), 3, 30, None, None, None),
        ],
    )


def test_empty_hours_are_forward_filled_with_last_close(of_one_series):
    assert_same_rows(
        of_one_series("gap_filled_bars", path({0: 1, 59: 2, 3 * H: 5})),
        [
            (utc("2024-01-01T00"), 1, 2, 1, 2, 2, 0),
            (utc("2024-01-01T01"), 2, 2, 2, 2, 0, 1),
            (utc("2024-01-01T02"), 2, 2, 2, 2, 0, 2),
            (utc("2024-01-01T03"), 5, 5, 5, 5, 1, 0),
        ],
    )


def test_volume_bars_skip_an_index_after_high_volume_candle(of_one_series):
    # 180 candles total 180 units, so the bar size is 60. The second candle starts on a bar boundary.
    zero_volume_candles = path(dict.fromkeys(range(178), 2), volume=0)
    candles = [
        *path({-1: 1}, volume=120),
        *zero_volume_candles,
        *path({178: 3}, volume=60),
    ]
    assert_same_rows(
        of_one_series("volume_bars", candles),
        [
            (0, at(-1), at(-1), 1, 1, 1, 1, 1, 120),
            (2, at(0), at(178), 179, 2, 3, 2, 3, 60),
        ],
    )


def test_volume_profile_distributes_volume_across_candle_range(of_one_series):
    candles = [
        *path({0: 1}, high=2.5, volume=3),
        *path({1: 25}, volume=2),
        *path({D: 7}, volume=0),
    ]
    volume_by_level = {0: 2, 1: 1, 23: 2}
    expected = [
        (JAN_1, level, level + 1.5, volume_by_level.get(level, 0), level in (0, 23))
        for level in range(24)
    ]
    assert_same_rows(
        of_one_series("volume_profile", candles), [*expected, (JAN_2, 0, 7, 0, False)]
    )


def test_features_use_only_completed_bars(of_one_series):
    assert_same_rows(
        of_one_series(
            "multi_timeframe_features", path({59: 1, H: 2, 4 * H: 6, 5 * D: 9})
        ),
        [
            (at(59), 1, None, None, None, None, None, None),
            (at(H), 2, 1, None, None, None, None, None),
            (at(4 * H), 6, 2, 1, 2, None, None, None),
            (at(5 * D), 9, 6, 2, 6, 2, 6, None),
        ],
    )


def test_vwap_resets_each_session_and_day(of_one_series):
    candles = [
        *path({0: 9}, volume=0),
        *path({1: 1}, high=4),
        *path({8 * H: 6, D: 5}, volume=3),
    ]
    assert_same_rows(
        of_one_series("running_vwap", candles),
        [
            (at(0), "ASIA", 0, None, None),
            (at(1), "ASIA", 1, 2, 2),
            (at(8 * H), "LONDON", 4, 5, 6),
            (at(D), "ASIA", 3, 5, 5),
        ],
    )


def test_bands_require_full_window_of_existing_bars(of_one_series):
    candles = [
        candle(T0 + 2 * n * HOUR, 9 + 2 * (n % 2), volume=int(n == 49))
        for n in range(50)
    ]
    bands_df = of_one_series("moving_average_bands", candles).drop("tf_time", "close")
    expected = (
        [(None,) * 5] * 19 + [(10, None, 12, 8, None)] * 30 + [(10, 10, 12, 8, 20)]
    )
    assert_same_rows(bands_df, expected)


def test_weekly_volatility_includes_six_preceding_calendar_days(of_one_series):
    prices = {-1: 1, 0: 2, 1: 1, 3: 50, 6 * D: 1, 6 * D + 1: 2, 7 * D: 1, 7 * D + 1: 1}
    log_return = log(2)
    assert_same_rows(
        of_one_series("realized_volatility", path(prices)),
        [
            (JAN_1, 2, log_return * sqrt(2), log_return, log_return * sqrt(2)),
            (date(2024, 1, 7), 1, log_return, 0, log_return * sqrt(3)),
            (date(2024, 1, 8), 1, 0, 0, log_return),
        ],
    )


def test_max_drawdown_uses_earliest_peak_and_trough_on_ties(run_query):
    candles = path({0: 8, D: 8, 2 * D: 4, 2 * D + 1: 4, 3 * D: 8, 4 * D: 16, 5 * D: 8})
    candles += path({0: 1, 1: 1, 2: 2}, symbol="UP") + path({0: 4, 1: 3}, symbol="DOWN")
    assert_same_rows(
        run_query("max_drawdown", raw_ohlc=candles).drop("exchange"),
        [
            ("BTCUSDT", 0.5, at(0), 8, at(2 * D), 4, at(3 * D)),
            ("UP", 0, None, None, None, None, None),
            ("DOWN", 0.25, at(0), 4, at(1), 3, None),
        ],
    )


def test_top_movers_break_ties_by_code_point_and_count_before_limit(run_query):
    closes = {"z": 4, "a": 3, "B": 3, "c": 3, "d": 3, "e": 3, "flat": 2, "low": 1}
    candles = [
        row
        for symbol, close in closes.items()
        for row in path({0: 2, 2 * D: close}, symbol=symbol)
    ]
    tied_gainers = [
        ("gainer", rank, symbol, 3, 0.5, 6) for rank, symbol in enumerate("Bacd", 2)
    ]
    assert_same_rows(
        run_query("top_movers", raw_ohlc=candles).drop("exchange", "day"),
        [("gainer", 1, "z", 4, 1, 6), *tied_gainers, ("loser", 1, "low", 1, -0.5, 1)],
    )


def test_market_beta_when_one_of_two_symbols_is_flat(run_query):
    candles = path({0: 1, H: 2, 2 * H: 1, 3 * H: 1, 5 * H: 9})
    candles += path({n * H: 5 for n in range(4)}, symbol="FLAT")
    candles += path({D: 1, D + H: 2}, symbol="SHORT")
    assert_same_rows(
        run_query("market_beta", raw_ohlc=candles).drop("exchange"),
        [("BTCUSDT", 3, 2, 1), ("FLAT", 3, 0, None)],
    )
