"""Audit tests on synthetic rows with hand-computed results, covering ties, bounds and nulls."""

from datetime import date
from math import nan

from tests.builders import DAY, MINUTE, T0, candle, make_feed_row, utc
from tests.comparison import assert_same_rows

BTC = ("BTCUSDT", "binance")
JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))
T1, T2, T3 = (T0 + n * MINUTE for n in (1, 2, 3))


def test_series_high_water_compares_raw_timestamps_within_an_interval(run_query):
    epoch_seconds = T3 // 1000
    bronze = [
        candle(T0),
        candle(T2, nan),
        candle(epoch_seconds, exchange="x"),
        candle(T0, interval="5m"),
    ]
    fact = [candle(T0), candle(T1, symbol="GONE")]
    assert_same_rows(
        run_query("series_high_water", raw_ohlc=bronze, fact_candles=fact),
        [
            ("BTCUSDT", "1m", "binance", 2, T2, T0, T1, 0),
            ("BTCUSDT", "1m", "x", 1, epoch_seconds, None, T1, T2 - epoch_seconds),
            ("BTCUSDT", "5m", "binance", 1, T0, None, T1, 0),
        ],
    )


def test_load_counts_report_one_insert_per_key_on_first_valid_arrival_day(run_query):
    feed = [
        *[make_feed_row(1, candle(T0))] * 2,
        make_feed_row(2, candle(T1, volume=-1)),
        *[make_feed_row(3, candle(T1), received_ms=T0 + DAY)] * 2,
        make_feed_row(4, candle(T1), received_ms=T2),
        make_feed_row(5, candle(T1), received_ms=T2 - 1),
        make_feed_row(6, candle(T1, exchange=None)),
    ]
    assert_same_rows(
        run_query("load_counts", candle_feed=feed, raw_ohlc=[candle(T0)]),
        [
            ("binance", JAN_1, 5, 2, 2, 0, 1),
            ("binance", JAN_2, 2, 0, 0, 1, 1),
            (None, JAN_1, 1, 1, 0, 0, 0),
        ],
    )


def test_duplicate_keys_treat_nulls_nans_and_signed_zeros_as_equal(run_query):
    edge_case_candle = candle(T0, nan, close=None, volume=0.0)
    feed = [
        *[make_feed_row(2, edge_case_candle)] * 2,
        make_feed_row(5, edge_case_candle, volume=-0.0),
        make_feed_row(9, candle(T0)),
        make_feed_row(10, candle(T0, symbol="btcusdt")),
        *[make_feed_row(11, candle(T0, symbol=None))] * 2,
    ]
    expected = [(T0, "BTCUSDT", "1m", "binance", 4, 3, 2, 2, 9)]
    assert_same_rows(run_query("duplicate_keys", candle_feed=feed), expected)


def test_daily_completeness_clips_to_series_range_and_includes_empty_days(run_query):
    bronze = [
        candle(T0 + DAY - 4 * MINUTE),
        candle(T0 + DAY + 1),
        candle(T1 + 2 * DAY, nan),
    ]
    assert_same_rows(
        run_query("daily_completeness", raw_ohlc=bronze),
        [
            (*BTC, JAN_1, 4, 1, 1, 0.25),
            (*BTC, JAN_2, 1440, 0, 0, 0),
            (*BTC, JAN_3, 2, 1, 0, 0),
        ],
    )


def test_interval_reconciliation_allows_one_ppm_volume_tolerance(run_query):
    volumes = {T0: 5.000004, T1: 5.00001, T2: 5, T0 + DAY: 5}
    candles_5m = [
        candle(start, interval="5m", volume=volume) for start, volume in volumes.items()
    ]
    bronze = [*candles_5m, *(candle(T0 + n * MINUTE) for n in range(6))]
    reconciliation_df = run_query("interval_reconciliation", raw_ohlc=bronze)
    assert_same_rows(
        reconciliation_df.drop("symbol", "interval", "exchange"),
        [
            (T0, 5, 100, 5, "match"),
            (T1, 5, 100, 5, "mismatch"),
            (T2, 4, 100, 4, "incomplete"),
            (T0 + DAY, 0, None, None, "incomplete"),
        ],
    )


def test_price_spikes_require_three_candles_within_ten_minutes(run_query):
    prices = {
        0: 100,
        10: 150,
        19: 100,
        20: 104,
        100: 100,
        101: 200,
        200: 100,
        201: 105,
        202: 100,
    }
    bronze = [candle(T0 + minute * MINUTE, price) for minute, price in prices.items()]
    expected = [(*BTC, T0 + 10 * MINUTE, 150, 102, 48 / 102, 4)]
    assert_same_rows(run_query("price_spikes", raw_ohlc=bronze), expected)


def test_first_write_drift_ignores_invalid_and_reverted_revisions(run_query):
    candles = [
        candle(T0, 1),
        candle(T1, 2),
        candle(T1, 3, volume=4),
        candle(T1, 9, volume=-1),
    ]
    candles += [candle(T0 + DAY, price) for price in (1, 2, 1)]
    feed = [make_feed_row(n, row) for n, row in enumerate(candles)]
    expected = [(*BTC, JAN_1, 2, 1, 2, 3, 2, 5)]
    assert_same_rows(run_query("first_write_drift", candle_feed=feed), expected)


def test_market_coverage_distinguishes_misspelled_from_unlisted_series(run_query):
    markets = [
        {"symbol": symbol, "exchange": "binance"}
        for symbol in ("BTCUSDT", "BTCUSDT", "X")
    ]
    bronze = [candle(T0), candle(T1 // 1000)]
    bronze += [candle(T0, symbol=symbol) for symbol in (" btc-usdt", "Y")]
    assert_same_rows(
        run_query("market_coverage", raw_ohlc=bronze, markets=markets).drop("exchange"),
        [
            ("BTCUSDT", "collected", 2, utc("2024-01-01T00:01"), None, None),
            (" btc-usdt", "misspelled", 1, utc("2024-01-01"), *BTC),
            ("X", "missing", 0, None, None, None),
            ("Y", "unlisted", 1, utc("2024-01-01"), None, None),
        ],
    )


def test_stale_rollups_allow_rounding_in_volumes_only(run_query):
    def make_bar(timeframe, start_ms=T0, **overrides):
        return {
            **candle(0, high=nan),
            "timeframe": timeframe,
            "start_ms": start_ms,
            **overrides,
        }

    stored_bars = [
        make_bar("1h", volume=1 + 1e-10),
        make_bar("4h", volume=1.00001),
        make_bar("1d", low=100 + 1e-10),
    ]
    stored_bars += [make_bar("1w"), make_bar("1w", T0 + 7 * DAY)]
    tables = {
        "fact_candles": [candle(T0, high=nan), candle(T1)],
        "dim_epochs": [{"epoch": T0}],
    }
    stale_df = run_query("stale_rollups", stored_bars=stored_bars, **tables)
    assert_same_rows(
        stale_df.select("timeframe", "status", "volume", "stored_volume"),
        [
            ("4h", "changed", 1, 1.00001),
            ("1d", "changed", 1, 1),
            ("1w", "orphaned", None, 1),
            ("1mth", "missing", 1, None),
        ],
    )
