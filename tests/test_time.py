"""Tests for epoch units, calendar attributes, trading sessions and bar boundaries."""

from datetime import datetime

import pytest

from tests.builders import HOUR, T0, candle, frame, ms
from tests.comparison import assert_same_rows
from wickhouse.functions.epochs import TIMEFRAMES, timeframe_start
from wickhouse.operators.bars import (
    resample_bars,
    roll_up,
    roll_up_by_window,
    with_returns,
)
from wickhouse.operators.dimension import build_time_dimension, enrich_candles
from wickhouse.quality.gaps import find_series_gaps
from wickhouse.schemas import EPOCH_SCHEMA, OHLCV_COLUMNS, SERIES_KEY, ZONE_FLAGS_SCHEMA

at = datetime.fromisoformat

CANDLES = [
    candle(ms(time), **dict(zip(OHLCV_COLUMNS, values)))
    for time, *values in [
        ("2024-01-08 00:00", 100, 150, 100, 150, 8),
        ("2024-01-01 00:59", 115, 116, 90, 100, 3),
        ("2024-01-01 00:00", 100, 110, 95, 105, 1),
        ("2024-02-01 00:00", 150, 150, 70, 75, 9),
        ("2024-01-01 03:59", 125, 125, 0, 0, 5),
        ("2024-01-01 00:01", 105, 120, 104, 115, 2),
        ("2024-01-01 04:00", 50, 85, 50, 80, 6),
        ("2024-01-07 23:59", 80, 100, 75, 100, 7),
        ("2024-01-01 01:00", 100, 130, 100, 125, 4),
    ]
]

EXPECTED_GOLD = {
    "1h": [
        (at("2024-01-01 00:00"), 100, 120, 90, 100, 6, None),
        (at("2024-01-01 01:00"), 100, 130, 100, 125, 4, 0.25),
        (at("2024-01-01 03:00"), 125, 125, 0, 0, 5, -1),
        (at("2024-01-01 04:00"), 50, 85, 50, 80, 6, None),
        (at("2024-01-07 23:00"), 80, 100, 75, 100, 7, 0.25),
        (at("2024-01-08 00:00"), 100, 150, 100, 150, 8, 0.5),
        (at("2024-02-01 00:00"), 150, 150, 70, 75, 9, -0.5),
    ],
    "4h": [
        (at("2024-01-01 00:00"), 100, 130, 0, 0, 15, None),
        (at("2024-01-01 04:00"), 50, 85, 50, 80, 6, None),
        (at("2024-01-07 20:00"), 80, 100, 75, 100, 7, 0.25),
        (at("2024-01-08 00:00"), 100, 150, 100, 150, 8, 0.5),
        (at("2024-02-01 00:00"), 150, 150, 70, 75, 9, -0.5),
    ],
    "1d": [
        (at("2024-01-01"), 100, 130, 0, 80, 21, None),
        (at("2024-01-07"), 80, 100, 75, 100, 7, 0.25),
        (at("2024-01-08"), 100, 150, 100, 150, 8, 0.5),
        (at("2024-02-01"), 150, 150, 70, 75, 9, -0.5),
    ],
    "1w": [
        (at("2024-01-01"), 100, 130, 0, 100, 28, None),
        (at("2024-01-08"), 100, 150, 100, 150, 8, 0.5),
        (at("2024-01-29"), 150, 150, 70, 75, 9, -0.5),
    ],
    "1mth": [
        (at("2024-01-01"), 100, 150, 0, 150, 36, None),
        (at("2024-02-01"), 150, 150, 70, 75, 9, -0.5),
    ],
}


def make_time_dimension(spark, epochs):
    return build_time_dimension(
        frame(spark, [{"epoch": epoch} for epoch in epochs], EPOCH_SCHEMA)
    )


@pytest.mark.parametrize("timeframe", TIMEFRAMES)
def test_bars_and_returns_match_expected_values(spark, timeframe):
    other_series = [
        {**row, "exchange": "kucoin", "close": row["low"]} for row in CANDLES
    ]
    gold = with_returns(roll_up(frame(spark, CANDLES + other_series), timeframe))
    assert_same_rows(
        gold.filter("exchange = 'binance'").drop(*SERIES_KEY), EXPECTED_GOLD[timeframe]
    )


@pytest.mark.parametrize("timeframe", TIMEFRAMES)
def test_direct_resampled_and_windowed_bars_match(spark, timeframe):
    candles = frame(spark, CANDLES).repartition(3)
    direct_bars = roll_up(candles, timeframe).toArrow()
    assert_same_rows(resample_bars(roll_up(candles, "1h"), timeframe), direct_bars)
    assert_same_rows(roll_up_by_window(candles, timeframe), direct_bars)


def test_epoch_seconds_sort_before_equivalent_milliseconds(spark):
    bar = roll_up(frame(spark, [candle(T0, 2), candle(T0 // 1000, 1)]), "1h").first()
    assert (bar.open, bar.close) == (1, 2)


def test_daily_bars_use_given_time_zone(spark):
    gold = with_returns(roll_up(frame(spark, CANDLES), "1d", "+08:00"))
    assert dict(gold.dtypes)["tf_time"] == "timestamp_ntz"
    merged_day = gold.filter("day(tf_time) = 8").drop(*SERIES_KEY)
    assert_same_rows(merged_day, [(at("2024-01-08"), 80, 150, 75, 150, 15, 0.875)])


def test_daily_bars_respect_daylight_saving_time(spark):
    hourly_candles = [candle(ms("2024-03-31") + hour * HOUR) for hour in range(24)]
    daily_volumes = roll_up(frame(spark, hourly_candles), "1d", "Europe/London").select(
        "tf_time", "volume"
    )
    assert_same_rows(daily_volumes, [(at("2024-03-31"), 23), (at("2024-04-01"), 1)])


def test_rejects_unknown_timeframe(spark):
    with pytest.raises(ValueError, match="unknown timeframe"):
        timeframe_start("timestamp", "2h")


def test_calendar_boundaries_and_epoch_unit_threshold(spark):
    expected = [
        (1704067200000, at("2024-01-01 00:00"), 2024, 1, 0, False, "ASIA"),
        (1609718340000, at("2021-01-03 23:59"), 2021, 53, 6, True, "OFF"),
        (1704524400000, at("2024-01-06 07:00"), 2024, 1, 5, True, "ASIA"),
        (1709209800000, at("2024-02-29 12:30"), 2024, 9, 3, False, "LONDON"),
        (1735574340000, at("2024-12-30 15:59"), 2024, 1, 0, False, "NEW_YORK"),
        (1704067200, at("2024-01-01 00:00"), 2024, 1, 0, False, "ASIA"),
        (10**10, at("2286-11-20 17:46:40"), 2286, 46, 5, True, "NEW_YORK"),
        (10**10 + 1, at("1970-04-26 17:46:40.001"), 1970, 17, 6, True, "NEW_YORK"),
        (-1, at("1969-12-31 23:59:59"), 1969, 1, 2, False, "OFF"),
    ]
    columns = [
        "epoch",
        "utc_timestamp",
        "year",
        "iso_week",
        "weekday",
        "is_weekend",
        "session",
    ]
    assert_same_rows(
        make_time_dimension(spark, [row[0] for row in expected]).select(columns),
        expected,
    )


def test_session_and_zone_flags_for_each_hour(spark):
    labels_by_hours = {
        range(0, 7): ("ASIA", False, False, False),
        range(7, 8): ("ASIA", True, False, False),
        range(8, 10): ("LONDON", True, False, False),
        range(10, 12): ("LONDON", False, False, False),
        range(12, 13): ("LONDON", False, True, False),
        range(13, 15): ("NEW_YORK", False, True, True),
        range(15, 16): ("NEW_YORK", False, False, True),
        range(16, 22): ("NEW_YORK", False, False, False),
        range(22, 24): ("OFF", False, False, False),
    }
    time_dim = make_time_dimension(spark, [T0 + hour * HOUR for hour in range(24)])
    expected = [
        (hour, *labels) for hours, labels in labels_by_hours.items() for hour in hours
    ]
    assert_same_rows(
        time_dim.select("hour", "session", *ZONE_FLAGS_SCHEMA.names), expected
    )


def test_enrichment_drops_candles_without_dimension_row(spark):
    enriched = enrich_candles(
        frame(spark, CANDLES), make_time_dimension(spark, [T0, T0 // 1000])
    )
    assert [row.timestamp for row in enriched.collect()] == [T0]


def test_gap_lengths_match_expected_values(spark):
    gaps = find_series_gaps(frame(spark, CANDLES)).orderBy("gap_start")
    assert [row.missing for row in gaps.collect()] == [57, 178, 9838, 34559]
