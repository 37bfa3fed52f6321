"""Tests for merging archives and exports into a populated bronze table."""

import json

import pytest

from tests.builders import MINUTE, T0, candle, frame
from tests.comparison import assert_same_rows
from wickhouse.plans.imports import merge_archive, merge_exports
from wickhouse.plans.maintenance import compact
from wickhouse.schemas import EXPORT_LINE_SCHEMA, LONG

T1 = T0 + MINUTE


def test_merge_archive_deduplicates_keys_and_preserves_existing_candles(
    spark, warehouse
):
    existing_candles = [candle(T0, 1), candle(T1, 2)]
    warehouse.bronze.append(frame(spark, existing_candles))
    final_candle = candle(T0, symbol="NEW", volume=2)
    versions = [
        final_candle,
        final_candle,
        final_candle | {"volume": 1},
        final_candle | {"volume": 3, "low": 200},
    ]
    archive_df = frame(spark, [candle(T0, 9), *versions])
    assert [merge_archive(archive_df, warehouse.bronze).count() for _ in range(2)] == [
        1,
        0,
    ]
    with pytest.raises(ValueError, match="already holds candles"):
        compact(warehouse.bronze, archive_df)
    assert_same_rows(
        warehouse.bronze.read(), frame(spark, [*existing_candles, final_candle])
    )


def test_merge_exports_keeps_first_valid_line_and_is_idempotent(spark, warehouse):
    warehouse.bronze.append(frame(spark, [candle(T0, 1)]))
    candles = [
        candle(T0, 9),
        candle(T1, -2),
        candle(T1 // 1000, 3),
        candle(T1, 4),
        candle(T1 + 1),
    ]
    raw_lines = [
        *map(json.dumps, candles),
        json.dumps(candle(T1 + MINUTE)) + ',"page":2',
    ]
    rows = [
        {"line_id": n, "exchange": "binance", "line": line}
        for n, line in enumerate(raw_lines)
    ]
    lines_df = frame(spark, rows + rows[1:3], EXPORT_LINE_SCHEMA)
    for expected_inserts in (1, 0):
        report_df = merge_exports(lines_df, warehouse.bronze, warehouse.export_rejects)
        assert_same_rows(report_df, [("binance", 6, 3, expected_inserts)])
    bronze_df = warehouse.bronze.read(line_id=LONG).select(
        "timestamp", "close", "line_id"
    )
    assert_same_rows(bronze_df, [(T0, 1, None), (T1, 3, 2)])
    reject_reasons = {1: "negative_value", 4: "off_grid", 5: "missing_field"}
    expected_rejects = [
        (n, "binance", raw_lines[n], reason) for n, reason in reject_reasons.items()
    ]
    assert_same_rows(warehouse.export_rejects.read(), expected_rejects)
