"""Test that streaming matches batch results across micro-batch splits, crashes and restarts."""

import os

import pytest

from tests.awkward_dataset import build_edge_case_tables
from tests.builders import DAY, MINUTE, T0, candle, make_feed_row, frame, payload
from wickhouse.plans.queries import dim_time
from wickhouse.schemas import CANDLE_SCHEMA, DELIVERY_SCHEMA, PAYLOAD_SCHEMA
from wickhouse.streaming import live, queries
from wickhouse.streaming.bars import DailyGold, HourlyBars, MoveAlerts
from wickhouse.streaming.monitors import OpenGaps

TABLES = build_edge_case_tables()


def collect_batch_snapshots(
    table: live.LiveTable, columns: list[str], *batches: list[dict]
) -> list[list[tuple]]:
    """Apply the micro-batches in order and return the table's rows after each one."""
    snapshots = []
    for batch_id, candles in enumerate(batches):
        rows = [
            make_feed_row(100 * batch_id + i, record)
            for i, record in enumerate(candles)
        ]
        table.update(frame(table.sink.spark, rows, DELIVERY_SCHEMA), batch_id)
        snapshot_df = table.read().orderBy(*table.sink.key).select(columns)
        snapshots.append(list(map(tuple, snapshot_df.collect())))
    return snapshots


def test_late_candles_split_shrink_and_close_a_gap(spark, tmp_path):
    batches = [
        [candle(T0 + i * MINUTE) for i in offsets]
        for offsets in ([0, 6], [3], [1, 4, 5], [2, -2])
    ]
    assert collect_batch_snapshots(
        OpenGaps(spark, str(tmp_path)), ["gap_start", "missing"], *batches
    ) == [
        [(T0 + MINUTE, 5)],
        [(T0 + MINUTE, 2), (T0 + 4 * MINUTE, 2)],
        [(T0 + 2 * MINUTE, 1)],
        [(T0 - MINUTE, 1)],
    ]


def test_correction_lowers_bar_high_and_updates_next_return(spark, tmp_path):
    candles = [candle(T0, 200), candle(T0 + 3 * DAY, 100), candle(T0 + 4 * DAY, 150)]
    table = DailyGold(spark, str(tmp_path))
    assert collect_batch_snapshots(
        table, ["high", "pct_change"], candles, [candle(T0, 50)]
    ) == [
        [(200, None), (100, -0.5), (150, 0.5)],
        [(50, None), (100, 1.0), (150, 0.5)],
    ]


def test_return_uses_previous_bar_after_short_or_long_gap(spark, tmp_path):
    batches = [
        [candle(T0 + day * DAY, price)] for day, price in [(0, 1), (90, 2), (92, 8)]
    ]
    returns = collect_batch_snapshots(
        DailyGold(spark, str(tmp_path)), ["pct_change"], *batches
    )
    assert returns[-1] == [(None,), (1,), (3,)]


def test_state_store_compaction_preserves_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live.CandleStateStore, "COMPACT_EVERY", 2)
    batches = [[candle(T0 + i * MINUTE, i + 1), candle(T0, 9)] for i in range(3)]
    table = HourlyBars(spark, str(tmp_path))
    assert collect_batch_snapshots(table, ["open", "candles"], *batches) == [
        [(1, 1)],
        [(1, 2)],
        [(1, 3)],
    ]
    assert len(list(tmp_path.glob("ledger/*/*.parquet"))) == 2


def test_alert_spans_hour_boundary_and_is_retracted_by_zero_low(spark, tmp_path):
    batches = (
        [candle(T0 - 6 * MINUTE, 100)],
        [candle(T0, 102)],
        [candle(T0 - MINUTE, low=0.0)],
    )
    table = MoveAlerts(spark, str(tmp_path))
    assert collect_batch_snapshots(table, ["candles", "move"], *batches) == [
        [],
        [(2, 0.02)],
        [],
    ]
