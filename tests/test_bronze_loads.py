"""Tests for the contents of bronze and its auxiliary tables after initial loads and reruns."""

import math
from dataclasses import replace

import pytest

from tests.builders import DAY, MINUTE, T0, candle, make_feed_row, frame, payload
from tests.comparison import assert_same_rows
from wickhouse.plans import feed, maintenance
from wickhouse.plans.revisions import get_versions_as_of, build_revision_history
from wickhouse.schemas import CANDLE_SCHEMA, DELIVERY_SCHEMA, PAYLOAD_SCHEMA
from wickhouse.sources.datasets import read_table
from wickhouse.storage.table import Table

T1, T2 = T0 + MINUTE, T0 + 2 * MINUTE


def assert_table_rows(table: Table, expected_rows: list[dict]) -> None:
    assert_same_rows(table.read(), frame(table.spark, expected_rows))


def test_incremental_feed_loads_match_single_load(spark, warehouse):
    candles = [
        candle(T0, 1, high=0.5),
        candle(T0, 2),
        candle(T1, 3),
        candle(T0, 4),
        candle(T2, 5),
    ]
    rows = [make_feed_row(i, row) for i, row in enumerate(candles)]
    inserted_counts = [
        feed.insert_deliveries(
            frame(spark, batch, DELIVERY_SCHEMA), warehouse.bronze
        ).count()
        for batch in (rows[:1], rows[1:3], rows[2:], rows)
    ]
    assert inserted_counts == [0, 2, 1, 0]
    assert_table_rows(warehouse.bronze, [candle(T0, 2), candle(T1, 3), candle(T2, 5)])


def test_failed_batch_is_skipped_and_logged_once_without_blocking_others(
    spark, warehouse
):
    rows = [
        make_feed_row(1, candle(T0, 1), batch_id=1),
        make_feed_row(2, candle(T1, 1), batch_id=1),
        make_feed_row(3, candle(T2, close=None), batch_id=1),
        make_feed_row(4, candle(T0, math.nan), batch_id=2),
    ]
    for expected_inserts in (1, 0):
        deliveries_df = frame(spark, rows, DELIVERY_SCHEMA)
        report_df = feed.load_batches_atomically(
            deliveries_df, warehouse.bronze, warehouse.failed_batches
        )
        assert_same_rows(
            report_df,
            [(1, "failed", 3, 1, 0), (2, "committed", 1, 0, expected_inserts)],
        )
    assert_table_rows(warehouse.bronze, [candle(T0, math.nan)])
    assert_same_rows(warehouse.failed_batches.read(), [(1, 3, 1)])


@pytest.mark.parametrize("adopted", [False, True])
def test_upsert_corrections_is_idempotent_and_preserves_other_rows(
    spark, warehouse, adopted
):
    existing_df = frame(spark, [candle(T0, 1), candle(T1, 1), candle(T0 + DAY, 1)])
    bronze = (
        replace(warehouse.bronze, history=existing_df) if adopted else warehouse.bronze
    )
    bronze.insert_new(existing_df)
    candles = [
        candle(T0, 2),
        candle(T0, 3),
        candle(T0, 4, low=9),
        candle(T1, 1),
        candle(T2, 5),
    ]
    deliveries_df = frame(
        spark, [make_feed_row(i, row) for i, row in enumerate(candles)], DELIVERY_SCHEMA
    )

    changes_df = feed.upsert_corrections(deliveries_df, bronze).select(
        "close", "action", "old_close"
    )
    assert_same_rows(changes_df, [(3, "update", 1), (5, "insert", None)])
    assert feed.upsert_corrections(deliveries_df, bronze).isEmpty()
    assert_table_rows(
        bronze, [candle(T0, 3), candle(T1, 1), candle(T2, 5), candle(T0 + DAY, 1)]
    )


def test_every_delivery_is_either_valid_or_rejected(spark, awkward_dir, tmp_path):
    deliveries_df = read_table(spark, awkward_dir, "candle_feed")
    valid_df, rejected_df = feed.split_deliveries(
        deliveries_df, str(tmp_path / "ok"), str(tmp_path / "bad")
    )
    assert_same_rows(
        valid_df.unionByName(rejected_df.drop("reason")), deliveries_df.distinct()
    )


def test_compaction_is_idempotent(spark, warehouse, awkward_dir):
    candles_df = read_table(spark, awkward_dir, "raw_ohlc")
    for _ in range(2):
        manifest_df = maintenance.compact(warehouse.bronze, candles_df)
    assert_same_rows(warehouse.bronze.read(), candles_df)
    assert (
        sorted(row.day for row in manifest_df.collect())
        == warehouse.bronze.partitions()
    )


def test_compaction_in_place_merges_small_files(spark, warehouse):
    rows = [candle(T2), candle(T0), candle(T1)]
    for row in rows:
        warehouse.bronze.append(frame(spark, [row]))
    maintenance.compact(warehouse.bronze)
    assert len(warehouse.bronze.read().inputFiles()) == 1
    assert_table_rows(warehouse.bronze, rows)


def test_compaction_raises_on_changed_value(spark, warehouse, monkeypatch):
    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table, "overwrite", lambda self, df: original_overwrite(self, df.replace(2, 3))
    )
    with pytest.raises(maintenance.CompactionError, match="on 2024-01-02$"):
        maintenance.compact(
            warehouse.bronze, frame(spark, [candle(T0, 5), candle(T0 + DAY, 2)])
        )


def test_repair_minute_grid_keeps_one_row_per_minute(spark, tmp_path):
    rows = [(T0, 1), (T0 // 1000, 2), (T1 + 5, 3), (T1 // 1000 + 30, 4), (T2 + 1, 5)]
    maintenance.repair_minute_grid(
        frame(spark, [candle(*row) for row in rows]), str(tmp_path)
    )
    expected_df = frame(spark, [candle(T0, 1), candle(T1, 4), candle(T2, 5)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected_df)


def test_revision_history_supports_point_in_time_queries(spark):
    candles = [candle(T0, price) for price in (1, 1, 2, 1)]
    rows = [make_feed_row(i, row, received_ms=10 * i) for i, row in enumerate(candles)]
    history_df = build_revision_history(frame(spark, rows, DELIVERY_SCHEMA))
    versions = [
        [row.version for row in get_versions_as_of(history_df, as_of_ms).collect()]
        for as_of_ms in (-1, 19, 20, 99)
    ]
    assert versions == [[], [1], [2], [3]]
