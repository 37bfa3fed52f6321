"""Test the silver and gold loads, the published views and the end-to-end pipeline."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import MINUTE, T0, frame, payload
from tests.comparison import assert_same_rows
from wickhouse.operators.bars import roll_up, with_returns
from wickhouse.operators.candles import filter_valid_minutes
from wickhouse.operators.dimension import distinct_epochs
from wickhouse.plans import rollups
from wickhouse.plans.extracts import write_ordered_extract
from wickhouse.plans.sandbox import create_seeded_warehouse
from wickhouse.schemas import (
    CALENDAR_SCHEMA,
    CANDLE_SCHEMA,
    CANDLE_KEY,
    GOLD_BAR_SCHEMA,
    PAYLOAD_SCHEMA,
    ZONE_FLAGS_SCHEMA,
    schema_of,
)
from wickhouse.sources.datasets import read_table

T1, T2 = T0 + MINUTE, T0 + 2 * MINUTE


def test_incremental_gold_update_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir
):
    warehouse = create_seeded_warehouse(spark, awkward_dir, "fact")
    bronze = read_table(spark, awkward_dir, "raw_ohlc")
    fact = warehouse.fact.read()
    all_candles = fact.unionByName(bronze.join(fact, CANDLE_KEY, "left_anti"))
    expected = with_returns(roll_up(filter_valid_minutes(all_candles), "1d")).toArrow()

    rollups.build_daily_gold(fact, warehouse.daily_gold)
    for _ in range(2):
        affected = rollups.update_daily_gold(
            bronze, warehouse.fact, warehouse.daily_gold
        )
        assert {row.action for row in affected.collect()} == {
            "insert",
            "update",
            "return_only",
        }
        assert_same_rows(warehouse.daily_gold.read(), expected)


def test_extract_is_globally_sorted_in_filename_order(spark, awkward_dir, tmp_path):
    minutes = read_table(spark, awkward_dir, "raw_ohlc").filter("`interval` = '1m'")
    write_ordered_extract(minutes, str(tmp_path))
    files = sorted(Path(tmp_path).glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["timestamp"], row["symbol"], row["exchange"]) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert [row["seq"] for row in rows] == list(range(1, minutes.count() + 1))
