"""Warehouse jobs that run on a read-only dataset folder and write their output to scratch space."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickhouse.operators.bars import with_returns
from wickhouse.operators.dimension import (
    CANDLE_ATTRIBUTES,
    build_time_dimension,
    distinct_epochs,
    enrich_candles,
    find_missing_epochs,
)
from wickhouse.plans import feed, maintenance, rollups
from wickhouse.plans.extracts import write_ordered_extract
from wickhouse.plans.imports import merge_exports
from wickhouse.plans.revisions import build_revision_history
from wickhouse.plans.sandbox import (
    read_dataset_bars,
    read_dataset_dimension,
    create_seeded_warehouse,
    create_empty_warehouse,
    store_dataset_bars,
)
from wickhouse.schemas import BAR_KEY, CALENDAR_SCHEMA, CANDLE_KEY_COLUMNS, LONG
from wickhouse.sources.datasets import read_payloads, read_table, table_path
from wickhouse.storage import specs
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import new_scratch_path


def import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge historical exports into bronze, and return all rows, with ``line_id`` if imported."""
    warehouse = create_seeded_warehouse(spark, data_dir, "bronze")
    lines = read_table(spark, data_dir, "candle_exports")
    merge_exports(lines, warehouse.bronze, warehouse.export_rejects)
    return warehouse.bronze.read(line_id=LONG)


def quarantine_invalid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid deliveries and rejects, and return the rejects."""
    paths = new_scratch_path(spark, "valid-deliveries"), new_scratch_path(
        spark, "rejected-deliveries"
    )
    _, rejects = feed.split_deliveries(
        read_table(spark, data_dir, "candle_feed"), *paths
    )
    return rejects.select("arrival_id", "batch_id", *CANDLE_KEY_COLUMNS, "reason")


def bronze_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed into bronze, skipping existing keys, and return the inserted candles."""
    bronze = create_seeded_warehouse(spark, data_dir, "bronze").bronze
    return feed.insert_deliveries(read_table(spark, data_dir, "candle_feed"), bronze)


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of the feed atomically, and return the outcome per batch."""
    warehouse = create_seeded_warehouse(spark, data_dir, "bronze")
    deliveries = read_table(spark, data_dir, "candle_feed")
    return feed.load_batches_atomically(
        deliveries, warehouse.bronze, warehouse.failed_batches
    )


def upsert_corrected_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest finished version of each candle into bronze, and return the changes."""
    bronze = create_seeded_warehouse(spark, data_dir, "bronze").bronze
    return feed.upsert_corrections(read_table(spark, data_dir, "candle_feed"), bronze)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows by outcome: rejected, already stored, inserted or duplicate."""
    bronze = create_seeded_warehouse(spark, data_dir, "bronze").bronze
    return feed.count_outcomes(read_table(spark, data_dir, "candle_feed"), bronze)


def candle_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each candle with its validity period."""
    history = build_revision_history(read_table(spark, data_dir, "candle_feed"))
    return save_table(history, new_scratch_path(spark, "revision-history"))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into daily partitions, verify the output and return its manifest."""
    candles = read_table(spark, data_dir, "raw_ohlc")
    return maintenance.compact(create_empty_warehouse(spark).bronze, candles)


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align bronze minute candles to whole-minute milliseconds; return those moved or dropped."""
    candles = read_table(spark, data_dir, "raw_ohlc")
    return maintenance.repair_minute_grid(
        candles, new_scratch_path(spark, "repaired-candles")
    )


def distinct_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw timestamps in bronze."""
    return distinct_epochs(read_table(spark, data_dir, "raw_ohlc"))


def new_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze timestamps that are missing from the time dimension."""
    bronze = read_table(spark, data_dir, "raw_ohlc")
    return find_missing_epochs(bronze, read_table(spark, data_dir, "dim_epochs"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar, session and time zone attributes of every timestamp in bronze."""
    return build_time_dimension(distinct_timestamps(spark, data_dir))


def enriched_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver candles that have a dimension row, with instant, session and zone flags."""
    return enrich_candles(
        read_table(spark, data_dir, "fact_candles"),
        read_dataset_dimension(spark, data_dir),
    )


def _silver_bars(spark: SparkSession, data_dir: str, timeframe: str) -> DataFrame:
    fact = read_table(spark, data_dir, "fact_candles")
    return rollups.build_silver_bars(
        fact, read_dataset_dimension(spark, data_dir), timeframe
    )


def ohlc_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly bars from the silver candles on the fly."""
    return _silver_bars(spark, data_dir, "1h")


def ohlc_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-hour bars from the silver candles on the fly."""
    return _silver_bars(spark, data_dir, "4h")


def ohlc_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bars from the silver candles on the fly."""
    return _silver_bars(spark, data_dir, "1d")


def ohlc_1w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly bars from the silver candles on the fly."""
    return _silver_bars(spark, data_dir, "1w")


def ohlc_1mth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bars from the silver candles on the fly."""
    return _silver_bars(spark, data_dir, "1mth")


def returns_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly bars and their returns from the silver candles."""
    return with_returns(ohlc_1h(spark, data_dir))


def returns_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-hour bars and their returns from the silver candles."""
    return with_returns(ohlc_4h(spark, data_dir))


def returns_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bars and their returns from the silver candles."""
    return with_returns(ohlc_1d(spark, data_dir))


def returns_1w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly bars and their returns from the silver candles."""
    return with_returns(ohlc_1w(spark, data_dir))


def returns_1mth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bars and their returns from the silver candles."""
    return with_returns(ohlc_1mth(spark, data_dir))


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five bar tables from silver and return their rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, "fact", "dim_time")
    rollups.rebuild_bars(
        warehouse.fact.read(), warehouse.dim_time.read(), warehouse.bars
    )
    return rollups.union_timeframes(
        {tf: table.read() for tf, table in warehouse.bars.items()}
    )


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily gold from silver, update it incrementally from bronze and return changed bars."""
    warehouse = create_seeded_warehouse(spark, data_dir, "fact")
    rollups.build_daily_gold(warehouse.fact.read(), warehouse.daily_gold)
    bronze = read_table(spark, data_dir, "raw_ohlc")
    return rollups.update_daily_gold(bronze, warehouse.fact, warehouse.daily_gold)
