"""Run jobs against a read-only dataset folder, writing all output to fresh scratch space."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickhouse.concurrency import run_concurrently
from wickhouse.operators.dimension import build_time_dimension
from wickhouse.plans.warehouse import Warehouse
from wickhouse.sources.datasets import read_table
from wickhouse.storage.scratch import new_scratch_path


def read_dataset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset's time dimension; the folder stores only its epochs."""
    return build_time_dimension(read_table(spark, data_dir, "dim_epochs"))


def read_dataset_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's stored bars for every ``timeframe``, with their ``tf_time``."""
    bars = read_table(spark, data_dir, "stored_bars")
    return bars.withColumn("tf_time", F.timestamp_millis("start_ms")).drop("start_ms")


def store_dataset_bars(warehouse: Warehouse, data_dir: str) -> None:
    """Populate the warehouse's bar tables with the bars from the dataset's last refresh."""

    def write_bars(timeframe: str) -> None:
        bars = read_dataset_bars(warehouse.spark, data_dir)
        warehouse.bars[timeframe].overwrite(
            bars.filter(F.col("timeframe") == timeframe)
        )

    run_concurrently(
        warehouse.spark,
        *[partial(write_bars, timeframe) for timeframe in warehouse.bars],
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a unique namespace prefix to avoid name collisions."""
    return Warehouse.at(
        spark, new_scratch_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse whose named tables are seeded with the dataset's rows as their history."""
    loaders = {
        "bronze": lambda: read_table(spark, data_dir, "raw_ohlc"),
        "fact": lambda: read_table(spark, data_dir, "fact_candles"),
        "dim_time": lambda: read_dataset_dimension(spark, data_dir),
    }
    warehouse = create_empty_warehouse(spark)
    tables = {
        name: replace(getattr(warehouse, name), history=loaders[name]())
        for name in table_names
    }
    return replace(warehouse, **tables)
