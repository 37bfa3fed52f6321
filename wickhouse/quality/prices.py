"""Detection of prices that pass row validation but are anomalous relative to nearby candles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import relative_change
from wickhouse.functions.arrays import sorted_median
from wickhouse.functions.epochs import HOUR_MS, MINUTE_MS
from wickhouse.operators.timeblocks import find_runs, assign_blocks
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.scratch import materialize


def find_spikes(
    candles: DataFrame,
    radius_minutes: int = 10,
    threshold: float = 0.05,
    min_periods: int = 3,
) -> DataFrame:
    """Find minute closes that deviate from a centered rolling median by more than ``threshold``.

    A close and its median both lie between the min and max of their padded hourly block, so an
    initial aggregation prunes blocks whose relative range is within the threshold.
    """
    radius_ms = radius_minutes * MINUTE_MS
    block_key = ["block", *SERIES_KEY]
    closes = assign_blocks(
        candles.select(*SERIES_KEY, "timestamp", "close"), HOUR_MS, radius_ms, radius_ms
    )
    relative_range = relative_change(F.max("close"), F.min("close"))
    block_ranges = closes.groupBy(*block_key).agg(relative_range.alias("span"))
    candidate_blocks = materialize(
        block_ranges.filter(F.col("span") > threshold).select(*block_key), "wide-hours"
    )
    block_window = Window.partitionBy(*block_key).orderBy("timestamp")
    rolling_window = block_window.rangeBetween(-radius_ms, radius_ms)
    return (
        closes.join(candidate_blocks, block_key, "left_semi")
        .withColumn(
            "closes", F.sort_array(F.collect_list("close").over(rolling_window))
        )
        .filter("is_own")
        .withColumn("median_close", sorted_median("closes"))
        .withColumn("deviation", relative_change("close", "median_close"))
        .withColumn("nearby", F.size("closes").cast("long"))
        .filter((F.col("nearby") >= min_periods) & (F.abs("deviation") > threshold))
        .select(
            *SERIES_KEY, "timestamp", "close", "median_close", "deviation", "nearby"
        )
    )


def find_stale_runs(candles: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Find runs of minutes with a constant price, which suggest a stale feed or a halted market."""
    flat_candles = candles.filter(F.col("high") == F.col("low")).withColumnRenamed(
        "close", "price"
    )
    runs = find_runs(
        flat_candles,
        [*SERIES_KEY, "price"],
        MINUTE_MS,
        [F.sum("volume").alias("volume")],
    )
    return runs.filter(F.col("length") >= min_minutes).select(
        *SERIES_KEY,
        F.col("start_ms").alias("run_start"),
        F.col("end_ms").alias("run_end"),
        F.col("length").alias("minutes"),
        "price",
        "volume",
    )
