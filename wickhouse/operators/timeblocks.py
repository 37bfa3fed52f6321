"""Split long histories into time blocks so that no window partition holds an entire series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickhouse.functions.epochs import DAY_MS, floor_ms

_STEPS_PER_CHUNK = 1 << 16

# Sorting this many candles twice takes a few hundred MB.
_ROWS_PER_TASK = 500_000


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row of an ordered window through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row in an ordered window."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def assign_blocks(
    df: DataFrame, block_ms: int, back_ms: int = 0, ahead_ms: int = 0
) -> DataFrame:
    """Label rows with their ``block`` start, replicating rows near a boundary to adjacent blocks.

    A window within a block then covers ``back_ms`` before to ``ahead_ms`` after each of the block's
    own rows. ``is_own`` is false for the replicated rows.
    """
    ts = F.col("timestamp")
    first_block = floor_ms(ts - ahead_ms, block_ms)
    last_block = floor_ms(ts + back_ms, block_ms)
    exploded = df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block, F.lit(block_ms)))
    )
    return exploded.withColumn("is_own", F.col("block") == floor_ms(ts, block_ms))


def repartition_by_block(
    df: DataFrame,
    keys: Sequence[str],
    block_ms: int,
    back_ms: int = 0,
    ahead_ms: int = 0,
) -> DataFrame:
    """Apply :func:`assign_blocks` and repartition by block and ``keys`` to a target task size.

    A sort holds all of its task's rows uncompressed, but Spark sizes tasks by compressed bytes and
    caps their number at the session's shuffle partitions. Rows are therefore counted eagerly, at
    the cost of one scan, so that larger inputs produce more tasks rather than larger ones.
    """
    estimated_rows = df.count() * (block_ms + back_ms + ahead_ms) / block_ms
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(estimated_rows / _ROWS_PER_TASK))
    return assign_blocks(df, block_ms, back_ms, ahead_ms).repartition(
        num_partitions, "block", *keys
    )


def explode_time_range(
    df: DataFrame, first: str, last: str, step_ms: int, name: str, spread: bool = False
) -> DataFrame:
    """Explode each row into one per ``step_ms`` from ``first`` to ``last``, in column ``name``.

    Long ranges are chunked first, so even one spanning centuries needs no large array. With
    ``spread``, the chunks are repartitioned across all tasks, at the cost of shuffling ``df``.
    """
    chunk_start = F.col("piece_ms")
    chunk_ms = step_ms * _STEPS_PER_CHUNK
    chunks = df.withColumn(
        "piece_ms", F.explode(F.sequence(first, last, F.lit(chunk_ms)))
    )
    if spread:
        # An explicit count stops AQE from coalescing small partitions that explode into many rows.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, *chunks.columns)
    max_offset_ms = F.least(F.col(last) - chunk_start, F.lit(chunk_ms - step_ms))
    timestamps = F.sequence(chunk_start, chunk_start + max_offset_ms, F.lit(step_ms))
    return chunks.withColumn(name, F.explode(timestamps)).drop("piece_ms")


def _merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_step_ms: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    window = Window.partitionBy("lane", *keys).orderBy("start_ms")
    gap_ms = F.col("start_ms") - F.lag("end_ms").over(window)
    return (
        spans.withColumn("breaks", gap_ms > max_step_ms)
        .withColumn("run", F.count_if("breaks").over(cumulative_frame(window)))
        .groupBy("lane", *keys, "run")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("length").alias("length"),
            *aggregates,
        )
        .drop("lane", "run")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_step_ms: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Sessionize each key into maximal runs of consecutive rows at most ``max_step_ms`` apart.

    Returns ``start_ms``, ``end_ms``, the ``length`` in rows and the ``aggregates``. Runs are found
    per day, and only partial runs near midnight are merged across days. Each aggregate must
    therefore accept its own output, as ``sum("volume").alias("volume")`` does.
    """
    start = F.col("start_ms")
    end = F.col("end_ms")
    day = floor_ms("start_ms", DAY_MS)
    spans = df.withColumns(
        {
            "start_ms": F.col("timestamp"),
            "end_ms": F.col("timestamp"),
            "length": F.lit(1),
        }
    )
    daily_runs = _merge_spans(
        spans.withColumn("lane", day), keys, max_step_ms, aggregates
    )
    is_interior = (start - max_step_ms >= day) & (end + max_step_ms < day + DAY_MS)
    keyed_runs = daily_runs.withColumn("lane", F.when(is_interior, day))
    return _merge_spans(keyed_runs, keys, max_step_ms, aggregates)
