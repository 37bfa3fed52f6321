"""Compact stored candles into daily partitions and align their timestamps to whole minutes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.epochs import MINUTE_MS, epoch_ms, epoch_to_utc, floor_ms
from wickhouse.functions.validation import is_minute_interval
from wickhouse.operators.candles import require_fields
from wickhouse.schemas import CANDLE_SCHEMA, SERIES_KEY
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import materialize
from wickhouse.storage.specs import BY_CANDLE_DAY
from wickhouse.storage.table import Table


class CompactionError(RuntimeError):
    """Raised when the rewritten table does not exactly match the input rows."""


def daily_manifest(candles: DataFrame) -> DataFrame:
    """Return row and series counts, first and last timestamps, and a checksum per UTC day."""
    series_stats = candles.groupBy(BY_CANDLE_DAY.value().alias("day"), *SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.min(epoch_to_utc()).alias("first_time"),
        F.max(epoch_to_utc()).alias("last_time"),
        F.bit_xor(F.xxhash64(*CANDLE_SCHEMA.names)).alias("checksum"),
    )
    return series_stats.groupBy("day").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("series_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.bit_xor("checksum").alias("checksum"),
    )


def compact(target: Table, candles: DataFrame | None = None) -> DataFrame:
    """Write candles into ``target`` as large sorted files per day, and return their manifest.

    Without ``candles``, the target is compacted in place. Otherwise, input that would drop or
    change a stored candle is rejected. The output is read back and verified against the input for
    each day.
    """

    def collect_fingerprints(manifest: DataFrame) -> set:
        return set(manifest.select("day", "row_count", "checksum").collect())

    if target.spec.partitioning != BY_CANDLE_DAY:
        raise ValueError(
            f"{target.path} is not laid out by day; import it into a table that is"
        )
    target.recover()
    overwrites_existing = candles is not None and not target.is_new()
    candles = target.read() if candles is None else require_fields(candles)
    expected = collect_fingerprints(daily_manifest(candles))
    target = target.within(row.day for row in expected)
    if (
        overwrites_existing
        and not target.read().join(candles, CANDLE_SCHEMA.names, "left_anti").isEmpty()
    ):
        raise ValueError(f"{target.path} already holds candles that the input lacks")
    target.rewrite(candles)
    manifest = materialize(daily_manifest(target.read()), "manifest")
    if mismatched_days := sorted(
        {str(row.day) for row in expected ^ collect_fingerprints(manifest)}
    ):
        raise CompactionError(
            f"{target.path} differs from its input on {', '.join(mismatched_days)}"
        )
    return manifest.drop("checksum")


def repair_minute_grid(candles: DataFrame, repaired_path: str) -> DataFrame:
    """Write the minute candles with minute-aligned millisecond timestamps, one per minute.

    An already aligned candle takes precedence; otherwise the one with the lowest raw timestamp is
    moved to that minute. Returns every misaligned candle with its ``action``, ``move`` or ``drop``.
    Only misaligned candles and the rows they conflict with are shuffled.
    """
    minute_key = [*SERIES_KEY, "grid_ms"]
    timestamp = F.col("timestamp")
    minutes = candles.filter(is_minute_interval()).withColumn(
        "grid_ms", floor_ms(epoch_ms(), MINUTE_MS)
    )
    aligned = minutes.filter(timestamp == F.col("grid_ms"))
    misaligned = materialize(minutes.filter(timestamp != F.col("grid_ms")), "misplaced")
    conflicts = aligned.join(misaligned, minute_key, "left_semi").select(
        *minute_key, timestamp.alias("holder")
    )
    kept_timestamp = F.coalesce(
        "holder", F.min(timestamp).over(Window.partitionBy(*minute_key))
    )
    repairs = misaligned.join(conflicts, minute_key, "left").withColumn(
        "kept_timestamp", kept_timestamp
    )
    repairs = materialize(repairs, "repairs")

    is_kept = timestamp == F.col("kept_timestamp")
    realigned = repairs.filter(is_kept).withColumn("timestamp", F.col("grid_ms"))
    save_table(
        aligned.select(*CANDLE_SCHEMA.names).union(
            realigned.select(*CANDLE_SCHEMA.names)
        ),
        repaired_path,
    )
    action = F.when(is_kept, "move").otherwise("drop").alias("action")
    return repairs.select(*SERIES_KEY, "timestamp", "grid_ms", "kept_timestamp", action)
