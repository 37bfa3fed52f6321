"""Candle version history (SCD Type 2) for audits and point-in-time reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.arrays import count_leading
from wickhouse.functions.validation import has_valid_numbers, is_complete
from wickhouse.operators.timeblocks import preceding_frame
from wickhouse.schemas import CANDLE_SCHEMA, CANDLE_KEY, OHLCV_COLUMNS
from wickhouse.storage.scratch import materialize

# Approximate delivery count at which a key is split across tasks to mitigate skew.
HOT_KEY_DELIVERIES = 1_000_000

_SLICES = 1_024
_SLICE_KEY = [*CANDLE_KEY, "slice"]


def _build_versions(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicates per key, then assign version numbers and validity periods."""
    window = Window.partitionBy(*keys).orderBy("arrival_id")
    ohlcv = F.struct(OHLCV_COLUMNS)
    is_duplicate = ohlcv.eqNullSafe(F.lag(ohlcv).over(window))
    changes = deliveries.withColumn("repeats", is_duplicate).filter(~F.col("repeats"))
    return changes.select(
        *keys,
        *OHLCV_COLUMNS,
        F.row_number().over(window).alias("version"),
        F.col("received_ms").alias("known_from_ms"),
        F.lead("received_ms").over(window).alias("known_to_ms"),
    )


def _sample_hot_key_boundaries(
    feed: DataFrame, hot_key_deliveries: int
) -> DataFrame | None:
    """Return hot keys with their arrival id quantiles as ``cuts``, or None if there are none.

    Both are estimated from a sample, which affects only partitioning and never the final history.
    """
    fraction = min(1.0, _SLICES / hot_key_deliveries)
    sample = feed.select(*CANDLE_KEY, "arrival_id").sample(fraction, seed=0)
    hot_keys = (
        sample.groupBy(*CANDLE_KEY)
        .count()
        .filter(F.col("count") >= hot_key_deliveries * fraction)
    )
    if hot_keys.isEmpty():
        return None
    boundaries = F.percentile_approx(
        "arrival_id", [i / _SLICES for i in range(1, _SLICES)]
    ).alias("cuts")
    return materialize(
        sample.join(hot_keys, CANDLE_KEY).groupBy(*CANDLE_KEY).agg(boundaries),
        "hot-keys",
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge each key's per-slice versions into one history, using a summary row per slice."""
    ohlcv = F.struct(OHLCV_COLUMNS)
    slice_summaries = versions.groupBy(*_SLICE_KEY).agg(
        F.min_by(ohlcv, "version").alias("first_numbers"),
        F.max_by(ohlcv, "version").alias("last_numbers"),
        F.min_by("known_from_ms", "version").alias("first_from_ms"),
        F.min_by("known_to_ms", "version").alias("second_from_ms"),
        F.count("*").alias("versions"),
    )
    asc_window = Window.partitionBy(*CANDLE_KEY).orderBy("slice")
    desc_window = Window.partitionBy(*CANDLE_KEY).orderBy(F.desc("slice"))
    is_continuation = F.col("continues")
    num_skipped = is_continuation.cast("int")
    first_change_ms = F.when(is_continuation, F.col("second_from_ms")).otherwise(
        F.col("first_from_ms")
    )
    slice_offsets = slice_summaries.withColumn(
        "continues",
        F.col("first_numbers").eqNullSafe(F.lag("last_numbers").over(asc_window)),
    ).select(
        *_SLICE_KEY,
        "continues",
        F.zeroifnull(
            F.sum(F.col("versions") - num_skipped).over(preceding_frame(asc_window))
        ).alias("earlier"),
        F.last(first_change_ms, ignorenulls=True)
        .over(preceding_frame(desc_window))
        .alias("next_from_ms"),
    )
    return (
        versions.join(slice_offsets, _SLICE_KEY)
        .filter(F.col("version") > num_skipped)
        .select(
            *CANDLE_KEY,
            *OHLCV_COLUMNS,
            (F.col("earlier") + F.col("version") - num_skipped)
            .cast("int")
            .alias("version"),
            "known_from_ms",
            F.coalesce("known_to_ms", "next_from_ms").alias("known_to_ms"),
        )
    )


def build_revision_history(
    feed: DataFrame, hot_key_deliveries: int = HOT_KEY_DELIVERIES
) -> DataFrame:
    """Return every version of each candle, with the period in which it was the latest known.

    Unfinished candles count as versions; deliveries with nulls or invalid values do not.
    """
    deliveries = feed.filter(is_complete() & has_valid_numbers())
    hot_keys = _sample_hot_key_boundaries(feed, hot_key_deliveries)
    if hot_keys is None:
        versions = _build_versions(deliveries, CANDLE_KEY)
    else:
        slice_index = count_leading(
            "cuts", lambda boundary: boundary <= F.col("arrival_id")
        )
        hot_rows = deliveries.join(hot_keys, CANDLE_KEY)
        sliced = hot_rows.withColumn("slice", slice_index).drop("cuts").distinct()
        regular_versions = _build_versions(
            deliveries.join(hot_keys, CANDLE_KEY, "left_anti"), CANDLE_KEY
        )
        slice_versions = materialize(
            _build_versions(sliced, _SLICE_KEY), "hot-versions"
        )
        versions = regular_versions.unionByName(_merge_slice_versions(slice_versions))
    is_current = F.isnull("known_to_ms").alias("is_current")
    return versions.select(
        *CANDLE_SCHEMA.names, "version", "known_from_ms", "known_to_ms", is_current
    )


def get_versions_as_of(history: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the latest known version of each candle at ``as_of_ms``."""
    is_superseded = F.coalesce(F.col("known_to_ms") <= as_of_ms, F.lit(False))
    return history.filter((F.col("known_from_ms") <= as_of_ms) & ~is_superseded)
