"""Candle deduplication.

These functions use aggregations rather than windows, so partial aggregation reduces a hot key to
one row per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.schemas import CANDLE_SCHEMA, CANDLE_KEY, OHLCV_COLUMNS

# Duplicate ids are bucketed modulo this number, which caps the broadcast at 16 MB.
_DUPLICATE_ID_BUCKETS = 2_000_003


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate rows, assuming that rows with the same integer id are identical.

    Duplicates are detected from the id column alone, so full rows are shuffled only if their id
    bucket contains a duplicate.
    """
    bucket = F.zeroifnull(F.col(id_column) % _DUPLICATE_ID_BUCKETS)
    duplicate_ids = df.groupBy(id_column).count().filter(F.col("count") > 1)
    duplicate_buckets = F.broadcast(
        duplicate_ids.select(bucket.alias("suspect_slot")).distinct()
    )
    join_condition = bucket == F.col("suspect_slot")
    candidates = df.join(duplicate_buckets, join_condition, "left_semi")
    return df.join(duplicate_buckets, join_condition, "left_anti").union(
        candidates.distinct()
    )


def _deduplicate_deliveries(
    deliveries: DataFrame, key: Sequence[str], agg_fn: Callable[[str, str], Column]
) -> DataFrame:
    # Rows with the same arrival_id are identical, so per-column aggregation never mixes versions.
    value_cols = [name for name in deliveries.columns if name not in CANDLE_KEY]
    return deliveries.groupBy(*key).agg(
        *[agg_fn(name, "arrival_id").alias(name) for name in value_cols]
    )


def first_deliveries(
    deliveries: DataFrame, key: Sequence[str] = CANDLE_KEY
) -> DataFrame:
    """Return the delivery with the lowest ``arrival_id`` for each key."""
    return _deduplicate_deliveries(deliveries, key, F.min_by)


def latest_deliveries(
    deliveries: DataFrame, key: Sequence[str] = CANDLE_KEY
) -> DataFrame:
    """Return the delivery with the highest ``arrival_id`` for each key."""
    return _deduplicate_deliveries(deliveries, key, F.max_by)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first candle per key from decoded responses, ordered by ``batch_id`` and ``pos``."""
    first_entry = F.min(F.struct("batch_id", "pos", *OHLCV_COLUMNS)).alias("first")
    deduplicated = entries.groupBy(*CANDLE_KEY).agg(first_entry)
    return deduplicated.select(*CANDLE_KEY, "first.*").select(*CANDLE_SCHEMA.names)
