"""Size-balanced sharding by range partitioning, with split points from size-weighted samples.

A record's key is its text hash followed by its id hash, so shards are well shuffled and duplicate
texts are adjacent. Quantiles of a key sample split the key space into many small ranges. Each
range's exact size is then computed, and oversized ranges are resampled and split again. Finally,
consecutive ranges are packed into shards. Only samples and range totals are collected to the
driver: a few dozen numbers per range, where a range holds 1% of a shard, capped at a gigabyte.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wickhouse.functions.arrays import count_leading
from wickhouse.llm.rows import with_index_in_group, unused_column_name
from wickhouse.llm.text import null_to_empty
from wickhouse.storage.scratch import materialize

# The low bits of a key distinguish records with identical text.
_ID_BITS = 23
_SAMPLES_PER_RANGE = 24
_MAX_RANGE_BYTES = 1 << 30
_RANDOM_BITS = 53


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text length (0 for null) plus a separator."""
    return F.octet_length(null_to_empty("text")).cast("long") + 1


def _shuffle_key(seed: int, *id_cols: str) -> Column:
    text_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), null_to_empty("text")), _ID_BITS + 1
    )
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS) + id_hash


def _long_array(values: Sequence[int]) -> Column:
    """Build a constant array, sent to the JVM as one string to avoid a call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _range_index(key: Column, starts: Sequence[int]) -> Column:
    return count_leading(_long_array(starts), lambda start: start <= key) - 1


def _collect_range_stats(keys_df: DataFrame, starts: Sequence[int]) -> list[Row]:
    """Collect exact statistics for each non-empty range, sorted by key."""
    stats_df = keys_df.groupBy(_range_index(F.col("key"), starts)).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("bytes"),
        F.sum("records").alias("records"),
    )
    return sorted(stats_df.collect(), key=lambda key_range: key_range.first)


def _sample_keys(
    keys_df: DataFrame, ranges: Sequence[Row], bytes_per_sample: float, seed: int
):
    """Sample about one key per ``bytes_per_sample`` from ``ranges``; return sorted keys and weights."""
    bounds = [
        0,
        *(
            bound
            for key_range in ranges
            for bound in (key_range.first, key_range.last + 1)
        ),
    ]
    uniform = (
        F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    sample_df = keys_df.filter(
        (uniform * bytes_per_sample < F.col("size"))
        & (_range_index(F.col("key"), bounds) % 2 == 1)
    )
    sample = sample_df.select("key", "size").toArrow().sort_by("key")
    return sample["key"].to_numpy(), np.maximum(
        sample["size"].to_numpy(), bytes_per_sample
    )


def _choose_split_points(
    key_range: Row, keys: np.ndarray, weights: np.ndarray, target_bytes: float
) -> list[int]:
    """Return one or more split points that divide a range into parts of about ``target_bytes``.

    Splits fall between different texts, unless the range contains only duplicates of one text.
    """
    granularity = (
        1
        if key_range.first >> _ID_BITS == key_range.last >> _ID_BITS
        else 1 << _ID_BITS
    )
    in_range = slice(*np.searchsorted(keys, [key_range.first, key_range.last + 1]))
    groups, group_idx = np.unique(
        keys[in_range] // granularity * granularity, return_inverse=True
    )
    group_weights = np.bincount(group_idx, weights[in_range])
    cdf = np.cumsum(group_weights) / max(group_weights.sum(), 1)
    quantile = np.floor(cdf * math.ceil(key_range.bytes / target_bytes) - 1e-9)
    heavy_groups = groups[group_weights >= target_bytes]
    splits = np.concatenate(
        [
            groups[np.diff(quantile, prepend=0) > 0],
            heavy_groups,
            heavy_groups + granularity,
        ]
    )
    valid_splits = splits[(splits > key_range.first) & (splits <= key_range.last)]
    return valid_splits.tolist() or [key_range.last // granularity * granularity]


def _range_byte_limit(ranges: Sequence[Row], max_fraction: float) -> float:
    """Return the size limit for a single range, in bytes."""
    return min(
        max_fraction * sum(key_range.bytes for key_range in ranges), _MAX_RANGE_BYTES
    )


def _build_key_ranges(
    keyed_df: DataFrame, key_col: str, max_fraction: float
) -> list[Row]:
    """Build ranges that each contain at most ``max_fraction`` of the total bytes, or a single key."""
    keys_df = keyed_df.groupBy(F.col(key_col).alias("key")).agg(
        F.sum(record_size()).alias("size"), F.count("*").alias("records")
    )
    keys_df = materialize(keys_df, "shard-keys")
    ranges = _collect_range_stats(keys_df, [0])
    max_bytes = _range_byte_limit(ranges, max_fraction)
    target_bytes = max_bytes / 2
    while oversized := [
        key_range
        for key_range in ranges
        if key_range.bytes > max_bytes and key_range.first < key_range.last
    ]:
        sample = _sample_keys(
            keys_df, oversized, target_bytes / _SAMPLES_PER_RANGE, seed=len(ranges)
        )
        splits = [
            split
            for key_range in oversized
            for split in _choose_split_points(key_range, *sample, target_bytes)
        ]
        ranges = _collect_range_stats(
            keys_df, sorted({*splits, *(key_range.first for key_range in ranges)})
        )
    return ranges


def _salt_duplicate_keys(
    keyed_df: DataFrame, key_col: str, hot_keys: Sequence[int], seed: int
) -> DataFrame:
    """Salt the keys in ``hot_keys`` so that each duplicate row gets its own key."""
    salt_col = unused_column_name(keyed_df, "copy")
    is_hot_key = F.col(key_col).isin(hot_keys)
    salted_df = with_index_in_group(keyed_df.filter(is_hot_key), key_col, salt_col)
    salted_df = materialize(
        salted_df.withColumn(key_col, _shuffle_key(seed, key_col, salt_col)).drop(
            salt_col
        ),
        "shard-copies",
    )
    return keyed_df.filter(~is_hot_key).unionByName(salted_df)


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, determined by its byte midpoint, and its first slot in that shard."""
    end_offsets = list(accumulate(key_range.bytes for key_range in ranges))
    record_counts = [0] * n_shards
    shard_ids, first_slots = [], []
    for key_range, end_offset in zip(ranges, end_offsets):
        shard = (2 * end_offset - key_range.bytes) * n_shards // (2 * end_offsets[-1])
        shard_ids.append(shard)
        first_slots.append(record_counts[shard])
        record_counts[shard] += key_range.records
    return shard_ids, first_slots


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based index within the shard.

    A shard's byte size differs from the mean by at most the fraction ``tolerance``, or by one
    document if that is larger. Identical texts go to the same shard unless their combined size
    exceeds that fraction. Duplicate rows get consecutive slots in one shard, subject to the same
    limit. Null text is treated as empty, and a null id as an ordinary value. Empty input returns
    no rows.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key_col = unused_column_name(docs, "key")
    range_col = unused_column_name(docs, "range")
    keyed_df = docs.withColumn(key_col, _shuffle_key(seed, "doc_id"))
    max_fraction = tolerance / n_shards
    ranges = _build_key_ranges(keyed_df, key_col, max_fraction)
    if not ranges:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    max_bytes = _range_byte_limit(ranges, max_fraction)
    if hot_keys := [
        key_range.first
        for key_range in ranges
        if key_range.bytes > max_bytes and key_range.records > 1
    ]:
        keyed_df = _salt_duplicate_keys(keyed_df, key_col, hot_keys, seed)
        ranges = _build_key_ranges(keyed_df, key_col, max_fraction)
    shard_ids, first_slots = _assign_ranges_to_shards(ranges, n_shards)

    bucketed_df = keyed_df.withColumn(
        range_col,
        _range_index(F.col(key_col), [key_range.first for key_range in ranges]),
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
        - 1
    )
    return bucketed_df.withColumns(
        {
            "shard": _long_array(shard_ids)[F.col(range_col)].cast("int"),
            "slot": _long_array(first_slots)[F.col(range_col)] + index_in_range,
        }
    ).drop(key_col, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields slot order.

    A large shard is written by multiple tasks. The output path must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
