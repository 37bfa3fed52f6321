"""Track which minutes are present using hourly bitmasks.

An hour's minutes fit in one bigint and combine with bitwise OR. This allows map-side aggregation,
makes duplicates harmless, and leaves one row per hour instead of per minute after the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.functions.epochs import (
    HOUR_MS,
    MINUTE_MS,
    floor_ms,
    minute_of_hour,
    minutes_spanned,
)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def hourly_presence(minutes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minute presence ``mask``, ``first_ms`` and ``last_ms`` per key and ``hour_ms``."""
    return minutes.groupBy(*keys, floor_ms("timestamp", HOUR_MS).alias("hour_ms")).agg(
        F.bit_or(_bit_mask(minute_of_hour("timestamp"))).alias("mask"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    )


def count_present_between(start_ms: Column, end_ms: Column) -> Column:
    """Count an hour's present minutes within an inclusive range, which must overlap the hour."""
    hour = F.col("hour_ms")
    first_bit = minute_of_hour(F.greatest(start_ms, hour))
    last_bit = minute_of_hour(F.least(end_ms, hour + (HOUR_MS - MINUTE_MS)))
    return F.bit_count(
        F.col("mask").bitwiseAND(_bit_mask(last_bit + 1) - _bit_mask(first_bit))
    )


def find_gaps(presence: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each maximal run of missing minutes between present ones, with inclusive bounds."""
    mask, minute = F.col("mask"), F.col("minute")
    first_minute = minute_of_hour("first_ms")
    last_minute = minute_of_hour("last_ms")
    # A gap starts after a present minute, so if an hour is contiguous only check its last one.
    has_gaps = F.bit_count(mask) <= last_minute - first_minute
    candidates = F.sequence(
        F.when(has_gaps, first_minute).otherwise(last_minute), last_minute
    )

    later_bits = F.call_function("shiftright", mask, minute + 1)
    trailing_zeros = F.bit_count(later_bits.bitwiseAND(-later_bits) - 1)
    gap_start = F.col("hour_ms") + (minute + 1) * MINUTE_MS
    next_present_ms = F.when(
        later_bits != 0, gap_start + trailing_zeros * MINUTE_MS
    ).otherwise(F.col("next_ms"))
    window = Window.partitionBy(*keys).orderBy("hour_ms")
    return (
        presence.withColumn("next_ms", F.lead("first_ms").over(window))
        .withColumn("minute", F.explode(candidates))
        .filter(F.getbit(mask, minute) == 1)
        .select(
            *keys,
            gap_start.alias("gap_start"),
            (next_present_ms - MINUTE_MS).alias("gap_end")
        )
        .filter("gap_start <= gap_end")
        .withColumn("missing", minutes_spanned("gap_start", "gap_end"))
    )
