"""Gap detection, daily completeness and backfill planning for minute candles."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.epochs import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_ms,
    minutes_spanned,
    utc_date,
)
from wickhouse.functions.validation import has_valid_numbers
from wickhouse.operators.bars import series_window
from wickhouse.operators.candles import filter_aligned_minutes
from wickhouse.operators.kernels import scan_groups
from wickhouse.operators.presence import (
    find_gaps,
    hourly_presence,
    count_present_between,
)
from wickhouse.operators.timeblocks import explode_time_range
from wickhouse.schemas import LONG, SERIES_KEY, schema_of
from wickhouse.storage.scratch import materialize

_OUTAGE_BLOCK_MS = 1_024 * HOUR_MS

_REQUEST_SCHEMA = schema_of(request_no=LONG, start_ms=LONG, end_ms=LONG, missing=LONG)


def find_series_gaps(candles: DataFrame) -> DataFrame:
    """Return every run of missing minutes between each series' first and last stored minute."""
    return find_gaps(
        hourly_presence(filter_aligned_minutes(candles), SERIES_KEY), SERIES_KEY
    )


def _cover_gaps(
    chunks: Iterator[list[np.ndarray]], page_minutes: int
) -> Iterator[tuple]:
    """Greedily cover a series' gaps with requests, each starting at the first uncovered minute."""
    request_no = 0
    request_start = None
    request_end = None
    missing = 0
    page_end = -math.inf
    for gap_starts, gap_ends in chunks:
        for start, end in zip(gap_starts.tolist(), gap_ends.tolist()):
            while start <= end:
                if start > page_end:
                    if request_no:
                        yield request_no, request_start, request_end, missing
                    request_no = request_no + 1
                    request_start = start
                    missing = 0
                    page_end = start + (page_minutes - 1) * MINUTE_MS
                request_end = min(end, page_end)
                missing += (request_end - start) // MINUTE_MS + 1
                start = request_end + MINUTE_MS
    yield request_no, request_start, request_end, missing


def plan_backfill_requests(candles: DataFrame, page_minutes: int = 1000) -> DataFrame:
    """Plan the fewest requests of up to ``page_minutes`` consecutive minutes to fill every gap."""
    kernel = partial(_cover_gaps, page_minutes=page_minutes)
    return scan_groups(
        find_series_gaps(candles),
        SERIES_KEY,
        ["gap_start", "gap_end"],
        kernel,
        _REQUEST_SCHEMA,
    )


def completeness_by_day(candles: DataFrame) -> DataFrame:
    """Count expected, present and valid minutes for each day a series spans, even empty days."""
    midnight = F.col("midnight")
    calendar_midnight = F.col("listed_midnight")
    day_window = series_window("midnight")
    next_midnight = F.lead("midnight").over(day_window)
    daily_counts = (
        filter_aligned_minutes(candles)
        .groupBy(*SERIES_KEY, floor_ms("timestamp", DAY_MS).alias("midnight"))
        .agg(
            F.count("*").alias("present"),
            F.count_if(has_valid_numbers()).alias("valid"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
        .withColumns(
            {
                "span_start": F.when(
                    F.lag("midnight").over(day_window).isNull(), F.col("first_ms")
                ),
                "span_end": F.when(next_midnight.isNull(), F.col("last_ms")),
                "fill_until": F.coalesce(next_midnight - DAY_MS, midnight),
            }
        )
    )
    expected = minutes_spanned(
        F.greatest(calendar_midnight, "span_start"),
        F.least(calendar_midnight + (DAY_MS - MINUTE_MS), "span_end"),
    )
    return (
        explode_time_range(
            daily_counts, "midnight", "fill_until", DAY_MS, "listed_midnight"
        )
        .select(
            *SERIES_KEY,
            utc_date(calendar_midnight).alias("day"),
            expected.alias("expected"),
            F.when(calendar_midnight == midnight, F.col("present"))
            .otherwise(0)
            .alias("present"),
            F.when(calendar_midnight == midnight, F.col("valid"))
            .otherwise(0)
            .alias("valid"),
        )
        .withColumn("completeness", F.col("valid") / F.col("expected"))
    )


def find_outages(candles: DataFrame, min_minutes: int = 15) -> DataFrame:
    """Find exchange-wide outages and count the minutes in each when another exchange was up."""
    presence = materialize(
        hourly_presence(filter_aligned_minutes(candles), ["exchange"]), "uptime"
    )
    # An exchange has no data during its own outage, so it need not be excluded from this mask.
    global_presence = presence.groupBy("hour_ms").agg(F.bit_or("mask").alias("mask"))
    # An outlier timestamp can create a gap of centuries; explode only non-empty blocks into hours.
    start = F.col("gap_start")
    end = F.col("gap_end")
    block = F.col("block")
    active_blocks = global_presence.select(
        floor_ms("hour_ms", _OUTAGE_BLOCK_MS).alias("busy_block")
    ).distinct()
    first_hour = F.greatest(floor_ms(start, HOUR_MS), block)
    hours = F.sequence(
        first_hour, F.least(end, block + (_OUTAGE_BLOCK_MS - 1)), F.lit(HOUR_MS)
    )
    blocks = F.sequence(floor_ms(start, _OUTAGE_BLOCK_MS), end, F.lit(_OUTAGE_BLOCK_MS))
    return (
        find_gaps(presence, ["exchange"])
        .filter(F.col("missing") >= min_minutes)
        .withColumn("block", F.explode(blocks))
        .join(active_blocks, block == F.col("busy_block"), "left")
        .withColumn(
            "hour_ms", F.explode_outer(F.when(F.isnotnull("busy_block"), hours))
        )
        .join(global_presence, "hour_ms", "left")
        .groupBy(
            "exchange",
            start.alias("outage_start"),
            end.alias("outage_end"),
            F.col("missing").alias("minutes"),
        )
        .agg(
            F.zeroifnull(F.sum(count_present_between(start, end))).alias(
                "minutes_others_up"
            )
        )
    )
