"""Candle feed audits: duplicate keys, revisions, distinct counts and freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import any_of
from wickhouse.functions.epochs import MINUTE_MS, utc_date
from wickhouse.operators.candles import filter_accepted_minutes
from wickhouse.operators.deduplication import first_deliveries
from wickhouse.operators.quantiles import approximate_quantiles
from wickhouse.schemas import (
    CANDLE_KEY,
    CANDLE_KEY_COLUMNS,
    MINUTE_KEY,
    OHLCV_COLUMNS,
    SERIES_KEY,
)
from wickhouse.storage.scratch import materialize

# A sketch keeps the 2^14 smallest hashes: at most 128 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return duplicate keys with counts of their rows, distinct deliveries and distinct versions.

    Multiple versions indicate conflicting deliveries; otherwise the duplicates are harmless. Most
    keys are unique, so prefiltering on 8-byte hashes keeps them out of the distinct aggregation.
    """
    hashed = feed.dropna(subset=CANDLE_KEY).withColumn(
        "key_hash", F.xxhash64(*CANDLE_KEY)
    )
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    versions = (
        hashed.join(
            materialize(duplicate_hashes, "repeated-hashes"), "key_hash", "left_semi"
        )
        .groupBy(*CANDLE_KEY, *OHLCV_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("arrival_id").alias("deliveries"),
            F.min("arrival_id").alias("first_arrival_id"),
            F.max("arrival_id").alias("last_arrival_id"),
        )
    )
    key_stats = versions.groupBy(*CANDLE_KEY_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first_arrival_id").alias("first_arrival_id"),
        F.max("last_arrival_id").alias("last_arrival_id"),
    )
    return key_stats.filter(F.col("copies") > 1)


def find_drifted_bars(feed: DataFrame) -> DataFrame:
    """Return daily bars that change when each minute uses its latest delivery instead of its first.

    Bronze is first-write-wins, so this shows the effect of applying the feed's corrections.
    ``revised`` counts the day's minutes whose first and latest versions differ.
    """
    versions = {"first": F.min_by, "latest": F.max_by}
    version_aggs = [
        agg_func(name, "arrival_id").alias(f"{version}_{name}")
        for version, agg_func in versions.items()
        for name in OHLCV_COLUMNS
    ]
    is_revised = any_of(
        F.col(f"first_{name}") != F.col(f"latest_{name}") for name in OHLCV_COLUMNS
    )
    return (
        filter_accepted_minutes(feed)
        .groupBy(*MINUTE_KEY)
        .agg(*version_aggs)
        .groupBy(*SERIES_KEY, utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("candles"),
            F.count_if(is_revised).alias("revised"),
            *[
                F.max_by(f"{v}_close", "timestamp").alias(f"{v}_close")
                for v in versions
            ],
            *[F.sum(f"{v}_volume").alias(f"{v}_volume") for v in versions],
        )
        .filter(F.col("revised") > 0)
    )


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Compute the row count and sketches of distinct keys and timestamps per arrival date.

    Theta sketches are used because they depend only on the set of input values, whereas an HLL
    estimate also depends on insertion order.
    """
    keyed = feed.dropna(subset=CANDLE_KEY)
    return keyed.groupBy(utc_date("received_ms").alias("day")).agg(
        F.count("*").alias("deliveries"),
        F.theta_sketch_agg(F.xxhash64(*CANDLE_KEY), _SKETCH_BITS).alias("candles"),
        F.theta_sketch_agg("timestamp", _SKETCH_BITS).alias("epochs"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct counts from :func:`build_daily_sketches`."""

    def build_period(level: str, start: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), start.alias("start"))

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_column, _SKETCH_BITS))

    periods = F.array(
        build_period("day", F.col("day")),
        build_period("week", F.trunc("day", "week")),
        build_period("all", F.lit(None).cast("date")),
    )
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("level", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("deliveries").alias("deliveries"),
            estimate_cardinality("candles").alias("distinct_candles"),
            estimate_cardinality("epochs").alias("distinct_epochs"),
        )
        .drop("start")
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarize the latency from candle close to first delivery, per exchange and arrival date."""
    delays = first_deliveries(filter_accepted_minutes(feed), MINUTE_KEY).select(
        "exchange",
        utc_date("received_ms").alias("day"),
        (F.col("received_ms") - F.col("timestamp") - MINUTE_MS).alias("delay"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    exact_aggs = [F.count("*").alias("candles"), F.max("delay").alias("max_ms")]
    summary = approximate_quantiles(
        delays.groupBy("exchange", "day"), "delay", quantiles, *exact_aggs
    )
    return summary.select("exchange", "day", "candles", *quantiles, "max_ms")
