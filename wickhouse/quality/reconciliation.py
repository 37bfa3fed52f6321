"""Reconciliation between warehouse layers, and between coarse and minute candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import all_of, first_match
from wickhouse.functions.epochs import MINUTE_MS, floor_ms
from wickhouse.functions.validation import (
    has_valid_numbers,
    is_minute_interval,
    is_on_minute_grid,
)
from wickhouse.operators.bars import ohlcv
from wickhouse.schemas import MINUTE_KEY, OHLCV_COLUMNS, PRICE_COLUMNS, SERIES_KEY
from wickhouse.storage.scratch import materialize

# Exchange-reported intervals that can be reconciled, mapped to their length in minutes.
COARSE_INTERVALS = {"5m": 5, "15m": 15}

# Exchanges publish volumes with limited precision, so summed minute volumes have rounding error.
VOLUME_TOLERANCE = 1e-6


def compute_load_progress(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute high-water marks per bronze series and interval, and the lag behind the latest."""
    group_key = ["symbol", "interval", "exchange"]
    timestamps = bronze.select(
        *group_key, F.col("timestamp").alias("in_bronze")
    ).unionByName(
        fact.select(*group_key, F.col("timestamp").alias("in_fact")),
        allowMissingColumns=True,
    )
    watermarks = timestamps.groupBy(*group_key).agg(
        F.count("in_bronze").alias("candles"),
        F.max("in_bronze").alias("bronze_mark"),
        F.max("in_fact").alias("fact_mark"),
    )
    watermarks = materialize(watermarks, "marks")
    max_watermarks = watermarks.groupBy("interval").agg(
        F.max("bronze_mark").alias("leading_mark")
    )
    return (
        watermarks.filter(F.col("candles") > 0)
        .join(max_watermarks, "interval")
        .select(
            *watermarks.columns,
            F.zeroifnull(watermarks.agg(F.max("fact_mark")).scalar()).alias(
                "global_fact_mark"
            ),
            (F.col("leading_mark") - F.col("bronze_mark")).alias("behind"),
        )
    )


def reconcile_layers(
    bronze: DataFrame, fact: DataFrame, dim_time: DataFrame, fact_watermark: int
) -> DataFrame:
    """Reconcile bronze minute candles with the fact table, counting outcomes per series.

    A key is ``matching``, ``differing``, ``fact_only`` or bronze-only. Bronze-only keys above
    ``fact_watermark`` (the max fact timestamp) are ``pending``; the rest are ``skipped``, as a
    watermark-based load never reads them. ``no_dimension`` counts fact rows the rollups would drop.
    """

    def select_ohlcv(candles: DataFrame, alias: str) -> DataFrame:
        return candles.filter(is_minute_interval()).select(
            *MINUTE_KEY, F.struct(OHLCV_COLUMNS).alias(alias)
        )

    is_pending = F.col("timestamp") > fact_watermark
    bronze_ohlcv = F.col("in_bronze")
    fact_ohlcv = F.col("in_fact")
    fact_with_dim = select_ohlcv(fact, "in_fact").join(
        dim_time.select("epoch"), F.col("timestamp") == F.col("epoch"), "left"
    )
    compared = (
        select_ohlcv(bronze.filter(~is_pending), "in_bronze")
        .join(fact_with_dim, MINUTE_KEY, "full")
        .select(
            *SERIES_KEY,
            (bronze_ohlcv == fact_ohlcv).alias("matching"),
            (bronze_ohlcv != fact_ohlcv).alias("differing"),
            fact_ohlcv.isNull().alias("skipped"),
            bronze_ohlcv.isNull().alias("fact_only"),
            (fact_ohlcv.isNotNull() & F.isnull("epoch")).alias("no_dimension"),
        )
    )
    pending = bronze.filter(is_minute_interval() & is_pending).select(
        *SERIES_KEY, F.lit(True).alias("pending")
    )
    outcomes = [
        "matching",
        "differing",
        "pending",
        "skipped",
        "fact_only",
        "no_dimension",
    ]
    return (
        compared.unionByName(pending, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(*[F.count_if(outcome).alias(outcome) for outcome in outcomes])
    )


def reconcile_intervals(candles: DataFrame) -> DataFrame:
    """Compare each valid coarse candle with the rollup of its stored minute candles.

    A coarse candle may start on any minute. It is joined on the one or two fixed-size blocks it
    overlaps, which turns the range join into an equi-join.
    """
    block_ms = max(COARSE_INTERVALS.values()) * MINUTE_MS
    valid_candles = candles.filter(is_on_minute_grid() & has_valid_numbers())
    interval_minutes = first_match(
        (F.col("interval") == name, n) for name, n in COARSE_INTERVALS.items()
    )
    start = F.col("start_ms")
    last_minute = F.col("start_ms") + (interval_minutes - 1) * MINUTE_MS
    blocks = F.sequence(floor_ms(start, block_ms), last_minute, F.lit(block_ms))
    reported_names = {name: f"reported_{name}" for name in OHLCV_COLUMNS}
    coarse_candles = (
        valid_candles.filter(F.col("interval").isin(*COARSE_INTERVALS))
        .withColumnsRenamed({"timestamp": "start_ms", **reported_names})
        .withColumn("block", F.explode(blocks))
        .alias("coarse")
    )
    minute_candles = valid_candles.filter(is_minute_interval()).withColumn(
        "block", floor_ms("timestamp", block_ms)
    )
    is_same_block = all_of(
        F.col(f"coarse.{k}") == F.col(f"minute.{k}") for k in ["block", *SERIES_KEY]
    )
    is_in_range = F.col("timestamp").between(start, last_minute)
    rollups = (
        coarse_candles.join(
            minute_candles.drop("interval").alias("minute"),
            is_same_block & is_in_range,
            "left",
        )
        .groupBy(
            "start_ms",
            "coarse.symbol",
            "interval",
            "coarse.exchange",
            *reported_names.values(),
        )
        .agg(F.count("timestamp").alias("minutes_found"), *ohlcv("timestamp"))
    )

    volumes = [F.col("volume"), F.col("reported_volume")]
    is_match = all_of(
        F.col(name) == F.col(reported_names[name]) for name in PRICE_COLUMNS
    ) & (F.abs(volumes[0] - volumes[1]) <= VOLUME_TOLERANCE * F.greatest(*volumes))
    status = F.when(F.col("minutes_found") < interval_minutes, "incomplete").when(
        is_match, "match"
    )
    return rollups.select(
        start.alias("timestamp"),
        "symbol",
        "interval",
        "exchange",
        "minutes_found",
        F.col("close").alias("rolled_close"),
        F.col("volume").alias("rolled_volume"),
        status.otherwise("mismatch").alias("status"),
    )
