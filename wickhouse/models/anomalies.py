"""Score each candle against its series' baseline to detect anomalies that validation rules miss.

Each candle has five signals: the ``jump`` in its close, its ``range``, its ``volume``, its
``dislocation`` from other exchanges and whether it is ``stuck`` at one price. Each signal's mean
(level) and standard deviation (spread) are fitted per series and interval, and the anomaly score
increases with the magnitude of the candle's z-scores.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import first_match, sum_columns
from wickhouse.functions.epochs import HOUR_MS, MINUTE_MS, epoch_ms
from wickhouse.functions.validation import reject_reason
from wickhouse.operators.timeblocks import repartition_by_block
from wickhouse.schemas import CANDLE_KEY_COLUMNS
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import materialize

# Minimum standard deviation per signal, so tiny moves in a nearly flat series are not outliers.
MIN_SPREADS = {
    "jump": 2e-4,
    "range": 2e-4,
    "volume": 0.25,
    "dislocation": 2e-4,
    "stuck": 0.1,
}

# Distance, in standard deviations, at which the score reaches 0.5 and the candle is flagged.
ANOMALY_DISTANCE_THRESHOLD = 8.0

_PROFILE_KEY = ["symbol", "interval", "exchange"]
_BLOCK_MS = 4 * HOUR_MS
_MAX_STEP_MS = 15 * MINUTE_MS
_CLIP_SPREADS = 3.0
_CLIPPING_PASSES = 2


def _neighbour_value(value: Column, offset: int, series_window: WindowSpec) -> Column:
    """Return the value ``offset`` rows ahead, or null if the time gap exceeds ``_MAX_STEP_MS``."""
    gap_ms = F.abs(F.lead("timestamp", offset).over(series_window) - F.col("timestamp"))
    return F.when(gap_ms <= _MAX_STEP_MS, F.lead(value, offset).over(series_window))


def _jump_signal(price: Column, series_window: WindowSpec) -> Column:
    """Return the smaller move from two reference prices, so a bad tick does not affect neighbours.

    The references are the previous two closes, falling back to later closes and then the open.
    """
    closes = [
        _neighbour_value(price, offset, series_window) for offset in (-1, -2, 1, 2)
    ]
    reference_prices = F.array_compact(F.array(*closes, "log_open", "log_open"))
    first, second = (price - F.get(reference_prices, i) for i in range(2))
    return F.when(F.abs(first) <= F.abs(second), first).otherwise(second)


def _stuck_signal(price: Column, series_window: WindowSpec) -> Column:
    """Return 1 within a run of at least three flat candles at the same price, otherwise 0."""
    flat_price = F.when(F.col("range") == 0, price)
    matches = {
        offset: _neighbour_value(flat_price, offset, series_window) == flat_price
        for offset in (-2, -1, 1, 2)
    }
    in_run = (
        matches[-2] & matches[-1] | matches[-1] & matches[1] | matches[1] & matches[2]
    )
    return F.when(in_run, 1).when(price.isNotNull(), 0)


def _dislocation_signal(price: Column, timestamp_window: WindowSpec) -> Column:
    """Return the deviation from the cross-exchange mean price, or null for a single exchange.

    With three or more exchanges, the highest and lowest prices are trimmed so one bad tick does not
    affect the others. With two, the deviation is attributed only to the one with the larger jump.
    """
    num_quotes = F.count(price).over(timestamp_window)
    price_sum = F.sum(price).over(timestamp_window)
    trimmed_sum = (
        price_sum
        - F.max(price).over(timestamp_window)
        - F.min(price).over(timestamp_window)
    )
    has_largest_jump = F.abs("jump") == F.max(F.abs("jump")).over(timestamp_window)
    consensus = F.when(num_quotes > 2, trimmed_sum / (num_quotes - 2))
    return price - consensus.when((num_quotes == 2) & has_largest_jump, price_sum / 2)


def candle_signals(candles: DataFrame) -> DataFrame:
    """Return each candle's key and signals. Invalid candles get a ``fault`` and null signals.

    A candle with no trades is valid and has a null volume signal. Rows are partitioned by symbol
    and four-hour block, so the time-series and cross-exchange windows share one shuffle.
    """
    fault = F.coalesce(reject_reason(), F.when(F.col("low") == 0, "zero_price"))

    def null_if_invalid(value: Column) -> Column:
        return F.when(F.isnull("fault"), value)

    log_candles = candles.withColumn("fault", fault).select(
        F.col("timestamp").alias("raw_timestamp"),
        epoch_ms().alias("timestamp"),
        *_PROFILE_KEY,
        "fault",
        null_if_invalid(F.log("open")).alias("log_open"),
        null_if_invalid(F.log("close")).alias("log_close"),
        null_if_invalid(F.log(F.col("high") / F.col("low")))
        .cast("float")
        .alias("range"),
        null_if_invalid(F.log("volume")).cast("float").alias("volume"),
    )
    keys = ["symbol", "interval"]
    block_keys = ["block", *keys]
    series_window = Window.partitionBy(*block_keys, "exchange").orderBy(
        "timestamp", "raw_timestamp"
    )
    timestamp_window = Window.partitionBy("timestamp", *block_keys)
    price = F.col("log_close")
    return (
        repartition_by_block(
            log_candles, keys, _BLOCK_MS, back_ms=_MAX_STEP_MS, ahead_ms=_MAX_STEP_MS
        )
        .withColumn("jump", _jump_signal(price, series_window).cast("float"))
        .withColumn("stuck", _stuck_signal(price, series_window).cast("float"))
        .filter("is_own")
        .withColumn(
            "dislocation", _dislocation_signal(price, timestamp_window).cast("float")
        )
        .select(
            F.col("raw_timestamp").alias("timestamp"),
            *_PROFILE_KEY,
            "fault",
            *MIN_SPREADS,
        )
    )


def _compute_moments(signals: DataFrame) -> DataFrame:
    means = [F.avg(name).alias(f"{name}_level") for name in MIN_SPREADS]
    stddevs = [
        F.greatest(F.stddev_pop(name), F.lit(min_stddev)).alias(f"{name}_spread")
        for name, min_stddev in MIN_SPREADS.items()
    ]
    return signals.groupBy(*_PROFILE_KEY).agg(*means, *stddevs)


def fit_profiles(signals: DataFrame) -> DataFrame:
    """Fit the mean and standard deviation of each signal per series and interval.

    Sigma clipping excludes values beyond three standard deviations and refits on the rest, so that
    anomalies do not inflate the baseline.
    """
    inliers = {
        name: F.when(F.abs(_z_score(name)) <= _CLIP_SPREADS, F.col(name))
        for name in MIN_SPREADS
    }
    profiles = _compute_moments(signals)
    for _ in range(_CLIPPING_PASSES):
        with_profiles = signals.join(materialize(profiles, "profiles"), _PROFILE_KEY)
        profiles = _compute_moments(with_profiles.withColumns(inliers))
    return profiles


def _z_score(signal: str) -> Column:
    return (F.col(signal) - F.col(f"{signal}_level")) / F.col(f"{signal}_spread")


def score_signals(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each candle's ``score`` from 0 to 1, ``is_anomaly`` flag and main ``reason``.

    A candle that fails a validation rule scores 1, with that rule as its reason. Signals that are
    null or have no profile are treated as normal.
    """
    deviations = {name: F.abs(F.zeroifnull(f"{name}_z")) for name in MIN_SPREADS}
    distance = F.sqrt(
        sum_columns(deviation * deviation for deviation in deviations.values())
    )
    max_deviation = F.greatest(*deviations.values())
    top_signal = first_match(
        (deviation == max_deviation, name) for name, deviation in deviations.items()
    )
    score = F.when(
        F.isnull("fault"),
        1 - ANOMALY_DISTANCE_THRESHOLD / (distance + ANOMALY_DISTANCE_THRESHOLD),
    ).otherwise(1.0)
    z_scores = {f"{name}_z": _z_score(name) for name in MIN_SPREADS}
    return (
        signals.join(profiles, _PROFILE_KEY, "left")
        .withColumns(z_scores)
        .withColumns({"score": score, "reason": F.coalesce("fault", top_signal)})
        .withColumn("is_anomaly", F.col("score") >= 0.5)
        .select(*CANDLE_KEY_COLUMNS, "score", "is_anomaly", "reason", *z_scores)
    )


def train_anomaly_scores(candles: DataFrame, profiles_path: str) -> DataFrame:
    """Fit and save the profiles of all series, then score the training candles."""
    signals = materialize(candle_signals(candles), "signals")
    return score_signals(signals, save_table(fit_profiles(signals), profiles_path))
