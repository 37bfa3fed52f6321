"""Streaming bars and alerts. Each micro-batch recomputes only the time buckets it affects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import relative_change
from wickhouse.functions.epochs import DAY_MS, MINUTE_MS, floor_ms, midnight_ms
from wickhouse.operators.bars import daily_bars, hourly_bars, recompute_returns
from wickhouse.operators.deduplication import first_deliveries, latest_deliveries
from wickhouse.schemas import (
    BAR_SCHEMA,
    DOUBLE,
    GOLD_BAR_SCHEMA,
    LONG,
    OHLCV_COLUMNS,
    SERIES_KEY,
    SERIES_SCHEMA,
    TIMESTAMP,
    schema_of,
)
from wickhouse.storage.files import join_path
from wickhouse.storage.scratch import staged
from wickhouse.streaming.live import CandleStateStore, LiveTable, get_min_timestamp_ms
from wickhouse.streaming.sink import UpsertSink

HOURLY_BAR = schema_of(BAR_SCHEMA, candles=LONG)
ALERT = schema_of(
    SERIES_SCHEMA,
    window_start=TIMESTAMP,
    high=DOUBLE,
    low=DOUBLE,
    volume=DOUBLE,
    candles=LONG,
    move=DOUBLE,
)

_BY_TIME = ["tf_time", *SERIES_KEY]


class HourlyBars(LiveTable):
    """Hourly bars aggregated from the first delivery of each minute candle."""

    def __init__(self, spark: SparkSession, base_dir: str):
        sink = UpsertSink(spark, join_path(base_dir, "bars"), HOURLY_BAR, _BY_TIME)
        super().__init__(base_dir, sink)
        self.ledger = CandleStateStore(spark, base_dir, OHLCV_COLUMNS)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df = hourly_bars(self.ledger.merge(batch_df, batch_id, first_deliveries))
        self.sink.upsert(
            bars_df.withColumn("tf_time", F.timestamp_millis("hour_ms")), batch_id
        )


class DailyGold(LiveTable):
    """Daily bars and returns computed from the latest delivery of each minute candle.

    A correction can lower a high, so each affected day is rebuilt from its candles. The next bar
    is also rewritten, since its return depends on the corrected close.
    """

    # Initial lookback from a micro-batch's first day when searching for preceding bars.
    LOOK_BACK_MS = 7 * DAY_MS

    def __init__(self, spark: SparkSession, base_dir: str):
        sink = UpsertSink(spark, join_path(base_dir, "bars"), GOLD_BAR_SCHEMA, _BY_TIME)
        super().__init__(base_dir, sink)
        self.ledger = CandleStateStore(spark, base_dir, OHLCV_COLUMNS, span_ms=DAY_MS)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = daily_bars(self.ledger.merge(batch_df, batch_id, latest_deliveries))
        bars_df = daily_df.withColumn("tf_time", F.timestamp_millis(midnight_ms("day")))
        with staged(bars_df.select(*BAR_SCHEMA.names), "changed-bars") as changed_df:
            self.sink.upsert(
                recompute_returns(changed_df, self._neighbours(changed_df, batch_id)),
                batch_id,
            )

    def _neighbours(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored bars that include the previous and next bar of each changed bar.

        History beyond the lookback is read only for series that are new or resume after a long gap.
        """
        stored_df = self.sink.read(before_batch=batch_id)
        if batch_id == 0:
            return stored_df
        first_ms = get_min_timestamp_ms(changed_df, F.unix_millis("tf_time"))
        is_recent = F.col("tf_time") >= F.timestamp_millis(
            F.lit(first_ms - self.LOOK_BACK_MS)
        )
        recent_df = stored_df.filter(is_recent)
        first_changes_df = changed_df.groupBy(*SERIES_KEY).agg(
            F.min("tf_time").alias("first_change")
        )
        preceding_df = recent_df.join(first_changes_df, SERIES_KEY).filter(
            F.col("tf_time") < F.col("first_change")
        )
        unmatched_df = first_changes_df.join(preceding_df, SERIES_KEY, "left_anti")
        if unmatched_df.isEmpty():
            return recent_df
        return recent_df.unionByName(
            stored_df.filter(~is_recent).join(unmatched_df, SERIES_KEY, "left_semi")
        )


class MoveAlerts(LiveTable):
    """Alerts for sliding windows where a series' high exceeds its low by more than ``threshold``.

    An alert is retracted if a late candle disqualifies its window, for example with a low of 0.
    """

    WINDOW_MS = 15 * MINUTE_MS
    SLIDE_MS = 5 * MINUTE_MS

    def __init__(self, spark: SparkSession, base_dir: str, threshold: float = 0.01):
        sink = UpsertSink(
            spark, join_path(base_dir, "alerts"), ALERT, ["window_start", *SERIES_KEY]
        )
        super().__init__(base_dir, sink)
        self.ledger = CandleStateStore(spark, base_dir, ["high", "low", "volume"])
        self.threshold = threshold

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # A candle's windows can extend into the previous or next hour.
        starts = self._window_starts()
        bounds = F.array(
            F.array_min(starts), F.array_max(starts) + (self.WINDOW_MS - MINUTE_MS)
        )
        bounds_df = batch_df.select(*SERIES_KEY, F.explode(bounds).alias("timestamp"))
        candles_df = self.ledger.merge(
            batch_df, batch_id, first_deliveries, near=bounds_df
        )
        affected_df = self._windows(candles_df).filter(F.col("micro_batch") == batch_id)

        is_alert = F.coalesce(F.col("move") > self.threshold, F.lit(False))
        prev_alerts_df = self.sink.read(before_batch=batch_id)
        if batch_id > 0:
            cutoff = F.timestamp_millis(
                F.lit(get_min_timestamp_ms(batch_df) - self.WINDOW_MS)
            )
            prev_alerts_df = prev_alerts_df.filter(F.col("window_start") > cutoff)
        retracted_df = affected_df.filter(~is_alert).join(
            prev_alerts_df, self.sink.key, "left_semi"
        )
        self.sink.upsert(affected_df.filter(is_alert), batch_id, deletes=retracted_df)

    def _window_starts(self) -> Column:
        latest_start = floor_ms("timestamp", self.SLIDE_MS)
        return F.array(
            [
                latest_start - offset
                for offset in range(0, self.WINDOW_MS, self.SLIDE_MS)
            ]
        )

    def _windows(self, candles_df: DataFrame) -> DataFrame:
        """Aggregate by slide, then by window, so only partial aggregates are exploded threefold."""
        agg_exprs = [
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
            F.max("micro_batch").alias("micro_batch"),
        ]
        return (
            candles_df.groupBy(
                *SERIES_KEY, floor_ms("timestamp", self.SLIDE_MS).alias("timestamp")
            )
            .agg(*agg_exprs, F.count("*").alias("candles"))
            .withColumn("start_ms", F.explode(self._window_starts()))
            .groupBy(*SERIES_KEY, F.timestamp_millis("start_ms").alias("window_start"))
            .agg(*agg_exprs, F.sum("candles").alias("candles"))
            .withColumn("move", relative_change("high", "low"))
        )
