"""Streaming tables that monitor the feed: open gaps, per-series status and exchange spreads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickhouse.concurrency import run_concurrently
from wickhouse.functions.arithmetic import relative_change
from wickhouse.functions.arrays import count_leading
from wickhouse.functions.epochs import HOUR_MS, MINUTE_MS, minutes_spanned
from wickhouse.operators.bars import series_window
from wickhouse.operators.deduplication import first_deliveries
from wickhouse.operators.presence import find_gaps, hourly_presence
from wickhouse.operators.timeblocks import preceding_frame, cumulative_frame
from wickhouse.plans.inserts import insert_candles
from wickhouse.schemas import (
    DOUBLE,
    LONG,
    MINUTE_KEY,
    SERIES_KEY,
    SERIES_SCHEMA,
    STRING,
    schema_of,
)
from wickhouse.storage.files import join_path
from wickhouse.storage.scratch import staged
from wickhouse.storage.specs import BY_RAW_TIMESTAMP_DAY
from wickhouse.storage.table import Table, TableSpec
from wickhouse.streaming.live import CandleStateStore, LiveTable, get_min_timestamp_ms
from wickhouse.streaming.sink import UpsertSink

GAP = schema_of(SERIES_SCHEMA, gap_start=LONG, gap_end=LONG, missing=LONG)
SPAN = schema_of(SERIES_SCHEMA, first_ms=LONG, last_ms=LONG)
STATUS = schema_of(
    SERIES_SCHEMA,
    candles=LONG,
    mark=LONG,
    last_close=DOUBLE,
    redelivered=LONG,
    late_candles=LONG,
    max_lag_ms=LONG,
)
MATCH = schema_of(
    symbol=STRING,
    timestamp=LONG,
    binance_close=DOUBLE,
    kucoin_close=DOUBLE,
    spread=DOUBLE,
    matched_ms=LONG,
)

# Sentinel for the unbounded intervals before a series' first minute and after its last.
_UNBOUNDED_MS = 1 << 62


class OpenGaps(LiveTable):
    """Intervals of consecutive minutes that are still missing from each series.

    No candles are kept as state. A minute remains missing if it was missing before and is also
    absent from the micro-batch, so the new gaps are the intersection of two interval sets.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        sink = UpsertSink(
            spark, join_path(base_dir, "gaps"), GAP, ["gap_end", *SERIES_KEY]
        )
        super().__init__(base_dir, sink)
        self.spans = UpsertSink(spark, join_path(base_dir, "spans"), SPAN, SERIES_KEY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(hourly_presence(batch_df, SERIES_KEY), "presence") as presence_df:
            batch_spans_df = self._outer_span(presence_df)
            batch_series_df = batch_spans_df.select(*SERIES_KEY)
            prev_spans_df = batch_series_df.join(
                self.spans.read(before_batch=batch_id), SERIES_KEY, "left"
            )
            prev_gaps_df = self.sink.read(before_batch=batch_id).join(
                batch_series_df, SERIES_KEY, "left_semi"
            )
            if batch_id > 0:
                # Gaps that end before the micro-batch's first minute are unaffected.
                prev_gaps_df = prev_gaps_df.filter(
                    F.col("gap_end") >= get_min_timestamp_ms(presence_df, "first_ms")
                )
            batch_missing_df = self._absences(
                find_gaps(presence_df, SERIES_KEY), batch_spans_df
            )
            gaps_df = self._overlaps(
                batch_missing_df.union(self._absences(prev_gaps_df, prev_spans_df))
            )

            changed_df = gaps_df.join(
                prev_gaps_df, [*self.sink.key, "gap_start"], "left_anti"
            )
            closed_df = prev_gaps_df.join(gaps_df, self.sink.key, "left_anti")
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.sink.upsert(changed_df, batch_id, deletes=closed_df),
                lambda: self.spans.upsert(
                    self._outer_span(batch_spans_df.union(prev_spans_df)), batch_id
                ),
            )

    @staticmethod
    def _outer_span(spans_df: DataFrame) -> DataFrame:
        bounds = F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
        return spans_df.groupBy(*SERIES_KEY).agg(*bounds)

    @staticmethod
    def _absences(gaps_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        """Return the gaps plus the intervals outside each span (all time if the span is null)."""

        def make_interval(start: Column, end: Column) -> Column:
            return F.struct(start.alias("gap_start"), end.alias("gap_end"))

        min_ms = F.lit(-_UNBOUNDED_MS)
        max_ms = F.lit(_UNBOUNDED_MS)
        outside_span = F.array(
            make_interval(min_ms, F.col("first_ms") - MINUTE_MS),
            make_interval(F.col("last_ms") + MINUTE_MS, max_ms),
        )
        intervals = F.when(
            F.isnull("first_ms"), F.array(make_interval(min_ms, max_ms))
        ).otherwise(outside_span)
        return gaps_df.drop("missing").unionByName(
            spans_df.select(*SERIES_KEY, F.inline(intervals))
        )

    @staticmethod
    def _overlaps(intervals_df: DataFrame) -> DataFrame:
        """Intersect two unioned interval sets. Intervals within each set must not overlap."""
        start = F.col("gap_start")
        max_prev_end = F.col("reach")
        return (
            intervals_df.withColumn(
                "reach", F.max("gap_end").over(preceding_frame(series_window(start)))
            )
            .filter(max_prev_end >= start)
            .select(
                *SERIES_KEY, start, F.least("gap_end", max_prev_end).alias("gap_end")
            )
            .filter((start > -_UNBOUNDED_MS) & (F.col("gap_end") < _UNBOUNDED_MS))
            .withColumn("missing", minutes_spanned(start, "gap_end"))
        )


class SeriesStatus(LiveTable):
    """Per-series high watermark, latest close, and counts of redelivered and late candles.

    A candle's lag is how far it is behind the latest candle that arrived before it. Lag metrics
    require the feed to be read in ``arrival_id`` order; all other columns are order-independent.
    """

    LATE_AFTER_MS = HOUR_MS

    # A micro-batch may be a large backlog, so it is split into this many arrival_id quantile buckets.
    ARRIVAL_RANGES = 64

    def __init__(self, spark: SparkSession, base_dir: str):
        sink = UpsertSink(spark, join_path(base_dir, "status"), STATUS, SERIES_KEY)
        super().__init__(base_dir, sink)
        self.ledger = CandleStateStore(spark, base_dir, ["close"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = batch_df.select(*MINUTE_KEY, "arrival_id", "close").distinct()
        appended_df, state_df = self.ledger.record(distinct_df, batch_id)
        prev_status_df = self.sink.read(before_batch=batch_id)
        delivery_counts_df = (
            appended_df.join(state_df, "arrival_id", "left_anti")
            .groupBy(*SERIES_KEY)
            .count()
        )
        new_candles_df = first_deliveries(appended_df, MINUTE_KEY).join(
            state_df, MINUTE_KEY, "left_anti"
        )
        batch_status_df = (
            self._with_lag(new_candles_df, appended_df, prev_status_df)
            .groupBy(*SERIES_KEY)
            .agg(
                F.count("*").alias("candles"),
                F.max("timestamp").alias("mark"),
                F.max_by("close", "timestamp").alias("last_close"),
                F.count_if(F.col("lag_ms") > self.LATE_AFTER_MS).alias("late_candles"),
                F.max("lag_ms").alias("max_lag_ms"),
            )
            .join(delivery_counts_df, SERIES_KEY, "right")
            .withColumn("redelivered", F.col("count") - F.zeroifnull("candles"))
            .drop("count")
        )
        combined_df = batch_status_df.unionByName(
            prev_status_df.join(delivery_counts_df, SERIES_KEY, "left_semi")
        )
        status_df = combined_df.groupBy(*SERIES_KEY).agg(
            *[
                F.sum(name).alias(name)
                for name in ["candles", "redelivered", "late_candles"]
            ],
            *[F.max(name).alias(name) for name in ["mark", "max_lag_ms"]],
            F.max_by("last_close", "mark").alias("last_close"),
        )
        self.sink.upsert(status_df, batch_id)

    def _with_lag(
        self, candles_df: DataFrame, batch_df: DataFrame, prev_status_df: DataFrame
    ) -> DataFrame:
        """Add ``lag_ms`` from the running max timestamp over prior status and arrival buckets."""
        quantiles = [i / self.ARRIVAL_RANGES for i in range(self.ARRIVAL_RANGES)]
        bounds = batch_df.agg(F.percentile_approx("arrival_id", quantiles)).first()[
            0
        ] or [0]
        arrival_bucket = count_leading(
            F.lit(bounds), lambda bound: bound <= F.col("arrival_id")
        )
        bucket_key = [*SERIES_KEY, "arrivals"]
        preceding_max_df = (
            batch_df.groupBy(*SERIES_KEY, arrival_bucket.alias("arrivals"))
            .agg(F.max("timestamp").alias("newest"))
            .join(prev_status_df.select(*SERIES_KEY, "mark"), SERIES_KEY, "left")
            .withColumn(
                "newest",
                F.max("newest").over(preceding_frame(series_window("arrivals"))),
            )
        )
        running_max = F.max("timestamp").over(
            cumulative_frame(Window.partitionBy(*bucket_key).orderBy("arrival_id"))
        )
        return (
            candles_df.withColumn("arrivals", arrival_bucket)
            .withColumn("newest_in_range", running_max)
            .join(preceding_max_df, bucket_key)
            .withColumn(
                "lag_ms", F.expr("greatest(mark, newest, newest_in_range) - timestamp")
            )
        )


class ExchangeSpread(LiveTable):
    """Per-minute Binance/KuCoin spreads, each appended once when both candles have arrived."""

    EXCHANGES = ("binance", "kucoin")

    def __init__(self, spark: SparkSession, base_dir: str):
        spec = TableSpec(MATCH, ["symbol", "timestamp"], BY_RAW_TIMESTAMP_DAY)
        sink = Table(spark, join_path(base_dir, "matches"), spec)
        super().__init__(base_dir, sink)
        self.ledger = CandleStateStore(
            spark, base_dir, ["close", "received_ms"], by=["symbol"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        exchange = F.col("exchange")
        close_exprs = [
            F.max(F.when(exchange == name, F.col("close"))).alias(f"{name}_close")
            for name in self.EXCHANGES
        ]
        quotes_df = batch_df.filter(exchange.isin(*self.EXCHANGES))
        matches_df = (
            self.ledger.merge(quotes_df, batch_id, first_deliveries)
            .groupBy("symbol", "timestamp")
            .agg(
                *close_exprs,
                F.max("received_ms").alias("matched_ms"),
                ((F.count("*") == 2) & (F.max("micro_batch") == batch_id)).alias(
                    "is_new_match"
                ),
            )
            .filter("is_new_match")
            .withColumn("spread", relative_change("kucoin_close", "binance_close"))
        )
        insert_candles(matches_df.select(*MATCH.names), self.sink, source=quotes_df)
