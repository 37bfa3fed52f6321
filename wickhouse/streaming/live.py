"""Base class and state store for streaming tables built from the candle feed.

A candle may arrive months late and must still be processed. No watermark allows for that, and
without one the executors' state store grows unbounded. State is therefore kept in Parquet, and
each micro-batch reads back only the part that it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickhouse.functions.arithmetic import ColumnOrName
from wickhouse.functions.epochs import HOUR_MS
from wickhouse.operators.candles import filter_accepted_minutes
from wickhouse.schemas import DELIVERY_SCHEMA, LONG, MINUTE_KEY, SERIES_KEY, schema_of
from wickhouse.storage.files import join_path
from wickhouse.storage.footprint import Footprint
from wickhouse.storage.specs import BY_RAW_TIMESTAMP_DAY
from wickhouse.storage.table import Table, TableSpec
from wickhouse.streaming.runner import run_stream
from wickhouse.streaming.sink import UpsertSink

DeduplicateFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def get_min_timestamp_ms(
    df: DataFrame, timestamp_col: ColumnOrName = "timestamp"
) -> int:
    """Return the minimum timestamp as a constant for scan pruning, or 0 if ``df`` is empty."""
    return df.agg(F.zeroifnull(F.min(timestamp_col))).first()[0]


class LiveTable(ABC):
    """A table updated from the feed, with its data, state and checkpoint under ``base_dir``."""

    def __init__(self, base_dir: str, sink: UpsertSink | Table):
        self.folder = base_dir
        self.sink = sink

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of accepted deliveries. Must be idempotent."""

    def follow(self, feed_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Consume a stream's valid, closed minute candles, resuming from the checkpoint."""
        run_stream(
            filter_accepted_minutes(feed_df),
            self.update,
            join_path(self.folder, "checkpoint"),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        return self.sink.read()


class CandleStateStore:
    """Store of a streaming table's processed deliveries, each tagged with its ``micro_batch``.

    Rows are partitioned by candle day and looked up by cell: a time bucket of ``span_ms`` for one
    value of the ``by`` columns. A cell must contain all the input that one output row depends on.
    """

    # Each micro-batch adds small files, so every Nth also compacts the day partitions it affects.
    COMPACT_EVERY = 256

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        columns: Sequence[str],
        by: Sequence[str] = SERIES_KEY,
        span_ms: int = HOUR_MS,
    ):
        self._columns = [*MINUTE_KEY, "arrival_id", *columns]
        self._by, self._span_ms = by, span_ms
        schema = schema_of(
            StructType([DELIVERY_SCHEMA[name] for name in self._columns]),
            micro_batch=LONG,
        )
        spec = TableSpec(schema, ["arrival_id"], BY_RAW_TIMESTAMP_DAY)
        self._table = Table(spark, join_path(base_dir, "ledger"), spec)

    def record(
        self, batch_df: DataFrame, batch_id: int, near: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Append a micro-batch and return its stored rows and the prior state of affected cells.

        ``near`` overrides the timestamps used for the state lookup. A replayed micro-batch is
        stored twice, which is harmless because rows are always deduplicated or matched by key.
        """
        micro_batch = F.lit(batch_id).cast("long")
        tagged_df = batch_df.select(*self._columns, micro_batch.alias("micro_batch"))
        self._table.recover()
        if self._table.is_new():
            state_df = self._table.read()
            return self._table.append(tagged_df).rows, state_df
        near = batch_df if near is None else near
        footprint = Footprint(self._table, near, self._by, self._span_ms)
        if batch_id % self.COMPACT_EVERY == 0:
            footprint.table.rewrite(footprint.table.read())
        state_df = footprint.read().filter(F.col("micro_batch") < micro_batch)
        return footprint.table.append(tagged_df).rows, state_df

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        deduplicate: DeduplicateFn,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Append a micro-batch and return the affected cells' rows, deduplicated per minute."""
        appended_df, state_df = self.record(
            deduplicate(batch_df, MINUTE_KEY), batch_id, near
        )
        return (
            appended_df
            if batch_id == 0
            else deduplicate(appended_df.unionByName(state_df), MINUTE_KEY)
        )
