"""Pruned lookups of a batch of candles in a much larger table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import any_of, integer_div
from wickhouse.functions.epochs import HOUR_MS, is_millis
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.specs import BY_CANDLE_DAY
from wickhouse.storage.table import Table

# Each cell is an 8-byte hash, so this bounds the broadcast size regardless of key length.
MAX_BROADCAST_CELLS = 2_000_000

_MAX_PUSHED_RANGES = 16
_BIGINT_RANGE = range(-(2**63), 2**63)


def _build_pushdown_filter(ranges: list[tuple[int, int]]) -> Column:
    """Build a compact raw timestamp predicate that covers all ranges and skips the widest gaps.

    Unlike a filter on a derived date, it can be checked against Parquet row group statistics.
    """
    if not ranges:
        return F.lit(False)
    starts, ends = (sorted(bounds) for bounds in zip(*ranges))
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PUSHED_RANGES - 1]
    )
    lower_bounds = [
        max(starts[0], _BIGINT_RANGE[0]),
        *(start for _, start in widest_gaps),
    ]
    upper_bounds = [*(end for end, _ in widest_gaps), min(ends[-1], _BIGINT_RANGE[-1])]
    return any_of(
        F.col("timestamp").between(lo, hi) for lo, hi in zip(lower_bounds, upper_bounds)
    )


class Footprint:
    """The partitions and cells of a table that a batch of candles affects.

    A cell is a time bucket of ``span_ms`` for one value of the ``by`` columns. The candles need
    not be validated: only their key columns and timestamps are read.

    Attributes:
        table: the table, pruned to the affected partitions.
    """

    def __init__(
        self,
        table: Table,
        candles: DataFrame,
        by: Sequence[str] = SERIES_KEY,
        span_ms: int = HOUR_MS,
    ):
        period = integer_div("timestamp", span_ms) - (
            F.col("timestamp") % span_ms < 0
        ).cast("long")
        self._cell = F.xxhash64(*by, period)
        cell_columns = {
            "partition": (table.spec.partitioning or BY_CANDLE_DAY).value(),
            "is_millis": is_millis(),
            "period": period,
            "cell": self._cell,
        }
        timestamped_df = candles.filter(F.isnotnull("timestamp"))
        self._cells = (
            timestamped_df.withColumns(cell_columns).select(*cell_columns).distinct()
        )
        bounds = F.min("period").alias("first"), F.max("period").alias("last")
        by_partition = self._cells.groupBy("partition", "is_millis")
        stats = by_partition.agg(F.count("*").alias("cells"), *bounds).collect()
        self._size = sum(row.cells for row in stats)
        self._times = _build_pushdown_filter(
            [(row.first * span_ms, (row.last + 1) * span_ms - 1) for row in stats]
        )
        self.table = table.within(row.partition for row in stats)

    def read(self) -> DataFrame:
        """Return the stored rows in the affected cells.

        The timestamp predicate is pushed down, so even scans of unpartitioned tables are pruned.
        If there are few enough cells to broadcast, unrelated rows are dropped without a shuffle.
        """
        cells_df = self._cells.select("cell")
        if self._size <= MAX_BROADCAST_CELLS:
            cells_df = F.broadcast(cells_df)
        stored_df = self.table.read().filter(self._times)
        return stored_df.join(cells_df, self._cell == F.col("cell"), "left_semi")
