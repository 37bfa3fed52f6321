"""A keyed Parquet table that supports streaming upserts."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickhouse.schemas import BOOLEAN, LONG, schema_of
from wickhouse.storage import files

# Assumes fewer than 2^32 micro-batches per stream (over a century at one batch per second).
_MAX_BATCH_BITS = 32


@dataclass(frozen=True)
class UpsertSink:
    """Merge-on-read sink: micro-batches write only changed rows; reads take the latest per key.

    Write cost scales with the size of the change rather than the table, and each batch becomes
    visible atomically. Each directory is named after the batch range it covers. Compaction is
    tiered: every ``merge_every`` directories at one level are merged into one at the next level.
    The few directories a read needs can thus be derived from the batch ID without any listing.

    Compacted directories are sorted by key. Use a time column as the first key column so that
    filters on it can skip most older data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: list[str]
    merge_every: int = 16
    _written: set[range] = field(default_factory=set, init=False, compare=False)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot before a recent micro-batch."""
        ranges = self._cover(
            self._next_batch() if before_batch is None else before_batch
        )
        if not ranges:
            return files.empty_dataframe(self.spark, self.schema)
        return self._newest(ranges).filter(~F.col("deleted")).select(*self.schema.names)

    def upsert(
        self, updates: DataFrame, batch_id: int, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``updates`` and write tombstones for ``deletes``. Replays are idempotent.

        Batch IDs start at 0, and every batch must be written, even if it is empty.
        """

        def add_metadata(df: DataFrame, deleted: bool) -> DataFrame:
            metadata = {
                "micro_batch": F.lit(batch_id).cast("long"),
                "deleted": F.lit(deleted),
            }
            return df.select(*self.schema.names).withColumns(metadata)

        current_range, *compaction_ranges = self._ending_at(batch_id + 1)
        if not self._is_saved(current_range):
            changes = add_metadata(updates, deleted=False)
            if deletes is not None:
                changes = changes.union(add_metadata(deletes, deleted=True))
            self._save(changes, current_range)
        for batch_range in compaction_ranges:
            if not self._is_saved(batch_range):
                size = len(batch_range) // self.merge_every
                source_ranges = [
                    range(start, start + size) for start in batch_range[::size]
                ]
                self._save(self._newest(source_ranges).orderBy(*self.key), batch_range)
        self._expire(batch_id - self.merge_every)

    def superseded(self) -> list[str]:
        """Return directories no longer needed by reads or replays, for a retention job to expire.

        A running stream cleans up its own superseded directories, but not those of earlier runs.
        """
        last_batch = max(self._next_batch() - 1, 0)
        required = self._cover(last_batch)
        bounds = (
            map(int, name.split("-"))
            for name in files.visible_names(self.spark, self.path)
        )
        ranges = (range(first, last + 1) for first, last in bounds)
        return [
            self._folder(r)
            for r in ranges
            if r.stop <= last_batch and r not in required
        ]

    def _folder(self, batch_range: range) -> str:
        return files.join_path(
            self.path, f"{batch_range[0]:010d}-{batch_range[-1]:010d}"
        )

    def _is_saved(self, batch_range: range) -> bool:
        return files.is_saved(self.spark, self._folder(batch_range))

    def _save(self, df: DataFrame, batch_range: range) -> None:
        files.save_table(df, self._folder(batch_range))
        self._written.add(batch_range)

    def _expire(self, before_batch: int) -> None:
        """Delete directories this instance wrote that were compacted before ``before_batch``.

        The cutoff gives in-flight reads time to finish.
        """
        for batch_range in list(self._written):
            compacted_range = self._around(
                batch_range.start, len(batch_range) * self.merge_every
            )
            if compacted_range.stop <= before_batch:
                file_system, dir_path = files.hadoop_path(
                    self.spark, self._folder(batch_range)
                )
                file_system.delete(dir_path, True)
                self._written.remove(batch_range)

    @staticmethod
    def _around(batch_id: int, size: int) -> range:
        start = batch_id - batch_id % size
        return range(start, start + size)

    def _ending_at(self, stop: int) -> Iterator[range]:
        """Yield the batch ranges to write that end at ``stop`` (exclusive), smallest first."""
        size = 1
        while stop % size == 0:
            yield range(stop - size, stop)
            size *= self.merge_every

    def _cover(self, stop: int) -> list[range]:
        """Return the fewest committed batch ranges that cover the first ``stop`` batches."""
        ranges = []
        while stop:
            committed_ranges = list(filter(self._is_saved, self._ending_at(stop)))
            if not committed_ranges:
                raise FileNotFoundError(
                    f"{self.path} does not hold micro-batch {stop - 1}"
                )
            ranges.append(committed_ranges[-1])
            stop = committed_ranges[-1].start
        return ranges

    def _next_batch(self) -> int:
        """Return the next batch ID (the number of committed batches) using exponential search."""
        sizes = [self.merge_every**level for level in range(_MAX_BATCH_BITS)]
        sizes = [size for size in sizes if size < 1 << _MAX_BATCH_BITS]

        def is_missing(batch_id: int) -> bool:
            return not any(
                self._is_saved(self._around(batch_id, size)) for size in sizes
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _newest(self, ranges: list[range]) -> DataFrame:
        schema = schema_of(self.schema, micro_batch=LONG, deleted=BOOLEAN)
        df = self.spark.read.schema(schema).parquet(*map(self._folder, ranges))
        if len(ranges) == 1:
            return df
        agg_exprs = [
            F.max_by(c, "micro_batch").alias(c)
            for c in schema.names
            if c not in self.key
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)
