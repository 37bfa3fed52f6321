"""A keyed Parquet table with idempotent writes.

Parquet has no constraints, so key uniqueness is enforced by the write logic. This assumes a
single writer per table at a time.
"""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wickhouse.schemas import schema_of
from wickhouse.storage import files

log = logging.getLogger(__name__)

LOAD_ID = "load_id"

_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class Partitioning:
    """A date partition column: its name and the expression that derives it from each row."""

    name: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    ``defaults`` provides values for columns that are missing from older files.
    """

    schema: StructType
    key: list[str]
    partitioning: Partitioning | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class AppendResult:
    """The result of an append: the stored ``rows``, the row count and conditional ``counts``."""

    rows: DataFrame
    inserted: int
    counts: dict[str, int]


@dataclass(frozen=True, eq=False)
class Table:
    """A table defined by ``spec`` and stored at ``path``. An unwritten table reads as empty.

    ``history`` holds initial rows that are read in place, so an existing archive can be adopted
    without copying it. They are read-only; a row written to the table takes precedence over the
    history row with the same key. Writes refresh the catalog entry ``name``, if it exists.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    name: str | None = None
    history: DataFrame | None = None
    only: frozenset[date] | None = None

    def is_new(self) -> bool:
        """Return whether the table has neither history nor files, without running a Spark job."""
        return self.history is None and not files.visible_names(self.spark, self.path)

    def moved_to(self, path: str) -> Table:
        """Return this table pointed at ``path``, unpartitioned if that path has a flat layout."""
        is_flat = any("=" not in name for name in files.visible_names(self.spark, path))
        spec = replace(self.spec, partitioning=None) if is_flat else self.spec
        return replace(self, path=path, spec=spec)

    def partitions(self) -> list[date]:
        """List the dates of the table's partition directories, oldest first."""
        if self.spec.partitioning is None:
            return []
        prefix = f"{self.spec.partitioning.name}="
        names = files.visible_names(self.spark, self.path)
        return sorted(date.fromisoformat(name.removeprefix(prefix)) for name in names)

    def within(self, partitions: Iterable[date]) -> Table:
        """Return this table with reads and listings pruned to ``partitions``, if partitioned."""
        return (
            replace(self, only=frozenset(partitions))
            if self.spec.partitioning
            else self
        )

    def covering(self, df: DataFrame) -> Table:
        """Return this table with reads pruned to the partitions present in ``df``."""
        if self.spec.partitioning is None or self.is_new():
            return self
        affected_partitions = (
            df.select(self.spec.partitioning.value()).distinct().collect()
        )
        return self.within(partition for (partition,) in affected_partitions)

    def read(self, **lineage: DataType) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in the result.

        ``lineage`` specifies extra columns to read, which are null for rows stored without them.
        """
        stored_df = self._read_own(schema_of(self.spec.schema, **lineage))
        if self.spec.defaults:
            stored_df = stored_df.fillna(dict(self.spec.defaults))
        if self.history is None or self.only == frozenset():
            return stored_df
        history_df = self.history
        if self.only is not None:
            name = self.spec.partitioning.name
            dates = ", ".join(f"DATE '{d}'" for d in self.only)
            with_partition_df = history_df.withColumn(
                name, self.spec.partitioning.value()
            )
            history_df = with_partition_df.filter(f"`{name}` IN ({dates})").drop(name)
        history_only_df = history_df.join(stored_df, self.spec.key, "left_anti")
        return stored_df.unionByName(history_only_df, allowMissingColumns=True)

    def append(
        self,
        df: DataFrame,
        *,
        gather: bool = True,
        count: Mapping[str, Column] | None = None,
    ) -> AppendResult:
        """Append rows whose keys are known to be new, and return them as read from the new files.

        Rows are tagged with a ``load_id``. It and any other columns outside the schema are stored
        as lineage, which :meth:`read` omits by default. Pass ``gather=False`` to skip the shuffle
        if rows are already clustered by partition. ``count`` maps names to conditions to count.
        """
        load_id = time.time_ns()
        tagged_df = (self.gathered(df) if gather else df).withColumn(
            LOAD_ID, F.lit(load_id)
        )
        count = count or {}
        (inserted, *counts), partitions = self._write(
            tagged_df, "append", count.values()
        )
        log.info("%s gained %d rows", self.path, inserted)
        stored_df = self.within(partitions)._read_own(tagged_df.schema)
        appended_df = stored_df.filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)
        return AppendResult(appended_df, inserted, dict(zip(count, counts)))

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Append and return the rows whose keys are not in the table. Expects one row per key."""
        target = self.covering(df)
        new_df = df.join(target.read(), self.spec.key, "left_anti")
        return target.append(new_df.select(*df.columns)).rows

    def overwrite(self, df: DataFrame) -> set[date]:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        A partition is swapped only after all new files are written, so a failed job leaves it
        unchanged. Unlike appended files, these are sorted by key. Returns the partitions written.
        """
        partitioning = self.spec.partitioning
        files.require_table_folder(
            self.spark, self.path, partitioning and partitioning.name
        )
        _, partitions = self._write(
            self.gathered(df.select(*self.spec.schema.names)), "overwrite"
        )
        return partitions

    def replace_all(self, df: DataFrame) -> None:
        """Like :meth:`overwrite`, but also truncate the partitions absent from ``df``."""
        written_partitions = self.overwrite(df)
        for partition in set(self.partitions()) - written_partitions:
            empty_df = files.empty_dataframe(self.spark, self.spec.schema)
            files.save_table(empty_df, self._folder(partition))
            self._refresh_catalog()

    def rewrite(self, df: DataFrame) -> None:
        """Like :meth:`overwrite`, for rows whose only copy is in the partitions being replaced.

        The rows are fully staged before any partition is swapped, so :meth:`recover` can complete
        an interrupted rewrite.
        """
        if not self._own_folders():
            self.overwrite(df)
            return
        staging_path = files.join_path(
            self.side_folder("rewrites"), str(time.time_ns())
        )
        files.save_table(df, staging_path)
        self._swap_in(staging_path)
        file_system, fs_path = files.hadoop_path(self.spark, staging_path)
        file_system.delete(fs_path, True)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, rewriting only the affected partitions. Expects one row per key."""
        df = df.select(*self.spec.schema.names)
        target = self.covering(df) if self._own_folders() else self
        if target._own_folders():
            unchanged_df = target._read_own(self.spec.schema).join(
                df, self.spec.key, "left_anti"
            )
            target.rewrite(df.unionByName(unchanged_df))
        else:
            self._write(self.gathered(df), "append")

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite`. Writers call this before reading the table."""
        rewrites_dir = self.side_folder("rewrites")
        for name in sorted(files.visible_names(self.spark, rewrites_dir)):
            staging_path = files.join_path(rewrites_dir, name)
            is_applied = files.exists(
                self.spark, files.join_path(staging_path, _APPLIED_MARKER)
            )
            if files.is_saved(self.spark, staging_path) and not is_applied:
                self._swap_in(staging_path)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to produce few, evenly sized files, splitting large partitions."""
        partitioning = self.spec.partitioning
        if partitioning is None:
            return df.hint("rebalance")
        with_partition_df = df.withColumn(partitioning.name, partitioning.value())
        return with_partition_df.hint("rebalance", partitioning.name).drop(
            partitioning.name
        )

    def side_folder(self, suffix: str) -> str:
        """Return a sibling directory path, since an overwrite would delete a subdirectory."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{name}_{suffix}"

    def _swap_in(self, staging_path: str) -> None:
        self.overwrite(self.spark.read.schema(self.spec.schema).parquet(staging_path))
        files.touch(self.spark, files.join_path(staging_path, _APPLIED_MARKER))

    def _own_folders(self) -> list[str]:
        if self.only is None:
            return [self.path] if files.visible_names(self.spark, self.path) else []
        return sorted(map(self._folder, self.only.intersection(self.partitions())))

    def _folder(self, partition: date) -> str:
        return files.join_path(self.path, f"{self.spec.partitioning.name}={partition}")

    def _read_own(self, schema: StructType) -> DataFrame:
        paths = self._own_folders()
        if not paths:
            return files.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _write(
        self, df: DataFrame, mode: str, conditions: Iterable[Column] = ()
    ) -> tuple[list[int], set[date]]:
        """Write ``df``; return the observed total and per-condition counts, and partition dates."""
        partition_by = []
        dates = F.array()
        observation = Observation()
        if partitioning := self.spec.partitioning:
            df = df.withColumn(partitioning.name, partitioning.value())
            partition_by = [partitioning.name]
            dates = F.collect_set(partitioning.name)
        dates_metric = F.array_join(dates.cast("array<string>"), " ").alias("dates")
        counts = [F.count("*"), *map(F.count_if, conditions)]
        count_metrics = {f"count_{i}": count for i, count in enumerate(counts)}
        df = df.observe(
            observation,
            dates_metric,
            *(count.alias(name) for name, count in count_metrics.items()),
        )
        if mode == "overwrite":
            df = df.sortWithinPartitions(*partition_by, *self.spec.key)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # Spark writes share one attempt directory, so a commit would include a killed write's files.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*partition_by).parquet(self.path)
        self._refresh_catalog()
        metrics = observation.get
        return [metrics[name] for name in count_metrics], set(
            map(date.fromisoformat, metrics["dates"].split())
        )

    def _refresh_catalog(self) -> None:
        if self.name and self.spark.catalog.tableExists(self.name):
            if self.spec.partitioning:
                self.spark.catalog.recoverPartitions(self.name)
            self.spark.catalog.refreshTable(self.name)
