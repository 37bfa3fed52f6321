"""Helpers for joining annotations back to their source rows, regardless of any extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.storage.scratch import materialize


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a key that identifies a document even if its id is null or shared with another text.

    Duplicate rows have the same key, so they get the same annotations.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row_key")


def with_index_in_group(df: DataFrame, group_col: str, index_col: str) -> DataFrame:
    """Add ``index_col``, a zero-based row index within each value of ``group_col``.

    To avoid sending a whole group to one task, rows are numbered within each input partition and
    offset by the group's count in earlier partitions. The rows are materialized first so that
    partition ids stay stable across retries.
    """
    partition_col = unused_column_name(df, "part")
    offset_col = unused_column_name(df, "earlier")
    materialized_df = materialize(
        df.withColumn(partition_col, F.spark_partition_id()), "copies"
    )
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(partition_col)
    )
    partitions_df = materialized_df.groupBy(group_col, partition_col).count()
    partitions_df = partitions_df.select(
        group_col, partition_col, (running_count - F.col("count")).alias(offset_col)
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(group_col, partition_col).orderBy(offset_col)
        )
        - 1
    )
    indexed_df = materialized_df.join(
        partitions_df, [group_col, partition_col]
    ).withColumn(index_col, F.col(offset_col) + local_index)
    return indexed_df.drop(partition_col, offset_col)


def join_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join annotations to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the annotation as a struct, which is null for unmatched documents.
    ``annotations_df`` must have at most one row per ``row_key``. The id is shuffled only as part of
    that key, so calls in one query that need just the text and optionally the id reuse a single
    shuffle of the texts.
    """
    key_col = unused_column_name(docs, "row_key")
    annotation_col = unused_column_name(docs, "found")
    packed_df = annotations_df.select(F.struct("*").alias(annotation_col))
    joined_df = docs.withColumn(key_col, row_key()).join(
        packed_df, F.col(key_col) == F.col(annotation_col).row_key, how
    )
    doc_id = F.col(key_col).doc_id.cast(docs.select("doc_id").schema[0].dataType)
    return (
        joined_df.withColumn("doc_id", doc_id)
        .withColumns(build_columns(F.col(annotation_col)))
        .drop(key_col, annotation_col)
    )
