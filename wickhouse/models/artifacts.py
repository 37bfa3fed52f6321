"""Save and load fitted parameters and scores as small, portable Parquet tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickhouse.storage.files import save_table


def save_rows(
    spark: SparkSession,
    rows: Sequence[Mapping[str, object]],
    schema: StructType,
    path: str,
) -> DataFrame:
    """Write a small set of driver-side rows to a single file and return the saved table."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return save_table(spark.createDataFrame(table, schema).coalesce(1), path)


def load_rows(spark: SparkSession, schema: StructType, path: str) -> list[dict]:
    """Load the rows written by :func:`save_rows` as dictionaries."""
    return [row.asDict() for row in spark.read.schema(schema).parquet(path).collect()]
