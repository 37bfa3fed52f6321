"""Batch and streaming readers that load input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickhouse import schemas
from wickhouse.operators.candles import filter_clean_minutes
from wickhouse.storage.files import hadoop_path, join_path

# Schemas of the tables in a dataset directory, each stored as ``<name>.parquet``.
DATASET_TABLES = {
    "raw_ohlc": schemas.CANDLE_SCHEMA,
    "fact_candles": schemas.CANDLE_SCHEMA,
    "dim_epochs": schemas.EPOCH_SCHEMA,
    "payloads": schemas.PAYLOAD_SCHEMA,
    "candle_feed": schemas.DELIVERY_SCHEMA,
    "candle_exports": schemas.EXPORT_LINE_SCHEMA,
    "markets": schemas.MARKET_SCHEMA,
    "stored_bars": schemas.STORED_BAR_SCHEMA,
}

# Reader options per file format. A malformed landing file fails the job instead of dropping rows.
FILE_FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory of Parquet, JSON Lines or CSV with a header."""
    reader = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**FILE_FORMATS[file_format])
    )
    return reader.load(path).select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read existing and newly arriving files at ``path`` as a stream.

    Each micro-batch reads all pending files, and the jobs order its rows by ID. Spark can only
    split a backlog by file modification time, which does not reflect that order after a copy.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    # By default Spark skips files over a week older than the newest, which can affect copied files.
    reader = reader.options(**FILE_FORMATS[file_format], maxFileAge="36500d", **options)
    file_system, location = hadoop_path(spark, path)
    if file_system.isFile(location):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path).select(*schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory."""
    return read_files(spark, table_path(data_dir, name), DATASET_TABLES[name])


def repartition_single_file(df: DataFrame, path: str, id_column: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``path`` is one file read by one task.

    The shuffle pays off when rows are expensive to process. Larger tables keep their input splits.
    """
    file_system, location = hadoop_path(df.sparkSession, path)
    status = file_system.getFileStatus(location)
    if status.isFile() and status.getLen() < _ROW_GROUP_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, id_column
        )
    return df


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's raw response payloads, partitioned for parallel parsing."""
    payloads = read_table(spark, data_dir, "payloads")
    return repartition_single_file(
        payloads, table_path(data_dir, "payloads"), "batch_id"
    )


def read_clean_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean minute candles from a dataset's bronze table."""
    return filter_clean_minutes(read_table(spark, data_dir, "raw_ohlc"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory as a stream."""
    return stream_files(spark, table_path(data_dir, name), DATASET_TABLES[name])
