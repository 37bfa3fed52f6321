"""File helpers built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"


def join_path(base_path: str, *names: str) -> str:
    """Append path segments to ``base_path``, which may be a URI."""
    return "/".join([base_path.rstrip("/"), *names])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, location = hadoop_path(spark, path)
    file_system.createNewFile(location)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, location = hadoop_path(spark, path)
    file_system.mkdirs(location)


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """List the directory entries that Spark would read as data; empty if ``path`` is missing."""
    file_system, location = hadoop_path(spark, path)
    if not file_system.exists(location):
        return []
    names = [status.getPath().getName() for status in file_system.listStatus(location)]
    return [name for name in names if not name.startswith(("_", "."))]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def require_table_folder(
    spark: SparkSession, path: str, partition: str | None = None
) -> None:
    """Raise if ``path`` contains anything but Spark output, to prevent an accidental overwrite."""
    allowed_prefixes = (f"{partition}=",) if partition else ("part-",)
    for name in visible_names(spark, path):
        if not name.startswith(allowed_prefixes):
            raise ValueError(
                f"refusing to overwrite {path}: {name!r} is not part of such a table"
            )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    require_table_folder(spark, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`save_table` completed at ``path``, based on its success marker."""
    return exists(spark, join_path(path, _SUCCESS_MARKER))
