"""Optional SparkSession tuning for local mode. The jobs never modify the session config."""

from pyspark.sql import SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_local_session(spark: SparkSession) -> SparkSession:
    """Override Spark's cluster-oriented defaults for local mode and return the session.

    Cluster sessions and settings supplied at startup are left unchanged.
    """
    settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
        # Lets a small load write its many daily partitions in parallel on all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    if is_local_mode(spark):
        startup_conf = spark.sparkContext.getConf()
        for key, value in settings.items():
            if not startup_conf.contains(key):
                spark.conf.set(key, value)
    return spark
