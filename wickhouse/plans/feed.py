"""Load candles that other collectors have already decoded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.concurrency import run_concurrently
from wickhouse.functions.epochs import utc_date
from wickhouse.functions.validation import is_accepted, is_complete, reject_reason
from wickhouse.operators.candles import filter_accepted_deliveries
from wickhouse.operators.deduplication import first_deliveries, latest_deliveries
from wickhouse.plans.inserts import insert_candles
from wickhouse.schemas import CANDLE_SCHEMA, CANDLE_KEY, OHLCV_COLUMNS
from wickhouse.storage.files import save_table
from wickhouse.storage.footprint import Footprint
from wickhouse.storage.scratch import materialize
from wickhouse.storage.table import Table


def split_deliveries(
    feed: DataFrame, valid_path: str, rejects_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return deduplicated tables of valid deliveries and of rejects with a ``reason``."""
    rejected = feed.withColumn("reason", reject_reason("received_ms")).filter(
        F.isnotnull("reason")
    )
    valid, rejects = run_concurrently(
        feed.sparkSession,
        lambda: save_table(filter_accepted_deliveries(feed).distinct(), valid_path),
        lambda: save_table(rejected.distinct(), rejects_path),
    )
    return valid, rejects


def insert_deliveries(feed: DataFrame, bronze: Table) -> DataFrame:
    """Insert the earliest valid delivery of each key not in bronze, and return the new rows."""
    earliest = first_deliveries(filter_accepted_deliveries(feed))
    return insert_candles(
        earliest.select(*CANDLE_SCHEMA.names, "arrival_id"), bronze, source=feed
    ).rows


def load_batches_atomically(
    feed: DataFrame, bronze: Table, failed_batches: Table
) -> DataFrame:
    """Load each batch atomically, and return one row of counts per batch.

    A null in any candle column fails its batch, which is logged and does not prevent other batches
    from inserting the same keys. The rest are stored in a single write, without further validation.
    """
    spark = feed.sparkSession
    deliveries = feed.select(
        "batch_id", "arrival_id", is_complete().alias("complete")
    ).distinct()
    batch_counts = deliveries.groupBy("batch_id").agg(
        F.count("*").alias("offered"),
        F.count_if(~F.col("complete")).alias("incomplete"),
    )
    has_failed = F.col("incomplete") > 0

    def count_and_log_failures() -> DataFrame:
        batches = materialize(batch_counts, "batch-tally")
        failed_batches.insert_new(batches.filter(has_failed))
        return batches

    def commit_batches() -> DataFrame:
        failed_ids = materialize(
            feed.filter(~is_complete()).select("batch_id").distinct(), "failed"
        )
        earliest = first_deliveries(feed.join(failed_ids, "batch_id", "left_anti"))
        return insert_candles(
            earliest.select(*CANDLE_SCHEMA.names, "batch_id"), bronze, source=feed
        ).rows

    batches, inserted = run_concurrently(spark, count_and_log_failures, commit_batches)
    return batches.join(
        inserted.groupBy("batch_id").count(), "batch_id", "left"
    ).select(
        "batch_id",
        F.when(has_failed, "failed").otherwise("committed").alias("status"),
        "offered",
        "incomplete",
        F.zeroifnull("count").alias("inserted"),
    )


def upsert_corrections(feed: DataFrame, bronze: Table) -> DataFrame:
    """Upsert the latest valid delivery of each key into bronze, and return the changed rows.

    ``action`` is ``insert`` or ``update``; an update includes the previous close and volume.
    """
    bronze.recover()
    latest = latest_deliveries(filter_accepted_deliveries(feed))
    stored = (
        Footprint(bronze, feed)
        .read()
        .select(*CANDLE_KEY, F.struct(OHLCV_COLUMNS).alias("old"))
    )
    old_values = F.col("old")
    changes = (
        latest.join(stored, CANDLE_KEY, "left")
        .filter(~old_values.eqNullSafe(F.struct(OHLCV_COLUMNS)))
        .select(
            *CANDLE_SCHEMA.names,
            F.when(old_values.isNull(), "insert").otherwise("update").alias("action"),
            old_values["close"].alias("old_close"),
            old_values["volume"].alias("old_volume"),
        )
    )
    changes = materialize(changes, "corrections")
    bronze.upsert(changes)
    return changes


def count_outcomes(feed: DataFrame, bronze: Table) -> DataFrame:
    """Count row outcomes per exchange and day for a dry run of :func:`insert_deliveries`.

    Rows are pre-aggregated by key and day, so a key has one row per day regardless of duplicates.
    """
    # Null out every key column but exchange for rejected rows, so they collapse when aggregated.
    group_keys = [
        (
            F.col(name) if name == "exchange" else F.when(is_accepted(), F.col(name))
        ).alias(name)
        for name in CANDLE_KEY
    ]
    daily_counts = feed.groupBy(
        *group_keys, utc_date("received_ms").alias("load_date")
    ).agg(F.count("*").alias("copies"), F.min("arrival_id").alias("first_id"))
    stored = (
        Footprint(bronze, feed)
        .read()
        .select(*CANDLE_KEY, F.lit(True).alias("is_stored"))
    )
    is_first = F.col("first_id") == F.min("first_id").over(
        Window.partitionBy(*CANDLE_KEY)
    )
    is_rejected = F.isnull("timestamp")
    is_stored = F.isnotnull("is_stored")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        daily_counts.join(stored, CANDLE_KEY, "left")
        .withColumn("is_inserted", is_first & ~is_rejected & ~is_stored)
        .groupBy("exchange", "load_date")
        .agg(
            F.sum("copies").alias("offered"),
            count_rows_where(is_rejected).alias("rejected"),
            count_rows_where(is_stored).alias("already_stored"),
            F.count_if("is_inserted").alias("inserted"),
        )
        .withColumn(
            "duplicates", F.expr("offered - rejected - already_stored - inserted")
        )
    )
