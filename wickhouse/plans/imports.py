"""Merge exports and archives into bronze. As in every load, a stored candle is never replaced."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.concurrency import run_concurrently
from wickhouse.functions.validation import has_valid_numbers
from wickhouse.operators.candles import require_fields
from wickhouse.plans.inserts import insert_candles
from wickhouse.schemas import (
    CANDLE_SCHEMA,
    CANDLE_KEY,
    EXPORT_REJECT_SCHEMA,
    OHLCV_COLUMNS,
)
from wickhouse.sources.exports import screen_exports
from wickhouse.storage.scratch import materialize, staged
from wickhouse.storage.table import Table

log = logging.getLogger(__name__)


def merge_exports(lines: DataFrame, bronze: Table, rejects: Table) -> DataFrame:
    """Insert the first valid line of each key not in bronze, and log invalid lines to ``rejects``.

    Each candle is stored with its ``line_id``. Returns the number of distinct lines ``offered``,
    ``rejected`` and ``inserted`` per exchange. Writes to both tables are idempotent.
    """
    is_rejected = F.isnotnull("reason")
    with staged(screen_exports(lines), "screened-exports") as screened:
        first_values = [
            F.min_by(name, "line_id").alias(name)
            for name in [*OHLCV_COLUMNS, "line_id"]
        ]
        accepted = screened.filter(~is_rejected)
        deduplicated = (
            accepted.groupBy(*CANDLE_KEY)
            .agg(*first_values)
            .select(*CANDLE_SCHEMA.names, "line_id")
        )
        inserted, _ = run_concurrently(
            lines.sparkSession,
            lambda: insert_candles(deduplicated, bronze, source=accepted).rows,
            lambda: rejects.insert_new(
                screened.filter(is_rejected).select(*EXPORT_REJECT_SCHEMA.names)
            ),
        )
        input_counts = screened.groupBy("exchange").agg(
            F.count("*").alias("offered"), F.count_if(is_rejected).alias("rejected")
        )
        insert_counts = inserted.groupBy("exchange").agg(F.count("*").alias("inserted"))
        report = materialize(
            input_counts.join(insert_counts, "exchange", "left").fillna(0),
            "import-report",
        )
    for counts in report.toLocalIterator():
        log.info("%s: %d offered, %d rejected, %d inserted", *counts)
    return report


def merge_archive(candles: DataFrame, bronze: Table) -> DataFrame:
    """Insert archive candles whose key is not in bronze, valid or not, and return the new rows.

    An archive has no arrival order, so deduplication prefers a valid version, then the one with the
    highest volume, which is the most complete. A null field fails the import.
    """
    priority = F.struct(has_valid_numbers().alias("is_valid"), *reversed(OHLCV_COLUMNS))
    best_versions = (
        require_fields(candles).groupBy(*CANDLE_KEY).agg(F.max(priority).alias("best"))
    )
    deduplicated = best_versions.select(*CANDLE_KEY, "best.*").select(
        *CANDLE_SCHEMA.names
    )
    return insert_candles(deduplicated, bronze, source=candles).rows
