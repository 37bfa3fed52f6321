"""Parsers that conform exchange history exports (one JSON candle per line) to the candle schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.epochs import epoch_ms
from wickhouse.functions.parsing import (
    finite_or_null,
    parse_integer,
    parse_json_document,
    parse_number,
)
from wickhouse.functions.validation import (
    is_complete,
    is_minute_interval,
    reject_reason,
    starts_on_minute,
)
from wickhouse.operators.deduplication import deduplicate_by_id
from wickhouse.schemas import MINUTE_INTERVAL, OHLCV_COLUMNS, STRING, schema_of

# Abbreviated JSON key that an export may use for each field.
SHORT_NAMES = {
    "timestamp": "t",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "symbol": "s",
    "interval": "i",
}

# Maps exchange interval labels to the warehouse's canonical labels.
INTERVAL_ALIASES = {"1min": MINUTE_INTERVAL}

_LINE = schema_of(**dict.fromkeys([*SHORT_NAMES, *SHORT_NAMES.values()], STRING))


def decode_exports(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id`` and parse each ``line`` into the nine candle columns.

    Unparseable fields are null. Timestamps are converted to milliseconds and labels are normalized.
    """
    record = F.col("record")
    raw_fields = [
        F.coalesce(record[name], record[short_name]).alias(name)
        for name, short_name in SHORT_NAMES.items()
    ]
    return (
        deduplicate_by_id(lines, "line_id")
        .withColumn("record", parse_json_document("line", _LINE))
        .select("line_id", "exchange", "line", *raw_fields)
        .withColumn("timestamp", parse_integer("timestamp"))
        .replace(INTERVAL_ALIASES, subset=["interval"])
        .select(
            "line_id",
            epoch_ms().alias("timestamp"),
            *[parse_number(name).alias(name) for name in OHLCV_COLUMNS],
            F.replace("symbol", F.lit("-"), F.lit("")).alias("symbol"),
            "interval",
            "exchange",
            "line",
        )
    )


def conform_exports(lines: DataFrame) -> DataFrame:
    """Apply :func:`decode_exports` and replace non-finite numbers with null.

    ``complete`` flags rows with all nine columns present; only incomplete rows keep their ``line``.
    """
    return (
        decode_exports(lines)
        .withColumns({name: finite_or_null(name) for name in OHLCV_COLUMNS})
        .withColumn("complete", is_complete())
        .withColumn("line", F.when(~F.col("complete"), F.col("line")))
    )


def screen_exports(lines: DataFrame) -> DataFrame:
    """Apply :func:`decode_exports` and add a rejection ``reason``, which is null for valid rows.

    Only rejected rows keep their ``line``.
    """
    reason = F.coalesce(
        reject_reason(), F.when(is_minute_interval() & ~starts_on_minute(), "off_grid")
    )
    validated = decode_exports(lines).withColumn("reason", reason)
    return validated.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
