"""Keys and partitioning of the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse import schemas
from wickhouse.functions.epochs import bar_start_ms, epoch_ms, utc_date
from wickhouse.schemas import BAR_KEY, CANDLE_KEY
from wickhouse.storage.table import Partitioning, TableSpec

# 0001-01-01 and 9999-12-31, the date range that a partition directory name can represent.
_MIN_PARTITION_MS = -62_135_596_800_000
_MAX_PARTITION_MS = 253_402_214_400_000


def _partition_date(ms: Column) -> Column:
    """Return the UTC date, clamped so that out-of-range timestamps still map to a partition."""
    return utc_date(
        F.least(F.greatest(ms, F.lit(_MIN_PARTITION_MS)), F.lit(_MAX_PARTITION_MS))
    )


def _partition_month(ms: Column) -> Column:
    return F.trunc(_partition_date(ms), "month")


def _bar_month_partitioning(zone: str | None) -> Partitioning:
    return Partitioning("month", lambda: _partition_month(bar_start_ms(zone)))


@dataclass(frozen=True)
class BarSpec(TableSpec):
    """Spec for a table of bars aligned to the time zone ``zone``, or to UTC if it is None."""

    zone: str | None = None


def bars(zone: str | None) -> BarSpec:
    """Return a bar spec partitioned by start month, so a refresh can skip unaffected months."""
    schema = schemas.BAR_SCHEMA if zone is None else schemas.LOCAL_BAR_SCHEMA
    return BarSpec(schema, BAR_KEY, _bar_month_partitioning(zone), zone=zone)


# Stored candle timestamps may be in seconds, whereas feed timestamps are always in milliseconds.
BY_RAW_TIMESTAMP_DAY = Partitioning("day", lambda: _partition_date(F.col("timestamp")))
BY_CANDLE_DAY = Partitioning("day", lambda: _partition_date(epoch_ms()))
BY_CANDLE_MONTH = Partitioning("month", lambda: _partition_month(epoch_ms()))
BY_ARRIVAL_MONTH = Partitioning("month", lambda: _partition_month(F.col("received_ms")))

CANDLES = TableSpec(schemas.CANDLE_SCHEMA, CANDLE_KEY, BY_CANDLE_DAY)
CANDLE_REJECTS = TableSpec(schemas.CANDLE_REJECT_SCHEMA, CANDLE_KEY, BY_CANDLE_MONTH)
PAYLOAD_REJECTS = TableSpec(
    schemas.PAYLOAD_REJECT_SCHEMA, ["batch_id", "pos"], BY_ARRIVAL_MONTH
)
EXPORT_REJECTS = TableSpec(schemas.EXPORT_REJECT_SCHEMA, ["line_id", "exchange"])
EPOCH_REJECTS = TableSpec(schemas.EPOCH_REJECT_SCHEMA, ["epoch"])
FAILED_BATCHES = TableSpec(
    schemas.schema_of(
        batch_id=schemas.LONG, offered=schemas.LONG, incomplete=schemas.LONG
    ),
    ["batch_id"],
)

# Files written before the zone flags were added lack those columns, which default to false.
DIM_TIME = TableSpec(
    schemas.DIM_TIME_SCHEMA,
    ["epoch"],
    defaults=dict.fromkeys(schemas.ZONE_FLAGS_SCHEMA.names, False),
)
DIM_TIME_WITHOUT_FLAGS = TableSpec(schemas.CALENDAR_SCHEMA, ["epoch"])

DAILY_GOLD = TableSpec(schemas.GOLD_BAR_SCHEMA, BAR_KEY, _bar_month_partitioning(None))
