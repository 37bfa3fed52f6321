"""Explicit schemas and column groups. The library's readers never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SERIES_KEY = ["symbol", "exchange"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]

# Series columns come first: candles arrive clustered by series, so sorting on these keys is cheap.
CANDLE_KEY = [*SERIES_KEY, "timestamp", "interval"]
MINUTE_KEY = [*SERIES_KEY, "timestamp"]
BAR_KEY = [*SERIES_KEY, "tf_time"]

# The candle key in table column order.
CANDLE_KEY_COLUMNS = ["timestamp", "symbol", "interval", "exchange"]

MINUTE_INTERVAL = "1m"


def schema_of(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


SERIES_SCHEMA = schema_of(symbol=STRING, exchange=STRING)
OHLCV_SCHEMA = schema_of(
    open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=DOUBLE
)

CANDLE_SCHEMA = schema_of(
    schema_of(timestamp=LONG),
    OHLCV_SCHEMA,
    symbol=STRING,
    interval=STRING,
    exchange=STRING,
)
DELIVERY_SCHEMA = schema_of(
    schema_of(arrival_id=LONG, batch_id=LONG, received_ms=LONG), CANDLE_SCHEMA
)
PAYLOAD_SCHEMA = schema_of(
    batch_id=LONG, exchange=STRING, symbol=STRING, received_ms=LONG, body=STRING
)
EXPORT_LINE_SCHEMA = schema_of(line_id=LONG, exchange=STRING, line=STRING)
MARKET_SCHEMA = schema_of(SERIES_SCHEMA, base_asset=STRING, quote_asset=STRING)
EPOCH_SCHEMA = schema_of(epoch=LONG)

PAYLOAD_REJECT_SCHEMA = schema_of(
    batch_id=LONG,
    pos=INT,
    exchange=STRING,
    symbol=STRING,
    received_ms=LONG,
    reason=STRING,
    text=STRING,
)
CANDLE_REJECT_SCHEMA = schema_of(CANDLE_SCHEMA, reason=STRING)
EXPORT_REJECT_SCHEMA = schema_of(EXPORT_LINE_SCHEMA, reason=STRING)
EPOCH_REJECT_SCHEMA = schema_of(EPOCH_SCHEMA, reason=STRING)

CALENDAR_SCHEMA = schema_of(
    EPOCH_SCHEMA,
    utc_timestamp=TIMESTAMP,
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
    minute=INT,
    iso_week=INT,
    weekday=INT,
    is_weekend=BOOLEAN,
    session=STRING,
)
ZONE_FLAGS_SCHEMA = schema_of(
    is_london_killzone=BOOLEAN, is_ny_killzone=BOOLEAN, is_london_ny_overlap=BOOLEAN
)
DIM_TIME_SCHEMA = schema_of(CALENDAR_SCHEMA, ZONE_FLAGS_SCHEMA)

BAR_SCHEMA = schema_of(SERIES_SCHEMA, schema_of(tf_time=TIMESTAMP), OHLCV_SCHEMA)
LOCAL_BAR_SCHEMA = schema_of(
    SERIES_SCHEMA, schema_of(tf_time=TimestampNTZType()), OHLCV_SCHEMA
)
# Bars of all timeframes in one table, with start times in epoch milliseconds.
STORED_BAR_SCHEMA = schema_of(
    schema_of(timeframe=STRING), SERIES_SCHEMA, schema_of(start_ms=LONG), OHLCV_SCHEMA
)
GOLD_BAR_SCHEMA = schema_of(BAR_SCHEMA, pct_change=DOUBLE)
