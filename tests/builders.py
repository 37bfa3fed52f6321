"""Builders for small test inputs. All prices, symbols and responses in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickhouse.schemas import CANDLE_SCHEMA
from wickhouse.sources.datasets import DATASET_TABLES, table_path

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc(iso_time: str) -> datetime:
    return datetime.fromisoformat(iso_time).replace(tzinfo=UTC)


def ms(iso_time: str) -> int:
    """Convert an ISO-formatted UTC time to epoch milliseconds."""
    return int(utc(iso_time).timestamp()) * 1000


T0 = ms("2024-01-01")


def candle(timestamp: int, price: float = 100.0, **overrides) -> dict:
    """Build a valid minute candle with equal OHLC prices, then apply the column ``overrides``."""
    prices = dict.fromkeys(["open", "high", "low", "close"], float(price))
    key_fields = {"symbol": "BTCUSDT", "interval": "1m", "exchange": "binance"}
    return {"timestamp": timestamp, **prices, "volume": 1.0, **key_fields, **overrides}


def make_feed_row(arrival_id: int, candle_row: dict, **overrides) -> dict:
    """Build a feed row for ``candle_row``, received just after its minute closes."""
    received_ms = (candle_row["timestamp"] or 0) + MINUTE + arrival_id
    metadata = {"arrival_id": arrival_id, "batch_id": 1, "received_ms": received_ms}
    return {**metadata, **candle_row, **overrides}


def make_response_body(exchange: str, candles: Iterable[dict]) -> str:
    """Serialize candles in the exchange's JSON response format."""
    if exchange == "kucoin":
        columns = ["open", "close", "high", "low", "volume"]
        data = [
            [str(c["timestamp"] // 1000), *(str(c[n]) for n in columns), "0"]
            for c in candles
        ]
        return json.dumps({"code": "200000", "data": data})
    columns = ["open", "high", "low", "close", "volume"]
    return json.dumps(
        [[c["timestamp"], *(str(c[n]) for n in columns), 0] for c in candles]
    )


def payload(
    batch_id: int, content: list[dict] | str | None, exchange="binance", **overrides
) -> dict:
    """Build a raw response row from a list of candles or a literal response body."""
    body = (
        make_response_body(exchange, content) if isinstance(content, list) else content
    )
    metadata = {"batch_id": batch_id, "exchange": exchange, "symbol": "BTCUSDT"}
    return {**metadata, "received_ms": ms("2030-01-01"), "body": body, **overrides}


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = CANDLE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_landing_file(
    landing_dir: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Write the rows to a new Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema),
        landing_dir / f"{len(list(landing_dir.iterdir())):04d}.parquet",
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)
