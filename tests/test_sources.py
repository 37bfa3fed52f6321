"""Test response parsing and landing file reads. Bodies are synthetic, some deliberately invalid."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from tests.builders import MINUTE, T0, candle, frame, payload
from tests.comparison import assert_same_rows
from wickhouse.functions.validation import is_accepted, reject_reason
from wickhouse.operators.candles import require_fields
from wickhouse.schemas import MARKET_SCHEMA, PAYLOAD_SCHEMA
from wickhouse.sources.datasets import FILE_FORMATS, read_files, read_table


def is_parseable(exchange, body):
    def reject_non_finite(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_non_finite)
    except ValueError:
        return False
    if exchange == "kucoin":
        succeeded = isinstance(document, dict) and document.get("code") == "200000"
        document = succeeded and document.get("data")
    return isinstance(document, list) and all(
        isinstance(entry, list) for entry in document
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_landing_files_are_read_in_every_format(spark, tmp_path, file_format):
    rows = [
        payload(0, [candle(T0)]),
        payload(1, None),
        payload(2, '[\n  ["indented", 1]\n]'),
    ]
    payloads = frame(spark, rows, PAYLOAD_SCHEMA)
    path = str(tmp_path / "landing")
    payloads.write.format(file_format).options(**FILE_FORMATS[file_format]).save(path)
    assert_same_rows(read_files(spark, path, PAYLOAD_SCHEMA, file_format), payloads)


def test_delivery_is_accepted_iff_reject_reason_is_null(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "candle_feed")
    results = (
        feed.select(is_accepted(), reject_reason("received_ms")).distinct().collect()
    )
    assert len(results) == 7
    assert all(accepted is (reason is None) for accepted, reason in results)


def test_null_in_required_field_raises_on_read(spark):
    candles = frame(spark, [candle(T0), candle(T0 + MINUTE, close=None)])
    with pytest.raises(PySparkException, match="a required field is null"):
        require_fields(candles).collect()
