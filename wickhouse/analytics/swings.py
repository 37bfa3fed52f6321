"""Alternating swing highs and lows. Input: cleaned minute candles.

Swing detection is a sequential scan that tracks only a running high and low. Spark sorts each
series' closes and streams them in chunks, and vectorized operations locate each successive swing.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wickhouse.operators.kernels import scan_groups
from wickhouse.schemas import DOUBLE, LONG, SERIES_KEY, STRING, schema_of

_SWING_SCHEMA = schema_of(
    swing_no=LONG, kind=STRING, timestamp=LONG, price=DOUBLE, confirmed_ms=LONG
)

# Number of closes scanned per iteration when searching for the next swing confirmation.
_LOOK_AHEAD = 512


def _iter_swings(
    chunks: Iterator[list[np.ndarray]], reversal: float
) -> Iterator[tuple]:
    """Yield the swings of one series, tracking ``peak`` and ``trough`` as (timestamp, price)."""
    peak = (0, -math.inf)
    trough = (0, math.inf)
    last_kind = None
    swing_no = 0
    for timestamps, closes in chunks:
        while len(closes):
            window = closes[:_LOOK_AHEAD]
            running_max = np.maximum(np.maximum.accumulate(window), peak[1])
            running_min = np.minimum(np.minimum.accumulate(window), trough[1])
            confirms_high = (window <= (1 - reversal) * running_max) & (
                last_kind != "high"
            )
            confirms_swing = confirms_high | (
                window >= (1 + reversal) * running_min
            ) & (last_kind != "low")
            idx = confirms_swing.argmax() if confirms_swing.any() else len(window) - 1
            if running_max[idx] > peak[1]:
                peak = timestamps[window[: idx + 1].argmax()], running_max[idx]
            if running_min[idx] < trough[1]:
                trough = timestamps[window[: idx + 1].argmin()], running_min[idx]
            if confirms_swing[idx]:
                swing_no = swing_no + 1
                current_point = (timestamps[idx], window[idx])
                if confirms_high[idx]:
                    last_kind = "high"
                    swing_point = peak
                    trough = current_point
                else:
                    last_kind = "low"
                    swing_point = trough
                    peak = current_point
                yield swing_no, last_kind, *swing_point, timestamps[idx]
            timestamps = timestamps[idx + 1 :]
            closes = closes[idx + 1 :]


def find_swings(minute_candles: DataFrame, reversal: float = 0.03) -> DataFrame:
    """Find swing highs and lows in the close, and when a move of ``reversal`` confirmed each."""
    kernel = partial(_iter_swings, reversal=reversal)
    return scan_groups(
        minute_candles, SERIES_KEY, ["timestamp", "close"], kernel, _SWING_SCHEMA
    )
