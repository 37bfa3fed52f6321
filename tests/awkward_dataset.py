"""A synthetic edge-case dataset with ties, boundary values and deliberately corrupted rows.

Prices move in whole ticks, so equal highs, closes and spreads are common. Consecutive minutes cross
midnight, the end of the year and the boundaries of the blocks used to partition long windows.
"""

import math
import random

from tests.builders import DAY, HOUR, MINUTE, candle, make_feed_row, ms, payload

NEW_YEAR_MS = ms("2025-01-01")
DAY_STARTS_MS = [ms("2024-12-24") + i * DAY for i in range(17) if i != 3] + [
    ms("2025-01-30") + i * DAY for i in range(5)
]

# The last two names sort one way by code point and the other way in UTF-16.
EXCHANGES = ["binance", "kucoin", "Binance", "～ex", "\U0001d538ex"]

# Symbol, base asset and quote asset.
PAIRS = [
    ("AUSDT", "A", "USDT"),
    ("BUSDT", "B", "USDT"),
    ("CA", "C", "A"),
    ("CB", "C", "B"),
    ("CD", "C", "D"),
    ("ED", "E", "D"),
    ("USDTF", "USDT", "F"),
    ("GH", "G", "H"),
    ("ausdt ", "a", None),
    ("～USDT", "～", "USDT"),
    ("\U0001d538USDT\n", "\U0001d538", "USDT"),
]

INVALID_OVERRIDES = [
    {"close": math.nan},
    {"high": math.nan},
    {"high": math.inf},
    {"low": -math.inf},
    {"volume": math.inf},
    {"volume": -1.0},
    {"volume": -0.0},
    {"low": -1.0},
    {"low": 0.0},
    {"low": 0.0, "close": 0.0},
    {"high": 1.0},
    {"open": 5000.0},
]


def _random_walk_candles(
    rng: random.Random, timestamps: list[int], trend: dict[int, int], **series_key
) -> list[dict]:
    rows, offset = [], 0
    for timestamp in timestamps:
        base_price = 400 + trend[timestamp - timestamp % DAY]
        open_price = base_price + offset
        offset = max(-12, min(12, offset + rng.choice([-2, -1, 0, 0, 0, 1, 2])))
        close_price = (base_price + offset) * (
            rng.choice([0.5, 1.25]) if rng.random() < 0.004 else 1
        )
        prices = {
            "open": float(open_price),
            "high": float(max(open_price, close_price) + rng.choice([0, 0, 1])),
            "low": float(min(open_price, close_price) - rng.choice([0, 0, 0, 2])),
        }
        volume = float(rng.choice([0, 0, 1, 2, 2, 3, 250, rng.random()]))
        rows.append(
            candle(timestamp, close_price, volume=volume, **prices, **series_key)
        )
    return rows


def _minute_timestamps(start: int, count: int) -> list[int]:
    return [start + i * MINUTE for i in range(count)]


def _build_clean_history(rng: random.Random) -> list[dict]:
    days = [*DAY_STARTS_MS, *(day + DAY for day in DAY_STARTS_MS)]
    trends = [{day: rng.randrange(-30, 30) for day in days} for _ in range(3)]
    burst_starts = [
        day + hour * HOUR + 55 * MINUTE
        for day in DAY_STARTS_MS
        for hour in (6, 7, 12, 21, 23)
    ]
    series = [("AUSDT", name) for name in EXCHANGES] + [
        (pair[0], "binance") for pair in PAIRS[1:]
    ]
    rows = []
    for series_index, (symbol, exchange) in enumerate(
        [*series, ("UNLISTED", "kucoin")]
    ):
        timestamps = {
            t
            for start in burst_starts
            if rng.random() < 0.5
            for t in _minute_timestamps(start, 9)
        }
        if series_index < 2:
            timestamps |= set(_minute_timestamps(NEW_YEAR_MS - 30 * HOUR, 36 * 60))
        sampled_timestamps = sorted(t for t in timestamps if rng.random() < 0.93)
        trend = trends[0 if symbol == "AUSDT" else series_index % 3]
        rows += _random_walk_candles(
            rng, sampled_timestamps, trend, symbol=symbol, exchange=exchange
        )
    rows += [
        candle(day + h * HOUR, 7, volume=0.0, symbol="PEG")
        for day in DAY_STARTS_MS
        for h in (7, 8)
    ]
    rows += [
        candle(t, 9, symbol="HALT")
        for t in _minute_timestamps(NEW_YEAR_MS - DAY - 2 * MINUTE, 1445)
    ]
    rows += [candle(day, 1 + i, symbol="RISER") for i, day in enumerate(DAY_STARTS_MS)]
    return [*rows, candle(NEW_YEAR_MS, symbol="b-usdt", exchange="KuCoin")]


def _build_coarse_candles(rng: random.Random, minute_candles: list[dict]) -> list[dict]:
    rows = []
    for start in rng.sample(range(2000), 80):
        length = rng.choice([5, 15])
        window = minute_candles[start : start + length]
        aggregates = {
            "high": max(c["high"] for c in window) + rng.choice([0, 0, 0, 1]),
            "low": min(c["low"] for c in window),
            "close": window[-1]["close"],
            "volume": sum(c["volume"] for c in window)
            * rng.choice([1, 1 + 1e-8, 1.01]),
        }
        rows.append({**window[0], **aggregates, "interval": f"{length}m"})
    return [*rows, candle(NEW_YEAR_MS, interval="1M")]


def _build_bronze_rows(rng: random.Random, clean_candles: list[dict]) -> list[dict]:
    rows = [
        (
            {**c, **rng.choice(INVALID_OVERRIDES)}
            if c["close"] > 100 and rng.random() < 0.01
            else c
        )
        for c in clean_candles
    ]
    for original in rng.sample(clean_candles, 40):
        start = original["timestamp"] + rng.choice([0, 0, 20 * MINUTE])
        for invalid_ts in rng.sample(
            [start // 1000, start // 1000 + 7, start + 1, start + 59_999], 2
        ):
            rows.append(
                {
                    **original,
                    "timestamp": invalid_ts,
                    "open": original["high"],
                    "close": original["low"],
                }
            )
    rows += _build_coarse_candles(rng, clean_candles)
    rows_by_key = {
        (c["timestamp"], c["symbol"], c["interval"], c["exchange"]): c for c in rows
    }
    return rng.sample(list(rows_by_key.values()), len(rows_by_key))


def _build_fact_rows(rng: random.Random, bronze: list[dict]) -> list[dict]:
    loaded_rows = [
        c
        for c in bronze
        if c["interval"] == "1m" and c["timestamp"] < NEW_YEAR_MS + HOUR
    ]
    skipped_day = NEW_YEAR_MS - 3 * DAY
    rows = [
        {**c, "volume": 77.0} if rng.random() < 0.01 else c
        for c in loaded_rows
        if rng.random() < 0.99 and not 0 <= c["timestamp"] - skipped_day < DAY
    ]
    orphan_rows = [
        candle(DAY_STARTS_MS[0], symbol="DELISTED"),
        candle(DAY_STARTS_MS[0], symbol="AUSDT", interval="1h"),
    ]
    return rows + orphan_rows


def build_edge_case_feed(rng: random.Random, clean_candles: list[dict]) -> list[dict]:
    """Build a feed in arrival order with late, revised, incomplete, invalid and duplicate rows."""
    required_columns = ("timestamp", "open", "volume", "symbol", "interval", "exchange")
    null_overrides = [{name: None} for name in required_columns]
    key_overrides = [
        {"interval": "1min"},
        {"interval": "5m", "timestamp": 17},
        {"symbol": ""},
    ]
    active_candles = [c for c in clean_candles if c["symbol"] != "HALT"]
    recent_candles = [
        c for c in active_candles if abs(c["timestamp"] - NEW_YEAR_MS) < 2 * HOUR
    ]
    events = []
    for original in recent_candles + rng.sample(clean_candles, 15):
        incoming = {
            **original,
            "timestamp": original["timestamp"] + rng.choice([0] + 5 * [60 * DAY]),
        }
        for _ in range(rng.choice([1, 1, 2, 4])):
            delay = rng.choice(
                [MINUTE - 1, MINUTE, MINUTE + 900, 3 * MINUTE, 2 * HOUR, 9 * DAY]
            )
            revisions = [{"volume": 8.0}, {"high": incoming["high"] + 9}]
            faults = [
                *INVALID_OVERRIDES,
                *null_overrides,
                *key_overrides,
                {"timestamp": incoming["timestamp"] + 5},
            ]
            overrides = rng.choice([{}] * 90 + revisions * 15 + faults)
            events.append((incoming["timestamp"] + delay, {**incoming, **overrides}))
    # Epoch seconds that are minute-aligned when read as milliseconds pass as January 1970 candles.
    for i, timestamp in enumerate([1741860000, -MINUTE, 1741980000, 0, 1741860000]):
        events.append(
            (NEW_YEAR_MS + i * 20 * DAY, candle(timestamp, 100 + 2 * i, symbol="AUSDT"))
        )
    events.sort(key=lambda event: event[0])
    rows = [
        make_feed_row(10 * i, incoming, batch_id=i // 7, received_ms=received_ms)
        for i, (received_ms, incoming) in enumerate(events)
    ]
    return [copy for row in rows for copy in [row] * rng.choice([1] * 9 + [3])]


def _build_payloads(rng: random.Random, clean_candles: list[dict]) -> list[dict]:
    rows = []
    for batch_id in range(60):
        start = rng.randrange(1700, 2100)
        end = start + rng.choice([1, 4, 40])
        page = [{**c, "volume": float(batch_id)} for c in clean_candles[start:end]]
        page = [
            {**c, **rng.choice(INVALID_OVERRIDES[5:])} if rng.random() < 0.05 else c
            for c in page
        ]
        received_ms = page[-1]["timestamp"] + rng.choice([0, MINUTE - 1, MINUTE])
        series_key = {
            "exchange": rng.choice(EXCHANGES[:2]),
            "symbol": rng.choice(["AUSDT", "NEW"]),
        }
        conflicting = {**page[0], "volume": 0.5}
        rows.append(
            payload(
                batch_id, [*page, conflicting], received_ms=received_ms, **series_key
            )
        )

    entry = f'[{NEW_YEAR_MS},"2","3","1","2","5"]'
    open_values = [
        "null",
        '""',
        '"n/a"',
        '"1,5"',
        '"2d"',
        '"0x2p0"',
        '"NaN"',
        '"-Infinity"',
        '"1e999"',
    ]
    open_values += ["true", '"2E0"', '".2e+1"', '"+2."', "2", "2.5"]
    timestamps = [
        '"soon"',
        "null",
        "1.5",
        f'"{NEW_YEAR_MS}.0"',
        str(NEW_YEAR_MS + 1),
        f'"{10**30}"',
    ]
    bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[[]]",
        "[1]",
        "{}",
        "<html>busy</html>",
        f"[{entry}",
    ]
    bodies += [
        f"[{entry}] x",
        f"[{entry}]]",
        f"[{entry},null]",
        f"[{entry},7]",
        f" [\n{entry}\n] ",
    ]
    bodies += [
        f"[{entry}]".replace('"', "'"),
        f'[[{NEW_YEAR_MS},"2"]]',
        '{"code":"200000"}',
    ]
    for code in ('"200000"', '"5"', "200000", "null", "NaN", '{"a":1,"a":2}'):
        bodies += [f'{{"code":{code},"data":{data}}}' for data in ("[]", "{}")]
    for seconds in (NEW_YEAR_MS // 1000, 2**62):
        bodies.append(f'{{"data":[["{seconds}","2","2","3","1","5"]],"code":"200000"}}')
    bodies += [
        f'[[{NEW_YEAR_MS + i * MINUTE},{value},"3","1","2","5"]]'
        for i, value in enumerate(open_values)
    ]
    bodies += [f'[[{timestamp},"2","3","1","2","5"]]' for timestamp in timestamps]
    for body in bodies:
        for exchange in EXCHANGES[:3]:
            rows.append(payload(len(rows), body, exchange, symbol="ODD"))
    return rng.sample(rows, len(rows)) + rng.sample(rows, 30)


def _build_export_lines() -> list[dict]:
    common_fields = (
        '"o":"1","h":2.5,"l":"1e-1","c":"+2.","v":0,"s":"A-B-\\u96f2","i":"1min"'
    )
    timestamps = [
        NEW_YEAR_MS,
        NEW_YEAR_MS // 1000,
        f'"{NEW_YEAR_MS}"',
        10**10,
        10**10 + 1,
    ]
    timestamps += [-5, 1.5, '"x"', "null"]
    extra_fields = ['"open":7', '"open":null', '"open":"n/a"', '"Open":7']
    extra_fields += ['"volume":"NaN"', '"low":"1e999"']
    extra_fields += [
        '"interval":"1MIN"',
        '"symbol":""',
        '"more":{"close":9,"list":[1,{}]}',
    ]
    valid_line = f'{{"t":{NEW_YEAR_MS},{common_fields}}}'
    lines = [f'{{"t":{timestamp},{common_fields}}}' for timestamp in timestamps]
    lines += [
        f'{{{field},"timestamp":{NEW_YEAR_MS},{common_fields}}}'
        for field in extra_fields
    ]
    lines += [
        None,
        "",
        "# page 2",
        "{}",
        "7",
        f"[{valid_line}]",
        valid_line[:-1],
        f"{valid_line},",
        f" {valid_line}\r",
    ]
    rows = [
        {"line_id": i, "exchange": "kucoin", "line": line}
        for i, line in enumerate(lines)
    ]
    return rows + rows[::4]


def _build_stored_bars(fact: list[dict]) -> list[dict]:
    """Build each bar from its last candle only, so that some are correct and most are stale."""
    bars = {}
    for row in [*fact[::2], candle(NEW_YEAR_MS - 400 * DAY, symbol="DELISTED")]:
        for timeframe, span_ms in (("1h", 60 * MINUTE), ("1d", DAY)):
            bar = {
                **row,
                "timeframe": timeframe,
                "start_ms": row["timestamp"] // span_ms * span_ms,
            }
            bars[timeframe, bar["start_ms"], row["symbol"], row["exchange"]] = bar
    return list(bars.values())


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build the rows of every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    clean_candles = _build_clean_history(rng)
    bronze = _build_bronze_rows(rng, clean_candles)
    fact = _build_fact_rows(rng, bronze)
    epochs = {c["timestamp"] for c in fact} | {0, 10**10, 10**10 + 1}
    markets = [
        {
            "symbol": symbol,
            "exchange": exchange,
            "base_asset": base,
            "quote_asset": quote,
        }
        for symbol, base, quote in [*PAIRS, ("USDTUSDT", None, None)]
        for exchange in EXCHANGES[:4]
    ]
    feed = build_edge_case_feed(rng, clean_candles)
    return {
        "raw_ohlc": bronze,
        "fact_candles": fact,
        "dim_epochs": [
            {"epoch": epoch} for epoch in sorted(epochs) if rng.random() < 0.95
        ],
        "payloads": _build_payloads(rng, clean_candles),
        "candle_feed": rng.sample(feed, len(feed)),
        "candle_exports": _build_export_lines(),
        "markets": markets + markets[::5],
        "stored_bars": _build_stored_bars(fact),
    }
