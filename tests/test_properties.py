"""Property-based tests for time-bucketed operators, using candles near bucket boundaries."""

from itertools import groupby, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import DAY, MINUTE, T0, candle, frame
from tests.comparison import assert_same_rows
from wickhouse.analytics.features import trailing_day
from wickhouse.quality.gaps import plan_backfill_requests, find_series_gaps
from wickhouse.quality.prices import find_stale_runs
from wickhouse.schemas import SERIES_KEY

# Prices keyed by timestamp, within three minutes of nine consecutive midnights.
TIMES = [
    T0 + day * DAY + minute * MINUTE for day in range(9) for minute in range(-3, 4)
]
PRICE_PATHS = st.lists(
    st.sampled_from([None, 1, 1, 2]), min_size=len(TIMES), max_size=len(TIMES)
).map(lambda prices: {ts: price for ts, price in zip(TIMES, prices) if price})

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def make_minutes_df(spark, path: dict[int, int]):
    return frame(
        spark, [candle(ts, price, volume=price - 1.0) for ts, price in path.items()]
    )


@few_examples
@given(path=PRICE_PATHS)
def test_trailing_day_matches_brute_force_window_scan(spark, path):
    expected = []
    for end in path:
        window = [price for ts, price in path.items() if end - DAY < ts <= end]
        expected.append(
            (
                end,
                len(window),
                window[0],
                max(window),
                min(window),
                sum(window) - len(window),
            )
        )
    stats = trailing_day(make_minutes_df(spark, path)).drop(
        *SERIES_KEY, "close", "change_24h"
    )
    assert_same_rows(stats, expected)


@few_examples
@given(path=PRICE_PATHS)
def test_stale_runs_are_merged_across_midnight(spark, path):
    keyed_rows = [
        (ts - i * MINUTE, price, ts) for i, (ts, price) in enumerate(path.items())
    ]
    runs = [
        [row[2] for row in run]
        for _, run in groupby(keyed_rows, key=lambda row: row[:2])
    ]
    actual = find_stale_runs(make_minutes_df(spark, path), min_minutes=1)
    expected = [(run[0], run[-1], len(run)) for run in runs]
    assert_same_rows(actual.select("run_start", "run_end", "minutes"), expected)


@few_examples
@given(path=PRICE_PATHS, page_size=st.sampled_from([3, 1000, 1436]))
def test_backfill_requests_cover_each_missing_minute_once(spark, path, page_size):
    minutes = make_minutes_df(spark, path)
    missing = [ts for a, b in pairwise(path) for ts in range(a + MINUTE, b, MINUTE)]
    assert sum(gap.missing for gap in find_series_gaps(minutes).collect()) == len(
        missing
    )

    requests = []
    for ts in missing:
        if not requests or ts >= requests[-1][0] + page_size * MINUTE:
            requests.append([])
        requests[-1].append(ts)
    expected = [
        (i, times[0], times[-1], len(times)) for i, times in enumerate(requests, 1)
    ]
    assert_same_rows(
        plan_backfill_requests(minutes, page_size).drop(*SERIES_KEY), expected
    )
