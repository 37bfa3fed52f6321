"""Tests that sketch-based queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import clean_minutes, has_valid_numbers
from tests.builders import DAY, MINUTE, T0
from wickhouse.analytics.queries import approx_return_quantiles
from wickhouse.operators.quantiles import approximate_quantiles
from wickhouse.quality.deliveries import build_daily_sketches, estimate_distinct_counts
from wickhouse.quality.queries import approx_arrival_delay, approx_distinct_candles
from wickhouse.schemas import CANDLE_KEY
from wickhouse.sources.datasets import table_path


def assert_rank_is_close(values, estimate, quantile):
    sorted_values = np.sort(values)
    min_rank = sorted_values.searchsorted(estimate) + 1
    max_rank = sorted_values.searchsorted(estimate, "right")
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def read_feed(data_dir: str) -> pd.DataFrame:
    feed_pdf = pd.read_parquet(table_path(data_dir, "candle_feed"))
    return feed_pdf.assign(
        day=pd.to_datetime(feed_pdf.received_ms, unit="ms").dt.normalize()
    )


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    minutes_by_symbol = dict(list(clean_minutes(data_dir).groupby("symbol")))
    rows = approx_return_quantiles(spark, data_dir).collect()
    assert sorted(row.symbol for row in rows) == sorted(minutes_by_symbol)
    for row in rows:
        minutes_pdf = minutes_by_symbol[row.symbol]
        assert row.candles == len(minutes_pdf)
        for estimate, quantile in zip(
            row[2:], [0.01, 0.05, 0.5, 0.95, 0.99], strict=True
        ):
            assert_rank_is_close(
                (minutes_pdf.close - minutes_pdf.open) / minutes_pdf.open,
                estimate,
                quantile,
            )


def test_quantile_sketches_stay_accurate_when_merged_across_partitions(spark):
    row_count = 400_000
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    values_df = spark.range(row_count, numPartitions=64).selectExpr(
        f"id * 7919 % {row_count} AS value"
    )
    row = approximate_quantiles(values_df.groupBy(), "value", quantiles).first()
    for name, quantile in quantiles.items():
        assert_rank_is_close(np.arange(row_count), row[name], quantile)


def test_arrival_delays_are_within_rank_error(spark, data_dir):
    feed_pdf = read_feed(data_dir).dropna()
    feed_pdf = feed_pdf.assign(delay=feed_pdf.received_ms - feed_pdf.timestamp - MINUTE)
    is_closed_minute = (
        (feed_pdf.interval == "1m")
        & (feed_pdf.timestamp % MINUTE == 0)
        & (feed_pdf.delay >= 0)
    )
    valid_pdf = feed_pdf[is_closed_minute & has_valid_numbers(feed_pdf)].sort_values(
        "arrival_id"
    )
    delays_by_exchange_day = dict(
        list(valid_pdf.drop_duplicates(CANDLE_KEY).groupby(["exchange", "day"]).delay)
    )
    rows = approx_arrival_delay(spark, data_dir).collect()
    assert len(rows) == len(delays_by_exchange_day)
    for row in rows:
        delays = delays_by_exchange_day[row.exchange, pd.Timestamp(row.day)]
        assert (row.candles, row.max_ms) == (len(delays), delays.max())
        for estimate, quantile in [
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ]:
            assert_rank_is_close(delays, estimate, quantile)


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    feed_pdf = read_feed(data_dir).dropna(subset=CANDLE_KEY)
    week_start = feed_pdf.day - pd.to_timedelta(feed_pdf.day.dt.weekday, unit="D")
    feed_by_period = {
        ("day", start): period_pdf for start, period_pdf in feed_pdf.groupby("day")
    }
    feed_by_period |= {
        ("week", start): period_pdf
        for start, period_pdf in feed_pdf.groupby(week_start)
    }
    feed_by_period["all", feed_pdf.day.min()] = feed_pdf
    estimates = approx_distinct_candles(spark, data_dir).collect()
    assert len(estimates) == len(feed_by_period)
    for row in estimates:
        period_pdf = feed_by_period[row.level, pd.Timestamp(row.period_start)]
        distinct_key_count = len(period_pdf.drop_duplicates(CANDLE_KEY))
        assert row.deliveries == len(period_pdf)
        assert row.distinct_candles == pytest.approx(
            distinct_key_count, rel=0.05, abs=2
        )
        assert row.distinct_epochs == pytest.approx(
            period_pdf.timestamp.nunique(), rel=0.05, abs=2
        )


def test_saturated_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    feed_df = spark.range(240_000).selectExpr(
        "id AS timestamp",
        f"{T0} + id % 3 * {DAY} AS received_ms",
        *[f"'x' AS `{col_name}`" for col_name in ("symbol", "interval", "exchange")],
    )

    def collect_estimates(df):
        return sorted(
            estimate_distinct_counts(build_daily_sketches(df))
            .drop("deliveries")
            .collect()
        )

    baseline = collect_estimates(feed_df)
    assert baseline == collect_estimates(
        feed_df.union(feed_df.sample(0.5, seed=1)).repartition(5)
    )
    assert baseline[0].distinct_candles == pytest.approx(240_000, rel=0.05)
    assert (
        build_daily_sketches(feed_df).agg(F.max(F.length("candles"))).first()[0]
        < 140_000
    )
