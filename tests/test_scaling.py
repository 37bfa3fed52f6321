"""Test the code paths for large or skewed data, and the structure of the physical plans."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.builders import DAY, HOUR, MINUTE, T0, candle, make_feed_row, frame
from tests.comparison import assert_same_rows, run_sql
from wickhouse.analytics import correlation
from wickhouse.analytics.features import trailing_day
from wickhouse.analytics.resampling import forward_fill_hourly_bars
from wickhouse.models.anomalies import candle_signals
from wickhouse.operators import timeblocks
from wickhouse.operators.components import connected_components
from wickhouse.operators.deduplication import deduplicate_by_id
from wickhouse.operators.quantiles import median_of_chunks
from wickhouse.plain_sql import plain_sql
from wickhouse.plans.revisions import build_revision_history
from wickhouse.quality.gaps import find_outages
from wickhouse.registry import QUERIES
from wickhouse.schemas import DELIVERY_SCHEMA, DOUBLE, LONG, schema_of
from wickhouse.sources.datasets import read_payloads, read_table, table_path
from wickhouse.sources.datasets import read_clean_minutes


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_splitting_hot_key_preserves_revision_history(spark):
    rng = random.Random(1)
    candles = [candle(T0, rng.choice([1, 1, 1, 2])) for _ in range(4000)]
    candles += [
        candle(T0 + i % 20 * MINUTE, i % 3, exchange="kucoin") for i in range(100)
    ]
    rows = [make_feed_row(i * i, record) for i, record in enumerate(candles)]
    feed = frame(spark, rows + rows[::9], DELIVERY_SCHEMA)
    sliced_history = build_revision_history(feed, hot_key_deliveries=500)
    assert "slice" in get_physical_plan(sliced_history)
    assert_same_rows(sliced_history, build_revision_history(feed))


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("return_correlation", correlation.pairwise_correlation),
        ("correlation_clusters", correlation.linked_clusters),
    ],
)
def test_correlations_are_independent_of_tile_size(spark, data_dir, name, operator):
    tiled_df = operator(read_clean_minutes(spark, data_dir), tile_symbols=2)
    assert_same_rows(tiled_df, run_sql(plain_sql(QUERIES[name]), data_dir))


def test_correlation_is_null_when_returns_are_constant_only_on_overlapping_days(spark):
    prices = [2.0**day for day in range(12)] + [2048 + day % 3 for day in range(20)]
    minutes = [
        candle(T0 + day * DAY, price, symbol="A") for day, price in enumerate(prices)
    ]
    minutes += [candle(T0 + day * DAY, 10 + day % 4, symbol="B") for day in range(12)]
    pairs = correlation.pairwise_correlation(frame(spark, minutes))
    assert_same_rows(pairs, [("binance", "A", "B", 11, None)])


def test_outage_caused_by_outlier_timestamp_is_not_exploded_by_hour(spark):
    timestamp_us = T0 * 1000
    kucoin_rows = [candle(T0 + day * DAY, exchange="kucoin") for day in (0, 1, 400)]
    outages = find_outages(
        frame(spark, [candle(T0), candle(timestamp_us), *kucoin_rows])
    )
    expected = [("binance", 2), ("kucoin", 0), ("kucoin", 0)]
    assert_same_rows(outages.select("exchange", "minutes_others_up"), expected)


def test_forward_fill_handles_huge_gap_without_oversized_array(spark):
    millennia_df = forward_fill_hourly_bars(
        frame(spark, [candle(T0), candle(T0 * 5000)])
    )
    assert len(millennia_df.take(3)) == 3
    decades_df = forward_fill_hourly_bars(
        frame(spark, [candle(T0), candle(T0 + 200_000 * HOUR)])
    )
    stats = decades_df.agg(
        F.count("*"), F.count_distinct("tf_time"), F.max("hours_stale")
    )
    assert stats.first() == (200_001, 200_001, 199_999)


@pytest.mark.parametrize("name", ["gold_ohlc_1mth", "ohlc_full_frame", "session_bars"])
def test_out_of_range_timestamps_do_not_affect_other_bars(run_query, name):
    out_of_range_rows = [candle(T0 * 10**6, 7), candle(-(2**63), 8)]
    bars = run_query(name, raw_ohlc=[candle(T0, 5), *out_of_range_rows])
    assert [bar.close for bar in bars.collect()] == [5]


def test_only_single_file_input_is_repartitioned(spark, sample_dir, tmp_path):
    payloads = read_table(spark, sample_dir, "payloads")
    payloads.write.parquet(table_path(str(tmp_path), "payloads"))
    shuffled = read_payloads(spark, sample_dir)
    assert (
        "Exchange" in get_physical_plan(shuffled)
        and shuffled.count() == payloads.count()
    )
    assert "Exchange" not in get_physical_plan(read_payloads(spark, str(tmp_path)))


def test_deduplication_shuffles_only_duplicate_rows(spark):
    df = spark.range(1010).selectExpr("id % 1000 AS id", "string(id % 1000) AS body")
    deduped = deduplicate_by_id(df, "id")
    assert sorted(row.id for row in deduped.collect()) == list(range(1000))
    unique_rows_plan = get_physical_plan(deduped).partition("LeftAnti")[0]
    assert (
        "Exchange" not in unique_rows_plan
        and "SortAggregate" not in get_physical_plan(deduped)
    )


@pytest.mark.parametrize("name", ["swing_points", "backfill_plan"])
def test_scans_preserve_state_across_arrow_batches(spark, awkward_dir, name):
    expected = QUERIES[name](spark, awkward_dir).toArrow()
    setting = "maxRecordsPerBatch"
    spark.conf.set(f"spark.sql.execution.arrow.{setting}", 7)
    try:
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
    finally:
        spark.conf.unset(f"spark.sql.execution.arrow.{setting}")


@pytest.mark.parametrize("operator", [trailing_day, candle_signals])
def test_partition_size_stays_bounded_as_input_grows(spark, operator):
    keys = spark.range(800_000 * spark.sparkContext.defaultParallelism).selectExpr(
        f"{T0} + id % 2000 * {MINUTE} AS timestamp", "string(id div 2000) AS symbol"
    )
    literals = {
        name: F.lit(value)
        for name, value in candle(T0).items()
        if name not in keys.columns
    }
    partition_counts = (
        operator(keys.withColumns(literals)).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(partition_sizes) == keys.count()
    assert max(partition_sizes) < 650_000


def test_trailing_day_is_independent_of_partition_size(spark, awkward_dir, monkeypatch):
    minutes = read_clean_minutes(spark, awkward_dir)
    monkeypatch.setattr(timeblocks, "_ROWS_PER_TASK", minutes.count() // 50)
    stats = trailing_day(minutes)
    assert stats.rdd.getNumPartitions() >= 50
    assert_same_rows(
        stats, run_sql(plain_sql(QUERIES["rolling_24h_stats"]), awkward_dir)
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(2).sample(range(200), 200)
    chains = [nodes[:150], nodes[150:]]
    edges = [
        {"node": a, "other": b} for chain in chains for a, b in zip(chain, chain[1:])
    ]
    components = connected_components(
        frame(spark, edges, schema_of(node=LONG, other=LONG))
    )
    assert_same_rows(
        components, [(n, min(c)) for c in chains for n in c if n != min(c)]
    )


@pytest.mark.parametrize("stride", [1, 3, 64])
def test_median_of_chunks_is_exact(spark, stride):
    rng = random.Random(stride)
    groups = {
        group: [
            sorted(
                float(offset + rng.randrange(spread))
                for _ in range(rng.randrange(1, 400))
            )
            for offset in rng.choices([0, 0, spread], k=rng.randrange(1, 7))
        ]
        for group, spread in enumerate([1, 2, 5, 10**6] * 15)
    }
    rows = [
        {"group": group, "values": part}
        for group, parts in groups.items()
        for part in parts
    ]
    chunks = frame(spark, rows, schema_of(group=LONG, values=ArrayType(DOUBLE)))
    expected = [
        (group, statistics.median(sum(parts, []))) for group, parts in groups.items()
    ]
    assert_same_rows(median_of_chunks(chunks, ["group"], stride), expected)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("gold_ohlc_1d", 2),
        ("missing_intervals", 2),
        ("daily_completeness", 2),
        ("killzone_activity", 2),
        ("realized_volatility", 2),
        ("volume_profile", 1),
        ("cross_exchange_spread", 1),
        ("consolidated_price", 1),
        ("rolling_24h_stats", 1),
        ("running_vwap", 1),
    ],
)
def test_plan_is_jvm_only_with_expected_shuffle_count(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange ") == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_gold_query_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    gold = QUERIES["gold_ohlc_1d"](spark, sample_dir)
    gold.where("symbol = 'X'").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(symbol,X)" in plan and "EqualTo(interval,1m)" in plan
    assert "SortAggregate" not in plan
    assert "close" not in get_physical_plan(
        QUERIES["missing_intervals"](spark, sample_dir)
    )
