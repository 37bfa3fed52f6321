"""End-to-end CLI tests, from landing directories to query results."""

import json

import pytest

from tests.builders import (
    DAY,
    MINUTE,
    T0,
    candle,
    make_feed_row,
    write_landing_file,
    payload,
)
from tests.comparison import assert_same_rows
from wickhouse.cli import main
from wickhouse.schemas import (
    CANDLE_SCHEMA,
    DELIVERY_SCHEMA,
    EXPORT_LINE_SCHEMA,
    MARKET_SCHEMA,
    PAYLOAD_SCHEMA,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner whose keyword arguments become path options under ``tmp_path``."""

    def run_command(*args: str, **path_options: str):
        options = [
            f"--{name}={tmp_path / subdir}" for name, subdir in path_options.items()
        ]
        main([*args, *options])
        if "output" in path_options:
            return spark.read.parquet(str(tmp_path / path_options["output"]))
        return None

    return run_command


def test_runs_stages_individually_with_custom_fact_path(run, spark, tmp_path):
    table_paths = {"warehouse": "warehouse", "fact": "elsewhere"}
    write_landing_file(
        tmp_path / "landing",
        [payload(1, [candle(T0, 100), candle(T0 + DAY, 110)])],
        PAYLOAD_SCHEMA,
    )
    run("ingest", input="landing", **table_paths)
    run("extract", target="extract", **table_paths)
    assert run("patch-gold", output="patched", **table_paths).count() == 2
    run("load-fact", "--mode=high-water", **table_paths)
    run("load-dim-time", **table_paths)
    run("refresh-rollups", **table_paths)

    statement = "SELECT close, pct_change FROM staged_gold.v_ohlc_1d"
    daily_df = run("sql", statement, "--prefix=staged_", output="daily", **table_paths)
    assert_same_rows(daily_df, [(100, None), (110, 0.1)])
    for subdir in ("elsewhere", "extract"):
        assert spark.read.parquet(str(tmp_path / subdir)).count() == 2


def test_existing_unpartitioned_tables_support_loads_but_not_compaction(
    run, spark, tmp_path
):
    table_paths = {"warehouse": "warehouse", "bronze": "old-bronze", "fact": "old-fact"}
    write_landing_file(
        tmp_path / "old-bronze", [candle(T0, 1), candle(T0 + MINUTE, 2)], CANDLE_SCHEMA
    )
    write_landing_file(tmp_path / "old-fact", [candle(T0 + MINUTE, 2)], CANDLE_SCHEMA)
    write_landing_file(
        tmp_path / "landing",
        [payload(1, [candle(T0, 9), candle(T0 + DAY, 3)])],
        PAYLOAD_SCHEMA,
    )
    run("ingest", input="landing", **table_paths)
    run("load-fact", **table_paths)
    for subdir in ("old-bronze", "old-fact"):
        closes_df = spark.read.parquet(str(tmp_path / subdir)).select("close")
        assert_same_rows(closes_df, [(1,), (2,), (3,)])
    with pytest.raises(ValueError, match="not laid out by day"):
        run("compact", **table_paths)


def test_since_option_limits_fact_merge_to_recent_days(run, spark, tmp_path):
    write_landing_file(
        tmp_path / "archive",
        [candle(T0 + day * DAY) for day in range(3)],
        CANDLE_SCHEMA,
    )
    run("import-archive", input="archive", warehouse="warehouse")
    for since, expected_count in [("2024-01-03", 1), ("2024-01-02", 2)]:
        run("load-fact", f"--since={since}", warehouse="warehouse", fact="fact")
        assert spark.read.parquet(str(tmp_path / "fact")).count() == expected_count


def test_streams_process_files_added_since_last_run(run, spark, tmp_path):
    for batch_id in range(2):
        write_landing_file(
            tmp_path / "landing",
            [payload(batch_id, [candle(T0 + batch_id * DAY)])],
            PAYLOAD_SCHEMA,
        )
        run("stream-bronze", input="landing", warehouse="warehouse")
        run("stream-silver", warehouse="warehouse")
    assert (
        spark.read.parquet(str(tmp_path / "warehouse/silver/fact_candles")).count() == 2
    )


def test_plan_fetches_resumes_after_archive_and_feed_loads(run, tmp_path):
    write_landing_file(tmp_path / "archive", [candle(T0)], CANDLE_SCHEMA)
    write_landing_file(
        tmp_path / "feed", [make_feed_row(1, candle(T0 + MINUTE))], DELIVERY_SCHEMA
    )
    write_landing_file(
        tmp_path / "markets",
        [{"symbol": "BTCUSDT", "exchange": "binance"}],
        MARKET_SCHEMA,
    )
    run("import-archive", input="archive", warehouse="warehouse")
    run("load-feed", "--mode=corrections", input="feed", warehouse="warehouse")
    assert (
        run("compact", warehouse="warehouse", output="manifest").first().row_count == 2
    )
    requests_df = run(
        "plan-fetches", input="markets", warehouse="warehouse", output="requests"
    )
    assert requests_df.first().start_at == T0 + MINUTE + 1


def test_live_table_aggregates_across_micro_batches(run, tmp_path):
    for i in range(2):
        write_landing_file(
            tmp_path / "feed",
            [make_feed_row(i, candle(T0 + i * MINUTE))],
            DELIVERY_SCHEMA,
        )
        bars_df = run("live", "hourly-bars", input="feed", target="live", output="bars")
    assert [row.candles for row in bars_df.collect()] == [2]


def test_import_exports_writes_incomplete_lines(run, spark, tmp_path):
    write_landing_file(
        tmp_path / "lines",
        [{"line_id": 1, "exchange": "kucoin", "line": "# empty"}],
        EXPORT_LINE_SCHEMA,
    )
    run("import-exports", input="lines", target="imported")
    assert (
        spark.read.parquet(str(tmp_path / "imported/incomplete")).first().line
        == "# empty"
    )


def test_imports_merge_into_bronze_and_appear_in_custom_timezone_views(run, tmp_path):
    line = {"line_id": 1, "exchange": "binance", "line": json.dumps(candle(T0, 1))}
    write_landing_file(tmp_path / "lines", [line], EXPORT_LINE_SCHEMA)
    write_landing_file(
        tmp_path / "archive", [candle(T0 + MINUTE, 2)] * 2, CANDLE_SCHEMA
    )
    report_df = run("import-history", input="lines", warehouse="w", output="report")
    assert report_df.first().inserted == 1
    run("import-archive", input="archive", warehouse="w")
    run("rezone", "--zone=-05:00", "--prefix=zoned_", warehouse="w")
    bars_df = run("catch-up", "--prefix=zoned_", warehouse="w", output="bars")
    daily_df = bars_df.filter("timeframe = '1d'").selectExpr(
        "string(tf_time)", "open", "volume"
    )
    assert_same_rows(daily_df, [("2023-12-31 00:00:00", 1, 2)])


def test_query_command_prints_results(run, sample_dir, capsys):
    run("query", "gold_ohlc_1d", "--data", sample_dir)
    assert "pct_change" in capsys.readouterr().out
