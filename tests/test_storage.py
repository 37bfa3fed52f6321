"""Test tables, pruned reads with Footprint, scratch storage and the streaming sink."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call

import pytest

from tests.builders import DAY, HOUR, MINUTE, T0, candle, frame, write_landing_file
from tests.comparison import assert_same_rows
from wickhouse.schemas import CANDLE_SCHEMA, LONG, STRING, schema_of
from wickhouse.storage import files, footprint
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import SCRATCH_DIR_CONF_KEY, materialize, scratch_root
from wickhouse.storage.table import Table
from wickhouse.streaming.sink import UpsertSink

KEY_VALUE_SCHEMA = schema_of(key=STRING, value=LONG)


def read_closes(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().select("timestamp", "close").collect()))


def test_new_table_reads_as_empty(warehouse):
    assert warehouse.bronze.is_new()
    assert warehouse.bronze.read().collect() == []


def test_insert_new_preserves_existing_rows_and_returns_only_inserted_rows(
    spark, warehouse
):
    warehouse.bronze.insert_new(frame(spark, [candle(T0, 1)]))
    inserted = warehouse.bronze.insert_new(
        frame(spark, [candle(T0, 2), candle(T0 + MINUTE, 3)])
    )
    assert_same_rows(inserted, frame(spark, [candle(T0 + MINUTE, 3)]))
    assert read_closes(warehouse.bronze) == [(T0, 1), (T0 + MINUTE, 3)]


def test_append_ignores_uncommitted_files_from_failed_write(spark, warehouse, tmp_path):
    # Simulate the files left by a writer that crashes after task commit but before job commit.
    task_dir = tmp_path / "_temporary" / "0" / "task_1_0001_m_000000"
    task_dir.mkdir(parents=True)
    write_landing_file(task_dir / "day=2024-01-01", [candle(T0)], CANDLE_SCHEMA)
    bronze = replace(warehouse.bronze, path=str(tmp_path))
    bronze.insert_new(frame(spark, [candle(T0)]))
    assert read_closes(bronze) == [(T0, 100)]


def test_rows_are_partitioned_by_utc_day_for_any_timestamp(spark, warehouse):
    timestamps = [-1, T0 - 1, T0, (T0 + DAY) // 1000, -(2**63), 2**63 - 1]
    warehouse.bronze.append(frame(spark, map(candle, timestamps)))
    days = [
        "0001-01-01",
        "1969-12-31",
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
        "9999-12-31",
    ]
    assert warehouse.bronze.partitions() == list(map(date.fromisoformat, days))
    pruned_table = warehouse.bronze.within([date(2024, 1, 1), date(2024, 6, 1)])
    assert read_closes(pruned_table) == [(T0, 100)]
    assert len(pruned_table.read().inputFiles()) == 1


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    bronze = warehouse.bronze
    bronze.append(
        frame(spark, [candle(T0, 1), candle(T0 + MINUTE, 2), candle(T0 + DAY, 3)])
    )
    unaffected_files = bronze.within([date(2024, 1, 2)]).read().inputFiles()
    bronze.upsert(frame(spark, [candle(T0, 9), candle(T0 + 2 * DAY, 4)]))
    assert read_closes(bronze) == [
        (T0, 9),
        (T0 + MINUTE, 2),
        (T0 + DAY, 3),
        (T0 + 2 * DAY, 4),
    ]
    assert set(unaffected_files) <= set(bronze.read().inputFiles())


def test_upsert_into_unpartitioned_table_preserves_unmatched_rows(spark, warehouse):
    table = replace(
        warehouse.bronze, spec=replace(warehouse.bronze.spec, partitioning=None)
    )
    table.append(frame(spark, [candle(T0, 1), candle(T0 + DAY, 2)]))
    table.upsert(frame(spark, [candle(T0, 9)]))
    assert read_closes(table) == [(T0, 9), (T0 + DAY, 2)]


def test_recover_completes_interrupted_upsert_exactly_once(
    spark, warehouse, monkeypatch
):
    bronze = warehouse.bronze
    bronze.append(frame(spark, [candle(T0, 1), candle(T0 + MINUTE, 2)]))

    def delete_files_and_crash(table, _):
        for file in Path(table.path).glob("day=*/*.parquet"):
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "overwrite", delete_files_and_crash)
        bronze.upsert(frame(spark, [candle(T0, 9)]))
    bronze.recover()
    bronze.append(frame(spark, [candle(T0 + HOUR, 3)]))
    bronze.recover()
    assert read_closes(bronze) == [(T0, 9), (T0 + MINUTE, 2), (T0 + HOUR, 3)]


def test_history_is_read_in_place_and_superseded_by_newer_rows(
    spark, warehouse, tmp_path
):
    history = save_table(
        frame(spark, [candle(T0, 1), candle(T0 + MINUTE, 2)]), str(tmp_path)
    )
    bronze = replace(warehouse.bronze, history=history)
    assert bronze.insert_new(frame(spark, [candle(T0, 5)])).isEmpty()
    for price in (8, 9):
        bronze.upsert(frame(spark, [candle(T0, price)]))
    assert read_closes(bronze) == [(T0, 9), (T0 + MINUTE, 2)]
    assert sorted(row.close for row in history.collect()) == [1, 2]


def test_overwrite_rejects_directory_with_unrelated_files(spark, warehouse, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = frame(spark, [candle(T0)])
    with pytest.raises(ValueError, match="refusing to overwrite"):
        save_table(df, str(tmp_path))
    with pytest.raises(ValueError, match="refusing to overwrite"):
        replace(warehouse.bronze, path=str(tmp_path)).overwrite(df)
    assert (tmp_path / "notes.txt").exists()


def test_footprint_read_is_unchanged_above_broadcast_limit(
    spark, warehouse, monkeypatch
):
    warehouse.bronze.append(
        frame(spark, map(candle, [T0, T0 + MINUTE, T0 + HOUR, T0 + DAY]))
    )
    affected = footprint.Footprint(
        warehouse.bronze, frame(spark, [candle(T0), candle(None)])
    )
    assert affected.read().count() == 2
    monkeypatch.setattr(footprint, "MAX_BROADCAST_CELLS", 0)
    assert affected.read().count() == 2


def test_footprint_pushes_time_filter_to_unpartitioned_scan(
    spark, warehouse, tmp_path, capsys
):
    timestamps = [
        -(2**63),
        -1,
        T0 // 1000,
        *(T0 + n * n * DAY for n in range(30)),
        2**63 - 1,
    ]
    history = save_table(
        frame(spark, map(candle, [*timestamps, T0 + 2 * DAY])), str(tmp_path)
    )
    batch = frame(spark, map(candle, timestamps))
    table_with_history = replace(warehouse.bronze, history=history)
    for table in (table_with_history, warehouse.bronze.moved_to(str(tmp_path))):
        existing_df = (
            footprint.Footprint(table, batch).read().select(*CANDLE_SCHEMA.names)
        )
        existing_df.explain("formatted")
        assert f"GreaterThanOrEqual(timestamp,{T0})" in capsys.readouterr().out
        assert_same_rows(existing_df, batch)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized = materialize(frame(spark, [candle(T0)]), "example")
    assert all(
        spark.conf.get(SCRATCH_DIR_CONF_KEY) in file
        for file in materialized.inputFiles()
    )


def test_scratch_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF_KEY):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_sink_keeps_latest_row_across_deletes_replays_and_snapshots(spark, tmp_path):
    def make_batch(**values):
        return frame(
            spark,
            [{"key": key, "value": value} for key, value in values.items()],
            KEY_VALUE_SCHEMA,
        )

    sink = UpsertSink(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=3)
    sink.upsert(make_batch(a=1, b=1, c=1), 0)
    sink.upsert(make_batch(a=None), 1, deletes=make_batch(b=1))
    sink.upsert(make_batch(a=99), 1)
    sink.upsert(make_batch(d=3), 2, deletes=make_batch(c=1))
    sink.upsert(make_batch(b=4), 3)
    assert dict(sink.read().collect()) == {"a": None, "b": 4, "d": 3}
    assert dict(sink.read(before_batch=2).collect()) == {"a": None, "c": 1}
    assert len({file.rpartition("/")[0] for file in sink.read().inputFiles()}) == 2
    assert len(sink.superseded()) == 3


def test_sink_ignores_and_rewrites_uncommitted_batch(spark, tmp_path):
    sink = UpsertSink(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    sink.upsert(frame(spark, [{"key": "a", "value": 1}], KEY_VALUE_SCHEMA), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert sink.read().isEmpty()
    sink.upsert(frame(spark, [{"key": "a", "value": 2}], KEY_VALUE_SCHEMA), 0)
    assert dict(sink.read().collect()) == {"a": 2}


def test_long_running_sink_avoids_root_listing_and_reads_few_files(
    spark, tmp_path, monkeypatch
):
    listing_spy = Mock(wraps=files.visible_names)
    monkeypatch.setattr(files, "visible_names", listing_spy)
    sink = UpsertSink(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=3)
    for batch_id in range(31):
        sink.upsert(
            frame(
                spark,
                [{"key": "ab"[batch_id % 2], "value": batch_id}],
                KEY_VALUE_SCHEMA,
            ),
            batch_id,
        )
        assert len(sink.read(before_batch=batch_id + 1).inputFiles()) <= 6
    restarted_sink = UpsertSink(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=3
    )
    assert dict(restarted_sink.read().collect()) == {"a": 30, "b": 29}
    assert call(spark, str(tmp_path)) not in listing_spy.call_args_list
    assert len(list(tmp_path.iterdir())) == 6
