"""Tests that shard assignment is complete, balanced and deterministic."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    sorted_rows,
    random_text,
)
from wickhouse.llm import queries
from wickhouse.llm.sharding import assign_shards, write_shards


def expected_record_size(text):
    return len((text or "").encode()) + 1


def assert_balanced(assignments, num_shards, tolerance):
    """Assert contiguous slots and balanced shard sizes, given (shard, slot, size) per record."""
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for shard, slot, size in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = sum(shard_sizes) / num_shards
    max_deviation = max(tolerance * mean_size, *(size for *_, size in assignments))
    assert all(
        abs(shard_size - mean_size) <= max_deviation for shard_size in shard_sizes
    )


def test_balanced_shards_assigns_each_document_once(
    spark, larger_sample_dir, sample_texts
):
    result = queries.balanced_shards(spark, larger_sample_dir).collect()
    expected = [
        (n, expected_record_size(text), zlib.crc32(text.encode()))
        for n, text in sample_texts.items()
    ]
    assert sorted_rows(row[:3] for row in result) == sorted_rows(expected)
    assert {(row.law, row.grown_shard) for row in result} == {("bytes", None)}
    assert_balanced([(row.shard, row.slot, row["size"]) for row in result], 8, 0.01)


def test_splits_only_oversized_duplicate_groups(spark):
    rows = [(n, random_text(0 if n % 3 == 0 else n // 6, 12)) for n in range(6000)]
    result = assign_shards(make_documents_df(spark, rows), 8, tolerance=0.02).collect()
    assert_balanced(
        [(row.shard, row.slot, expected_record_size(row.text)) for row in result],
        8,
        0.02,
    )
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        random_text(0, 12)
    ]
    reordered_df = assign_shards(
        make_documents_df(spark, rows[::-1]).repartition(3), 8, tolerance=0.02
    )
    assert sorted_rows(reordered_df.collect()) == sorted_rows(result)


@pytest.mark.parametrize("doc_id", [7, None])
def test_splits_heavily_duplicated_row_across_shards(spark, doc_id):
    rows = [
        (n, random_text(n, 12)) if n % 3 else (doc_id, random_text(0, 12))
        for n in range(6000)
    ]
    result = assign_shards(make_documents_df(spark, rows), 8, tolerance=0.02).collect()
    assert sorted_rows(row[:2] for row in result) == sorted_rows(rows)
    assert_balanced(
        [(row.shard, row.slot, expected_record_size(row.text)) for row in result],
        8,
        0.02,
    )
    assert_colliding_columns_unchanged(result)
    reordered_df = assign_shards(
        make_documents_df(spark, rows[::-1]).repartition(3), 8, tolerance=0.02
    )
    assert sorted_rows(reordered_df.collect()) == sorted_rows(result)


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (None, None),
        (None, "x"),
        *[(n, random_text(n, 900)) for n in range(90)],
    ]
    sharded_df = assign_shards(make_documents_df(spark, rows), 3)
    result = sharded_df.collect()
    assert sorted_rows(row[:2] for row in result) == sorted_rows(rows)
    assert_balanced(
        [(row.shard, row.slot, expected_record_size(row.text)) for row in result],
        3,
        0.01,
    )
    assert_colliding_columns_unchanged(result)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in result)))


def test_empty_table(spark):
    assert (
        assign_shards(make_documents_df(spark, []), 8).select("shard", "slot").collect()
        == []
    )
