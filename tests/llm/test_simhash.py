"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    sorted_rows,
    random_text,
    split_words,
)
from wickhouse.llm import queries, simhash


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        format(xxhash.xxh64_intdigest(b" ".join(shingle), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_simhash_groups_match_brute_force(spark, larger_sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    group_ids = reference_connected_components(fingerprints, close(fingerprints, 2))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted_rows(
        queries.simhash_groups(spark, larger_sample_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("radius, tile_size", [(2, 4096), (2, 1), (3, 8), (0, 8)])
def test_similarity_edges_preserve_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    signed_values = {value - (value >> 63 << 64) for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = simhash.build_similarity_edges(fingerprints_df, radius, tile_size).collect()
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(
        signed_values, close({value: value for value in signed_values}, radius)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (None, random_text(908, 80).upper().replace("É", "é")),
        (None, random_text(1, 60)),
    ]
    docs_df = make_documents_df(spark, rows)
    groups = simhash.find_near_duplicate_groups(docs_df).collect()
    group_ids = [901, 901, 901, 904, 905, 906, 907, -909, -909, -909, -909, None]
    expected = [
        (row[0], reference_fingerprint(row[1]), group_id)
        for row, group_id in zip(rows, group_ids)
    ]
    assert sorted_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == sorted_rows(expected)

    deduplicated_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [
        -909,
        0,
        901,
        904,
        905,
        906,
        907,
    ]
    assert list(deduplicated_rows[0].asDict()) == docs_df.columns
    assert_colliding_columns_unchanged(deduplicated_rows)


def test_partially_deduplicates_repeated_rows_before_shuffle(spark, capsys):
    rows = [
        (n, random_text(n, 20)) if n % 3 else (None, random_text(0, 20))
        for n in range(90)
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    deduplicated_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert sorted_rows(row[:2] for row in deduplicated_df.collect()) == sorted_rows(
        set(rows)
    )


def test_empty_table(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
