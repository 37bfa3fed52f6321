"""Tests for line-chunk deduplication against a sequential Python reference implementation."""

import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    sorted_rows,
    random_text,
    split_words,
)
from wickhouse.llm import line_dedup, queries


def reference_chunks(text):
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        ((a << 1 | a >> 63) ^ b ^ 2**63) % 2**64 for a, b in zip(hashes, hashes[1:])
    ]
    triples = enumerate(
        zip(rolling_hashes, rolling_hashes[1:], rolling_hashes[2:]), start=2
    )
    boundaries = [
        i
        for i, (prev_hash, curr_hash, next_hash) in triples
        if prev_hash > curr_hash < next_hash
    ]
    return [
        tuple(lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


def reference_dedup(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts, key=lambda x: (x is None, x)):
        if texts[doc_id] is None:
            result[doc_id] = (doc_id, None, 0, 0)
            continue
        retained_lines = []
        n_lines = texts[doc_id].count("\n") + 1
        for chunk in reference_chunks(texts[doc_id]):
            if chunk not in seen or sum(bool(split_words(line)) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        result[doc_id] = (
            doc_id,
            "\n".join(retained_lines),
            n_lines,
            n_lines - len(retained_lines),
        )
    return result


def random_lines(seed, count):
    return [random_text(1000 * seed + i, 4) for i in range(count)]


def shifted_copies():
    shared_lines = random_lines(0, 40)
    return [
        (n, "\n".join([*random_lines(n, n), *shared_lines, *random_lines(50 + n, 3)]))
        for n in range(1, 9)
    ]


def assert_matches_reference(spark, rows):
    result = line_dedup.remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    expected = reference_dedup(dict(rows))
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_lines_removed) for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(expected[doc_id] for doc_id, _ in rows)
    assert_colliding_columns_unchanged(result)
    return {row.doc_id: row for row in result}


def test_query_matches_reference(spark, larger_sample_dir, sample_texts):
    result = queries.repeated_line_chunks(spark, larger_sample_dir).collect()
    assert sorted_rows(result) == sorted_rows(reference_dedup(sample_texts).values())


def test_removes_duplicate_blocks_at_any_offset_and_handles_edge_cases(spark):
    rows = [
        *shifted_copies(),
        *edge_case_rows(),
        (None, "\n".join(random_lines(0, 40))),
        (20, "\n" * 30),
        (21, "\n" * 30),
        (22, "\r\n".join(random_lines(22, 30) * 2)),
        (23, "\n".join(random_lines(100, 20_000))),
        *[(24, "two\nlines")] * 2,
        (25, "two\nlines"),
    ]
    result = assert_matches_reference(spark, rows)
    assert result[1].n_lines_removed == 0 and result[25].text == ""
    for doc_id in range(2, 9):
        assert result[doc_id].n_lines_removed >= 30
        assert set(random_lines(doc_id, doc_id)) <= set(result[doc_id].text.split("\n"))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: F.length(chunk) % 2)
    assert_matches_reference(spark, shifted_copies())


def test_empty_table(spark):
    assert (
        line_dedup.remove_repeated_chunks(make_documents_df(spark, [])).collect() == []
    )
