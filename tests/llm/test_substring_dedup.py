"""Tests for substring deduplication against a brute-force index of all word windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    sorted_rows,
    random_text,
    split_words,
)
from wickhouse.llm import queries
from wickhouse.llm.recompression import find_window_anchors
from wickhouse.llm.substring_dedup import remove_repeated_passages


def reference_kept_words(texts, window):
    first_doc_by_window, kept_words_by_doc = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return kept_words_by_doc


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 9), st.integers(1, 60))
def test_equal_windows_have_equal_anchors_regardless_of_context(
    seed, vocab_size, window
):
    rng = np.random.default_rng(seed)
    vocab = rng.integers(2**64, size=vocab_size, dtype=np.uint64)
    passage = rng.choice(vocab, window + 5)
    parts = [part for size in range(9) for part in (rng.choice(vocab, size), passage)]
    word_hashes = np.concatenate(parts)
    anchor_by_window = {}
    for start, anchor in enumerate(find_window_anchors(word_hashes, window)):
        assert (
            anchor_by_window.setdefault(
                word_hashes[start : start + window].tobytes(), anchor
            )
            == anchor
        )
    assert (
        find_window_anchors(passage[:window], window)[0]
        == anchor_by_window[passage[:window].tobytes()]
    )


def test_most_adjacent_windows_share_an_anchor():
    word_hashes = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    assert (
        np.count_nonzero(np.diff(find_window_anchors(word_hashes, 50)))
        < len(word_hashes) / 10
    )


def test_repeated_passages_match_brute_force(spark, larger_sample_dir, sample_texts):
    expected = []
    for doc_id, kept_words in reference_kept_words(sample_texts, 50).items():
        word_count = len(split_words(sample_texts[doc_id]))
        digest = hashlib.sha256(" ".join(kept_words).encode())
        expected.append(
            (doc_id, word_count, word_count - len(kept_words), digest.hexdigest())
        )
    result_df = queries.repeated_passages(spark, larger_sample_dir)
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize("window, crowded_variants", [(50, 32), (50, 1), (7, 3)])
def test_handles_edge_case_rows_and_high_frequency_passage(
    spark, window, crowded_variants
):
    rng = random.Random(window)
    passage = random_text(1, 70).split()
    rows = [
        *edge_case_rows(),
        (950, "again " * 50),
        (951, "tick tock " * 40),
        (952, "tock tick " * 26),
    ]
    for doc_id in range(120):
        excerpt = " ".join(passage[rng.randint(0, 12) : rng.randint(58, 70)])
        rows.append(
            (
                doc_id,
                f"{random_text(1000 + doc_id, 9)}\n{excerpt}\t{random_text(2000 + doc_id, 30)}",
            )
        )
        rows.append(
            (200 + doc_id, " ".join(rng.choices("ab", [30, 1], k=rng.randint(40, 90))))
        )
    docs_df = make_documents_df(spark, [*rows, (None, " ".join(passage))])
    result = remove_repeated_passages(docs_df, window, crowded_variants).collect()
    assert len(result) == len(rows) + 1
    expected = reference_kept_words(dict(rows), window) | {None: passage}
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    assert_colliding_columns_unchanged(result)


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c"), (2, " x\ny a  b\nc z\t a b c"), (3, None), (4, "p q r p q r")]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window=3
    ).orderBy("doc_id")
    assert result_df.select("text", "n_removed", "removed_spans").collect() == [
        ("a b c", 0, []),
        (" x\ny z\t ", 6, [(2, 5), (6, 9)]),
        (None, 0, []),
        ("p q r p q r", 0, []),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
