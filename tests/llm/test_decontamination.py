"""Tests for spaced-seed decontamination against a brute-force check of every alignment."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from wickhouse.llm import queries
from wickhouse.llm.decontamination import (
    FILTER_SLOTS,
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW_TOKENS,
    drop_contaminated,
    flag_contamination,
)
from wickhouse.llm.tables import read_corpus_table


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def overlaps(text, item):
    doc_words = dict(enumerate(text.split()))
    item_words = item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            doc_words.get(offset + i) == word for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(matches))
        ):
            return True
    return False


def test_seed_masks_tolerate_any_two_substitutions():
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_TOKENS - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(WINDOW_TOKENS), MAX_SUBSTITUTIONS):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize("filter_slots", [FILTER_SLOTS, 1])
def test_matches_brute_force_on_edited_passages(spark, filter_slots):
    rng = random.Random(5)
    items = [(size, random_text(size, size)) for size in (8, 10, 11, 12, 13, 20, 40)]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 3]) :]
        edited = [
            word if rng.random() > doc_id % 5 / 10 else "changed" for word in words
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [random_text(99, doc_id % 3), *edited, random_text(98, doc_id % 4)]
                ),
            )
        )
    result = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), filter_slots
    )
    expected = {
        doc_id: [item_id for item_id, item in items if overlaps(text, item)]
        for doc_id, text in rows
    }
    assert dict(result.select("doc_id", "item_ids").collect()) == expected
    assert 50 < sum(map(bool, expected.values())) < 250


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = random_text(1, 15)
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "one!"),
        (None, random_text(2, 15)),
    ]
    rows = [
        *edge_case_rows(),
        (None, question.upper().replace(" ", ",\n")),
        (5, f"{random_text(3, 20_000)} {random_text(2, 15)}"),
        (6, "one of many"),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    flagged = flag_contamination(docs, benchmark).filter("contaminated")
    assert dict(flagged.select("doc_id", "item_ids").collect()) == {
        None: [1],
        5: [],
        904: [4],
    }
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert len(clean_rows) == len(rows) - 3
    assert_colliding_columns_unchanged(clean_rows)


def test_query_flags_documents_quoting_benchmark_items(
    spark, larger_sample_dir, sample_texts
):
    def extract_ngrams(text, length):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[start:] for start in range(length))))

    items = [
        row.text
        for row in read_corpus_table(spark, larger_sample_dir, "benchmark").collect()
    ]
    result = queries.benchmark_leaks(spark, larger_sample_dir).collect()
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item, n) for item in items)) for n in (11, 4)
    )
    for doc_id, contaminated, _ in result:
        if contaminated:
            assert extract_ngrams(sample_texts[doc_id], 4) & short_ngrams
        else:
            assert not extract_ngrams(sample_texts[doc_id], 11) & long_ngrams
    assert len(result) == len(sample_texts) and any(row.contaminated for row in result)


def test_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
