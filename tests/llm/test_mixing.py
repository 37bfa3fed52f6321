"""Tests for source mixing: hand-computed targets and truncation to exact word budgets."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    sorted_rows,
    random_text,
    split_words,
)
from wickhouse.llm import queries
from wickhouse.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, "source string")


def sum_by_key(pairs):
    totals = Counter()
    for source, count in pairs:
        totals[source] += count
    return totals


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of 3,000 words, B is capped at 200 and the null source at 1,000; a and é split the rest 2:1.
    sizes = {"B": 100, "a": 700, "é": 700, None: 500}
    sources = [source for source, size in sizes.items() for _ in range(size // 20)]
    docs = make_documents_with_source(
        spark, [(n, random_text(n, 20), source) for n, source in enumerate(sources)]
    )
    plan = plan_mix(docs, round_robin_weights([5, 2, 1]), 1.5, 2).collect()
    targets = {"B": 200, "a": 1200, "é": 600, None: 1000}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == targets
    repartitioned_plan = plan_mix(
        docs.repartition(5), round_robin_weights([5, 2, 1]), 1.5, 2
    ).collect()
    assert sorted_rows(repartitioned_plan) == sorted_rows(plan)


def test_mix_matches_planned_word_counts_for_edge_case_rows(spark):
    rows = [(*row, "odd") for row in edge_case_rows()] + [
        (908, random_text(908, 80), None)
    ]
    rows += [(None, random_text(1, 33), None)] * 2 + [
        (n, random_text(n, 30), "unused") for n in range(9)
    ]
    weights = named_weights({"odd": 300, None: 1, "unused": -1})
    plan = plan_mix(make_documents_with_source(spark, rows), weights, 1.7, 3).collect()
    mixed = mix_sources(
        make_documents_with_source(spark, rows), weights, 1.7, 3
    ).collect()
    budgets = {row.source: round(row.target) for row in plan}
    assert len(plan) == len(rows) and budgets.pop("unused") == 0
    assert (
        sum_by_key((row.source, len(split_words(row.text))) for row in mixed) == budgets
    )
    texts = {row[0]: row[1] for row in rows}
    assert all(texts[row.doc_id].startswith(row.text) for row in mixed)
    assert sum(row.text != texts[row.doc_id] for row in mixed) <= len(budgets)
    assert_colliding_columns_unchanged(mixed)


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [(n, random_text(n, 5), "web", n) for n in range(2000)]
    rows += [(None, random_text(-1, 5), "web", n) for n in range(2000, 3000)]
    docs = make_documents_df(spark, rows, "source string, serial long")
    mixed = mix_sources(
        docs, named_weights({"web": 1}), volume=1.5, max_epochs=2
    ).collect()
    assert sorted(row.serial for row in mixed if row.epoch == 0) == list(range(3000))
    upsampled_serials = {row.serial for row in mixed if row.epoch == 1}
    assert len(mixed) == 4500 and len(upsampled_serials) == 1500
    assert 400 < sum(serial >= 2000 for serial in upsampled_serials) < 600


def test_mix_is_below_requested_volume_when_all_sources_are_capped(spark):
    docs = make_documents_with_source(
        spark, [(1, "a b c", "x"), (2, "d", "y"), (3, None, "z")]
    )
    plan = plan_mix(docs, named_weights({}, default=1), volume=9, max_epochs=2)
    assert dict(plan.select("doc_id", "taken").collect()) == {1: 6, 2: 2, 3: 0}


def test_query_meets_every_source_target(spark, larger_sample_dir, sample_texts):
    plan = queries.source_mix(spark, larger_sample_dir).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()}
    assert {row.doc_id: row["size"] for row in plan} == sizes
    assert all(0 <= row.taken <= 2 * row["size"] for row in plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sum_by_key((row.source, row.taken) for row in plan) == pytest.approx(
        targets, abs=0.5
    )


def test_empty_table(spark):
    assert (
        mix_sources(
            make_documents_with_source(spark, []), round_robin_weights([1])
        ).collect()
        == []
    )
