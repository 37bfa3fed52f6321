"""Tests for quality rules: metrics against a Python reference, ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    sorted_rows,
    random_text,
    split_words,
)
from wickhouse.llm import queries
from wickhouse.llm.quality_rules import (
    RuleEstimate,
    QualityRule,
    apply_rules,
    estimate_rules,
    first_failed_rule,
    order_rules,
    standard_rules,
    text_metrics,
)


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[start:] for start in range(8))))
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(8)
    fragments, weights = ["a ", "b\n", "#<\r\n", " \n"], [9, 3, 1, 1]
    rows = [
        *edge_case_rows(),
        *((n, "".join(rng.choices(fragments, weights, k=n))) for n in range(80)),
    ]
    metrics_df = make_documents_df(spark, rows).select(
        "doc_id", *text_metrics().values()
    )
    assert sorted_rows(metrics_df.collect()) == sorted_rows(
        (n, *reference_text_metrics(text)) for n, text in rows
    )


def test_query_matches_reference_metrics_and_keeps_high_quality_documents(
    spark, larger_sample_dir, sample_texts, sample_labels
):
    result_df = queries.quality_verdicts(spark, larger_sample_dir)
    result = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in sample_texts.items():
        metrics = reference_text_metrics(text)
        failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        assert result[doc_id][1:7] == (*metrics, failed) and not (
            failed and result[doc_id].kept
        )
    n_correct = sum(
        result[doc_id].kept == bool(label) for doc_id, label in sample_labels.items()
    )
    assert n_correct >= 0.97 * len(sample_labels)


def test_each_standard_rule_rejects_violating_text(spark):
    lines = [random_text(n, 6) for n in range(6)]
    text_by_rule = {
        None: random_text(1, 20),
        "too_short": random_text(1, 19),
        "repeated_words": f"{random_text(1, 8)} {random_text(2, 30)} {random_text(1, 8)}",
        "word_length": " ".join(word * 4 for word in random_text(1, 30).split()),
        "symbols": random_text(1, 30).replace(" ", "## "),
        "shouting": random_text(1, 30).upper(),
        "few_letters": " ".join(map(str, range(100, 130))),
        "stutter": " ".join(f"{word} {word}" for word in random_text(1, 15).split()),
        "repeated_lines": "\n".join([random_text(1, 40), *["more"] * 5]),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs = make_documents_df(spark, list(enumerate(text_by_rule.values())))
    assert (
        dict(docs.select(first_failed_rule(standard_rules()), "text").collect())
        == text_by_rule
    )


def test_rules_handle_edge_case_rows(spark):
    result = apply_rules(
        make_documents_df(spark, [*edge_case_rows(), (None, random_text(1, 40))])
    ).collect()
    assert sorted(row.doc_id or 0 for row in result if row.kept) == [
        -909,
        0,
        907,
        908,
        908,
    ]
    assert_colliding_columns_unchanged(result)


def test_rules_are_ordered_by_rejections_per_second():
    stats_by_rule = {
        "idle": (0.1, 0.0),
        "slow": (10, 0.9),
        "best": (0.1, 0.2),
        "free": (0.01, 0.0),
    }
    estimates = [
        RuleEstimate(QualityRule(name, None), *stats)
        for name, stats in stats_by_rule.items()
    ]
    assert [rule.name for rule in order_rules(estimates)] == [
        "best",
        "slow",
        "free",
        "idle",
    ]


def test_selectivity_is_estimated_on_a_sample(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    rules = [
        QualityRule("quarter", F.col("doc_id") % 4 == 0),
        QualityRule("unknown", F.lit(None) > 1),
    ]
    quarter, unknown = estimate_rules(docs, rules, sample_rows=500)
    assert 0.18 < quarter.rejected_share < 0.32 and unknown.rejected_share == 0


def test_rules_short_circuit_after_first_failure(spark):
    rules = [
        QualityRule("first", F.col("id") >= 0),
        QualityRule("never", F.raise_error("reached").isNull()),
    ]
    assert spark.range(2).select(first_failed_rule(rules)).collect() == [("first",)] * 2


def test_empty_table(spark):
    assert apply_rules(make_documents_df(spark, [])).collect() == []
