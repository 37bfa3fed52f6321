"""Quality filtering with a short-circuit cascade of rules built from native Spark functions.

Each rule is profiled on a sample, and the rules are ordered by rejection rate divided by runtime.
Evaluation of a document stops at the first rule it fails. The order affects only the cost, never
whether the document is kept. The standard rules follow Rae et al. (2021), excluding the
English-specific ones.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.llm.text import (
    SPACE,
    WORD,
    bind,
    index_range,
    split_lines,
    null_to_empty,
    word_count,
    words,
)
from wickhouse.storage.scratch import staged

SAMPLE_ROWS = 2000
REPEAT_WINDOW = 8

# Timings within this many seconds of the baseline scan are indistinguishable from noise.
_TIMER_RESOLUTION = 0.005


@dataclass(frozen=True)
class QualityRule:
    """A named rejection condition. A condition that evaluates to null does not reject the row."""

    name: str
    fails: Column


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime and rejection rate, measured on a sample."""

    rule: QualityRule
    seconds: float
    rejected_share: float


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""
    starts = index_range(F.size(tokens) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(tokens, start + 1, REPEAT_WINDOW)

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.array_join(ngram_at(start), " ").alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, i - 1).words, F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(
            F.transform(
                F.filter(sorted_ngrams, is_duplicate), lambda ngram: ngram.start
            )
        )

    def count_covered_words(repeated_starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(repeated_starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(repeated_starts, non_overlapping_length),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    may_repeat = (
        _count_duplicates(
            F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
        )
        > 0
    )
    exact_count = bind(
        bind(F.sort_array(F.transform(starts, to_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return F.when(may_repeat, exact_count).otherwise(0).cast("long")


def text_metrics(text: str | Column = "text") -> dict[str, Column]:
    """Return the full-text metrics used by the standard rules. All are 0 for null text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by 8-grams that occur more than once.
    """
    text = null_to_empty(text)
    return {
        "n_words": word_count(text),
        "word_chars": F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long"),
        "n_symbols": _count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": _count_duplicates(_non_blank_lines(text)),
        "n_repeat_words": bind(words(text), _count_repeated_words),
    }


def base_rules(metrics: Mapping[str, Column]) -> list[QualityRule]:
    """Return rules rejecting texts with under 20 words or over 30% of words in repeated n-grams."""
    return [
        QualityRule("too_short", metrics["n_words"] < 20),
        QualityRule(
            "repeated_words", 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"]
        ),
    ]


def standard_rules(metrics: Mapping[str, Column] | None = None) -> list[QualityRule]:
    """Return the base rules plus checks for symbols, uppercase, repetition, lists and truncation.

    Pass precomputed :func:`text_metrics` columns to avoid recomputing them.
    """
    metrics = metrics or text_metrics()
    text = null_to_empty("text")
    n_words = metrics["n_words"]
    n_lines = F.size(_non_blank_lines(text))

    def exceeds_line_threshold(count: Column, max_fraction: float) -> Column:
        return bind(count, lambda n: (n >= 3) & (n > max_fraction * n_lines))

    return [
        *base_rules(metrics),
        QualityRule(
            "word_length", ~F.try_divide(metrics["word_chars"], n_words).between(2, 15)
        ),
        QualityRule("symbols", metrics["n_symbols"] > 0.25 * n_words),
        QualityRule("shouting", _count_matches(text, r"\p{Lu}") > 0.4 * F.length(text)),
        QualityRule(
            "few_letters",
            _count_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)") > 0.4 * n_words,
        ),
        QualityRule(
            "stutter",
            _count_matches(text, r"(?<!\S)(\S++)\s++(?=\1(?!\S))") > 0.3 * n_words,
        ),
        QualityRule(
            "repeated_lines", exceeds_line_threshold(metrics["n_dup_lines"], 0.5)
        ),
        QualityRule(
            "bullet_list",
            exceeds_line_threshold(_count_matches(text, r"(?m)^ *+[-*•‣▪] "), 0.9),
        ),
        QualityRule(
            "cut_off_lines",
            exceeds_line_threshold(_count_matches(text, r"(?m)(?:\.\.\.|…) *+$"), 0.3),
        ),
    ]


def _profile_condition(sample_df: DataFrame, condition: Column) -> tuple[float, float]:
    query = sample_df.agg(F.try_divide(F.count_if(condition), F.count("*")))
    start_time = time.perf_counter()
    [(selectivity,)] = query.collect()
    return time.perf_counter() - start_time, selectivity or 0.0


def estimate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Estimate each rule's cost and selectivity on a hash sample of about ``sample_rows`` rows."""
    stride = max(docs.count() // sample_rows, 1)
    hash_sample_df = docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(stride)) == 0
    )
    with staged(hash_sample_df.limit(2 * sample_rows), "rule-sample") as staged_df:
        sample_df = staged_df.coalesce(1)
        scan_seconds = min(
            _profile_condition(sample_df, F.octet_length("text") > size)[0]
            for size in range(2)
        )
        profiles = [_profile_condition(sample_df, rule.fails) for rule in rules]
    return [
        RuleEstimate(
            rule, max(seconds - scan_seconds, _TIMER_RESOLUTION), rejection_rate
        )
        for rule, (seconds, rejection_rate) in zip(rules, profiles)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejections per second, breaking ties by lowest runtime."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def first_failed_rule(rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule a row fails, or null. Later rules are not evaluated."""
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cascade = cascade.when(rule.fails, rule.name)
    return cascade


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first failed rule, to ``docs``.

    ``kept`` is deterministic. If a row fails several rules, ``rejected_by`` depends on the measured
    timings. Rows are evaluated independently of each other and of their ids, so duplicate rows get
    the same result. Null and empty texts fail the standard rules as too short. Empty input returns
    no rows.
    """
    rules = standard_rules() if rules is None else rules
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows))
    evaluated_df = docs.withColumn("rejected_by", first_failed_rule(ordered_rules))
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())
