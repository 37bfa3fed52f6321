"""Detect benchmark passages in training documents using spaced seeds and built-in Spark functions.

Tokens are lowercased runs of letters and digits. A document overlaps a benchmark item if, in some
alignment, 11 of 13 consecutive tokens match. A passage is therefore still detected after changes
to its case, its punctuation or every seventh word.

A seed is the hash of the tokens at a mask's 1 positions (Ma et al., 2002). For any two
substitutions within 13 positions, one of the two masks can be placed to avoid both, so seeding has
no false negatives. Documents and items are joined on seed, and each candidate match is verified
against its surrounding tokens.

A corpus has too many seeds to shuffle, so they are prefiltered with a Bloom filter of the
benchmark seeds. The filter's size is bounded regardless of the size of the benchmark.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.llm.rows import join_annotations, row_key, unused_column_name
from wickhouse.llm.text import bind, index_range, find_matches
from wickhouse.storage.scratch import materialize

SEED_MASKS = ("11001111", "11101011")
WINDOW_TOKENS = 13
MAX_SUBSTITUTIONS = 2
# Maximum Bloom filter rows, two longs each (32 MB in total). Sized for about 15 million seeds.
FILTER_SLOTS = 1 << 21

_SEED_SPAN = len(SEED_MASKS[0])
# How far a window containing a seed can extend past it on either side.
_PADDING_TOKENS = WINDOW_TOKENS - _SEED_SPAN
# Chinese and Japanese are written without spaces, so each of their characters is a token.
_TOKEN_PATTERN = r"[぀-ヿ㐀-鿿]|[\p{L}\p{N}\p{M}&&[^぀-ヿ㐀-鿿]]++"
_FILTER_BITS_PER_SEED = 4


def _tokenize(df: DataFrame, key: str | Column) -> DataFrame:
    """Return each text's token count (``length``) and hashed ``tokens``, null-padded at both ends.

    Texts shorter than a seed are zero-filled, so a single seed position spans the whole text.
    """

    def hash_and_pad(raw_tokens: Column) -> Column:
        padding = F.array_repeat(F.lit(None).cast("long"), _PADDING_TOKENS)
        zeros = F.array_repeat(F.lit(0).cast("long"), _SEED_SPAN - F.size(raw_tokens))
        tokens = F.concat(
            padding,
            F.transform(raw_tokens, lambda token: F.xxhash64(token)),
            zeros,
            padding,
        )
        return F.array(
            F.struct(F.size(raw_tokens).alias("length"), tokens.alias("tokens"))
        )

    tokenized = df.select(
        key, F.inline(bind(find_matches(F.lower("text"), _TOKEN_PATTERN), hash_and_pad))
    )
    return tokenized.filter(F.col("length") > 0)


def _extract_seeds(tokenized: DataFrame) -> DataFrame:
    """Return one row per ``position`` and mask, with its ``seed`` and context (``around``)."""
    seed_start = F.col("position") + _PADDING_TOKENS
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *(
                F.get("tokens", seed_start + offset)
                for offset, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_index, mask in enumerate(SEED_MASKS)
    ]
    positions = F.sequence(F.lit(0), F.greatest(F.col("length") - _SEED_SPAN, F.lit(0)))
    return (
        tokenized.withColumn("position", F.explode(positions))
        .withColumn("seed", F.explode(F.array(*seeds)))
        .withColumn(
            "around",
            F.slice("tokens", F.col("position") + 1, _SEED_SPAN + 2 * _PADDING_TOKENS),
        )
        .drop("tokens")
    )


def _prefilter_seeds(
    seeds: DataFrame, benchmark_seeds: DataFrame, num_slots: int
) -> DataFrame:
    """Filter ``seeds`` with a Bloom filter of ``benchmark_seeds``. A few false positives remain."""
    slot = F.pmod("seed", F.lit(num_slots))
    one = F.lit(1).cast("long")
    bit_offsets = [
        F.shiftright("seed", 58 - 6 * n).cast("int")
        for n in range(_FILTER_BITS_PER_SEED)
    ]
    flags = [F.call_function("shiftleft", one, offset) for offset in bit_offsets]
    bitmask = reduce(lambda left, right: left.bitwiseOR(right), flags)
    bloom_filter = benchmark_seeds.groupBy(slot.alias("slot")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (slot == F.col("slot")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    return seeds.join(F.broadcast(bloom_filter), might_contain, "semi")


def _max_window_matches(left: str, right: str) -> Column:
    """Return the maximum number of matching tokens in any window of two aligned token arrays."""

    def max_matches(match_flags: Column) -> Column:
        def count_matches(start: Column) -> Column:
            return F.size(
                F.filter(
                    F.slice(match_flags, start + 1, WINDOW_TOKENS),
                    lambda is_match: is_match,
                )
            )

        return F.array_max(
            F.transform(index_range(F.lit(_PADDING_TOKENS + 1)), count_matches)
        )

    return bind(F.zip_with(left, right, lambda x, y: x == y), max_matches)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, filter_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Return verified matches as ``row_key``, token ``position`` in the document and ``item_id``.

    Items with fewer than 11 tokens require an exact match. Items with fewer than 8 could occur by
    chance, so they must match the entire document. Null texts and texts without tokens never
    match. A span shared by several items, such as a template, is deduplicated before the join and
    reported under the smallest item id.
    """
    min_matches = F.least(
        F.greatest("length", F.lit(_SEED_SPAN)),
        F.lit(WINDOW_TOKENS - MAX_SUBSTITUTIONS),
    )
    benchmark_seeds = (
        _extract_seeds(_tokenize(benchmark, "item_id"))
        .groupBy(
            "seed", F.col("around").alias("around_in_item"), min_matches.alias("needed")
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    benchmark_seeds = materialize(benchmark_seeds, "benchmark-seeds")
    candidates = _prefilter_seeds(
        _extract_seeds(_tokenize(docs, row_key())), benchmark_seeds, filter_slots
    )
    is_overlap = _max_window_matches("around", "around_in_item") >= F.col("needed")
    return (
        candidates.join(benchmark_seeds, "seed")
        .filter(is_overlap)
        .select("row_key", "position", "item_id")
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, filter_slots: int
) -> DataFrame:
    contaminated = (
        find_overlaps(docs, benchmark, filter_slots)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    # Materialize so Spark knows the size and can broadcast a small result without shuffling text.
    return materialize(contaminated, "benchmark-leaks")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, filter_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted ``item_ids`` found by :func:`find_overlaps`.

    Each row is evaluated on its own text, so duplicate rows get the same result and ids may be
    null. An item with a null id flags documents but is not listed. An empty benchmark flags nothing.
    """

    def build_annotations(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "item_ids": F.coalesce(match.item_ids, F.array()),
        }

    return join_annotations(
        docs, _find_contaminated(docs, benchmark, filter_slots), build_annotations
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, filter_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    clean_col = unused_column_name(docs, "clean")
    contaminated = _find_contaminated(docs, benchmark, filter_slots)
    return (
        join_annotations(docs, contaminated, lambda match: {clean_col: match.isNull()})
        .filter(clean_col)
        .drop(clean_col)
    )
