"""Mix sources according to target weights, with exact word budgets.

Each document gets a deterministic pseudorandom key. A source's documents are sampled in key order
until its budget is reached, and the last one is truncated to fit. If the budget exceeds the
source's size, the whole source is first repeated for as many full epochs as fit.

Running totals are computed without sending a whole source to one task: keys are bucketed into
ranges, and each range is sorted independently and offset by the total of the preceding ranges.
Duplicate rows get a copy index and their own keys, so they are also spread across the ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.llm.rows import with_index_in_group, row_key, unused_column_name
from wickhouse.llm.text import truncate_words, index_range, word_count
from wickhouse.storage.scratch import materialize

# Maps a ``source`` column to its weight. Evaluated on a DataFrame with one row per source.
Weights = Callable[[Column], Column]

_RANGES_PER_PARTITION = 8


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None matches the null source."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def round_robin_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def get_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in pattern])[rank % len(pattern)]

    return get_weight


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Allocate ``target`` word counts by weight, redistributing the excess of capped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= capacity)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_size * volume - capped_size * max_epochs) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight


def _preceding_word_count(
    size_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(size_col).over(cumulative_window) - F.col(size_col)


def _duplicate_key() -> Column:
    """Return the key that identifies duplicate rows: the row key and the source."""
    return F.struct(row_key(), "source")


def _compute_sizes_and_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's key (``twins``) and word count (``size``), and the duplicated keys."""
    doc_sizes = docs.select(
        _duplicate_key().alias("twins"), word_count("text").alias("size")
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")
    duplicate_keys = (
        doc_sizes.groupBy("twins").count().filter(F.col("count") > 1).select("twins")
    )
    return doc_sizes, materialize(duplicate_keys, "mix-repeats")


def _with_copy_index(
    df: DataFrame, duplicate_keys: DataFrame, key_col: str, copy_col: str
) -> DataFrame:
    """Add ``copy_col``, an index among rows sharing ``key_col``. Only duplicates are shuffled."""
    with_default_index = df.withColumn(copy_col, F.lit(0).cast("long"))
    if duplicate_keys.isEmpty():
        return with_default_index
    duplicates = with_index_in_group(
        df.join(duplicate_keys.toDF(key_col), key_col, "semi"), key_col, copy_col
    )
    return with_default_index.join(
        duplicate_keys.toDF(key_col), key_col, "anti"
    ).unionByName(duplicates)


def _allocate_words(
    doc_sizes: DataFrame,
    duplicate_keys: DataFrame,
    weights: Weights,
    volume: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Add each row's ``copy`` index, source totals and allocated word count (``taken``)."""
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    num_partitions = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_bits = (_RANGES_PER_PARTITION * num_partitions).bit_length()
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.withColumn("origin", F.struct("twins.source"))
    keyed = (
        _with_copy_index(doc_sizes, duplicate_keys, "twins", "copy")
        .withColumn("key", F.xxhash64(F.lit(seed), "twins.row_key", "copy"))
        .withColumn("range", F.shiftright("key", 64 - range_bits))
    )

    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", F.greatest(weights(F.col("origin.source")), F.lit(0.0))
    )
    sources = _with_targets(materialize(sources, "mix-sources"), volume, max_epochs)
    ranges = (
        keyed.groupBy("origin", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn(
            "range_start", _preceding_word_count("range_size", ["origin"], ["range"])
        )
        .join(sources, "origin")
    )

    size = F.col("size")
    source_size = F.col("source_size")
    offset_in_range = _preceding_word_count(
        "size", ["origin", "range"], ["key", "twins", "copy"]
    )
    offset_in_source = F.col("range_start") + offset_in_range
    budget = F.round("target").cast("long")
    full_epochs = F.call_function("div", budget, F.greatest(source_size, F.lit(1)))
    partial_epoch_words = F.greatest(
        F.least(budget - full_epochs * source_size - offset_in_source, size), F.lit(0)
    )
    return keyed.join(ranges, ["origin", "range"]).withColumn(
        "taken", full_epochs * size + partial_epoch_words
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each row contributes to the mix, summed over all epochs.

    The total budget is ``volume`` times the word count of ``docs``, split across ``source`` values
    by weight. Each source is capped at ``max_epochs`` epochs; if all reach the cap, the mix is
    smaller. The result has ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target`` and ``taken``. Within a source, ``taken`` sums to the rounded target.

    Null is treated as a regular source, null and empty texts have size 0, and null or negative
    weights count as 0. Duplicate rows and rows with null ids are counted individually. Key ties
    are broken by id and text, so the result is deterministic. Empty input returns no rows.
    """
    return _allocate_words(
        *_compute_sizes_and_duplicates(docs), weights, volume, max_epochs, seed
    ).select(
        "twins.row_key.doc_id", "twins.source", "size", "source_size", "target", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per document and ``epoch``.

    The last document sampled from each source is truncated to fit the budget, and documents
    without words are dropped. Duplicate rows are treated as separate documents.
    """
    key_col, copy_col, allocation_col = (
        unused_column_name(docs, name) for name in ("twins", "copy", "share")
    )
    doc_sizes, duplicate_keys = _compute_sizes_and_duplicates(docs)
    plan = _allocate_words(
        doc_sizes, duplicate_keys, weights, volume, max_epochs, seed
    ).filter(F.col("taken") > 0)
    allocations = plan.select("twins", "copy", F.struct("taken", "size")).toDF(
        key_col, copy_col, allocation_col
    )

    allocated_words = F.col(allocation_col).taken
    size = F.col(allocation_col)["size"]
    sampled_docs = (
        _with_copy_index(
            docs.withColumn(key_col, _duplicate_key()),
            duplicate_keys,
            key_col,
            copy_col,
        )
        .join(materialize(allocations, "mix-shares"), [key_col, copy_col])
        .withColumn(
            "epoch", F.explode(index_range(F.ceil(allocated_words / size).cast("int")))
        )
    )
    remaining_words = allocated_words - F.col("epoch") * size
    text = F.when(
        remaining_words < size, truncate_words("text", remaining_words)
    ).otherwise(F.col("text"))
    return sampled_docs.withColumn("text", text).drop(key_col, copy_col, allocation_col)
