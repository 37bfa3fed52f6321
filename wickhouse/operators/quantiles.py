"""Quantiles of groups that are too large for a single task's memory."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import ColumnOrName, integer_div
from wickhouse.functions.arrays import count_leading

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 4_000


def approximate_quantiles(
    grouped: GroupedData,
    value: ColumnOrName,
    levels: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs``, then one column per named quantile from a single mergeable sketch."""
    quantiles = F.percentile_approx(value, list(levels.values()), _RANK_ACCURACY)
    columns = {name: F.col("quantiles")[index] for index, name in enumerate(levels)}
    return (
        grouped.agg(*extra_aggs, quantiles.alias("quantiles"))
        .withColumns(columns)
        .drop("quantiles")
    )


def _find_median_bounds(
    chunks: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Return each group's two middle ranks and a ``floor`` and ``ceiling`` bounding their values.

    Every ``stride``-th value of a chunk is sampled. At least j * stride values are at or below a
    group's j-th smallest sample, and fewer than (j - 1 + chunks) * stride are strictly below it.
    """
    samples = F.filter("values", lambda _, index: index % stride == stride - 1)
    sampled_chunks = chunks.select(
        *keys, samples.alias("marks"), F.size("values").alias("size")
    )
    summary = sampled_chunks.groupBy(*keys).agg(
        F.sort_array(F.flatten(F.collect_list("marks"))).alias("marks"),
        F.count("*").alias("chunks"),
        integer_div(F.sum("size") + 1, 2).alias("lower_rank"),
        (integer_div(F.sum("size"), 2) + 1).alias("upper_rank"),
    )

    def get_sample(index: Column, default: float) -> Column:
        return F.coalesce(F.get("marks", index.cast("int")), F.lit(default))

    lower_bound = get_sample(
        integer_div("lower_rank", stride) - F.col("chunks"), -math.inf
    )
    upper_bound = get_sample(integer_div(F.col("upper_rank") - 1, stride), math.inf)
    return summary.select(
        *keys,
        "lower_rank",
        "upper_rank",
        lower_bound.alias("floor"),
        upper_bound.alias("ceiling"),
    )


def median_of_chunks(
    chunks: DataFrame, keys: Sequence[str], stride: int = 64
) -> DataFrame:
    """Compute the exact ``median`` per key from sorted ``values`` arrays of finite numbers.

    A systematic sample of each chunk bounds the median, and only the values within those bounds are
    aggregated: about ``stride`` per chunk. ``chunks`` is scanned twice.
    """
    lower_bound = F.col("floor")
    upper_bound = F.col("ceiling")
    end_index = count_leading("values", lambda value: value < upper_bound)
    slice_length = F.greatest(end_index - F.col("below"), F.lit(0))
    candidates = (
        chunks.join(_find_median_bounds(chunks, keys, stride), list(keys))
        .withColumn(
            "below", count_leading("values", lambda value: value <= lower_bound)
        )
        .withColumn("inside", F.slice("values", F.col("below") + 1, slice_length))
    )
    merged = candidates.groupBy(
        *keys, "lower_rank", "upper_rank", "floor", "ceiling"
    ).agg(
        F.sum("below").alias("below"),
        F.sort_array(F.flatten(F.collect_list("inside"))).alias("inside"),
    )

    def get_value_at_rank(rank_col: str) -> Column:
        index = F.col(rank_col) - F.col("below") - 1
        in_bounds = index < F.size("inside")
        candidate = F.get("inside", index.cast("int"))
        return (
            F.when(index < 0, lower_bound)
            .when(in_bounds, candidate)
            .otherwise(upper_bound)
        )

    median = (get_value_at_rank("lower_rank") + get_value_at_rank("upper_rank")) / 2
    return merged.select(*keys, median.alias("median"))
