"""Expressions over sorted arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import ColumnOrName


def sorted_median(values: ColumnOrName) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even lengths."""
    length = F.size(values)
    lower = F.get(values, F.shiftright(length - 1, 1))
    upper = F.get(values, F.shiftright(length, 1))
    return (lower + upper) / 2


def count_leading(
    values: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Count values matching ``predicate`` by binary search. Matches must form an array prefix."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            predicate(F.get(values, candidate_count - 1)), candidate_count
        ).otherwise(count)

    exponents = F.sequence(F.log2(F.size(values) + 1).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), advance)
