"""Small expression helpers that behave the same with and without ANSI mode."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs; null if none matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def integer_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform truncating integer division without casting to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def relative_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return ``(value - previous) / previous``, or null if ``previous`` is null or zero."""
    previous = as_column(previous)
    return F.try_divide(as_column(value) - previous, previous)
