"""Column expressions for text processing, using built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import ColumnOrName

# Words are delimited by ASCII whitespace, exactly matching Python's ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def find_matches(text: ColumnOrName, pattern: str | Column, group: int = 0) -> Column:
    """Return all regex matches in order, treating null text as empty."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), group)


def words(text: ColumnOrName) -> Column:
    """Split text into words, returning an empty array for null."""
    return find_matches(text, WORD)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("long")


def truncate_words(text: ColumnOrName, max_words: Column) -> Column:
    """Truncate text after ``max_words`` words, preserving whitespace up to that point."""
    return F.array_join(
        F.slice(find_matches(text, rf"\G{SPACE}*+{WORD}"), 1, max_words.cast("int")), ""
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds. Joining the result with line feeds restores the text."""
    return F.split(null_to_empty(text), "\n")


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
