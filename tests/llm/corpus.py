"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *"row_key found key range copy share clean score size nominees segments numbers".split(),
    *"part earlier twins count taken".split(),
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, word_count: int) -> str:
    """Generate random words. Different seeds give non-overlapping text at any length."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeilmnorstué", k=5)) for _ in range(word_count)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a DataFrame of id, text and ``extra_fields``, plus the ``COLLIDING_COLUMNS``."""
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string{extra_fields and ', '}{extra_fields}"
    )
    return docs.coalesce(2).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def assert_colliding_columns_unchanged(rows: list) -> None:
    """Assert that ``rows`` is non-empty and the colliding columns kept their original values."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, short, repetitive, long and copied texts, and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "One"),
        (905, "ÉTÉ İstanbul 😀 x\x00y\x1cz"),
        (906, "again " * 400),
        (907, random_text(907, 30_000)),
        (908, random_text(908, 80)),
        (908, random_text(908, 80)),
        (-909, random_text(908, 80)),
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
