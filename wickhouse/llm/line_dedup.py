"""Deduplicate blocks of lines across a corpus, such as menus, footers and quoted passages.

Documents are split by content-defined chunking: a rolling hash covers each pair of adjacent lines,
and a boundary is placed between them if that hash is a local minimum. Inserting lines elsewhere
does not shift a boundary, so copies of a block produce the same chunks except at its edges. Chunks
have at least two lines and about three on average.

Hashes only identify candidate duplicates. Removal is decided by exact comparison of the chunk
contents, and only the contents of candidate chunks are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.llm.rows import join_annotations, row_key
from wickhouse.llm.text import WORD, bind, index_range, split_lines
from wickhouse.storage.scratch import materialize

MIN_LINES = 2


def _rotate_left(bits: Column) -> Column:
    return F.shiftleft(bits, 1).bitwiseOR(F.shiftrightunsigned(bits, 63))


def _rolling_hashes(line_hashes: Column) -> Column:
    """Compute the cyclic polynomial hash of each line and the line before it."""
    return F.transform(
        line_hashes,
        lambda line_hash, i: _rotate_left(F.get(line_hashes, i - 1)).bitwiseXOR(
            line_hash
        ),
    )


def _chunk_starts(hashes: Column) -> Column:
    def is_chunk_start(i: Column) -> Column:
        current = hashes[i]
        return (i == 0) | (
            (current < F.get(hashes, i - 1)) & (current < F.get(hashes, i + 1))
        )

    return F.filter(index_range(F.size(hashes)), is_chunk_start)


def split_line_chunks(text: str | Column) -> Column:
    """Split a text into chunks of lines. Joining them with newlines restores the text."""

    def chunk_lines(lines: Column) -> Column:
        def split_at(starts: Column) -> Column:
            def build_chunk(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(lines))
                return F.array_join(F.slice(lines, start + 1, end - start), "\n")

            return F.transform(starts, build_chunk)

        line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return bind(bind(bind(line_hashes, _rolling_hashes), _chunk_starts), split_at)

    return bind(split_lines(text), chunk_lines)


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _chunk_numbers_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("row_key").agg(F.collect_set("number").alias("numbers"))


def _find_candidate_chunks(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return, per document, the ``numbers`` of the chunks whose hash repeats in the corpus."""
    chunks = docs.select(
        row_key(), F.posexplode(split_line_chunks("text")).alias("number", "chunk")
    )
    n_lines_with_words = F.size(
        F.filter(split_lines("chunk"), lambda line: line.rlike(WORD))
    )
    chunk_hashes = chunks.filter(n_lines_with_words >= min_lines).select(
        "row_key", "number", _chunk_hash(F.col("chunk")).alias("hash")
    )
    chunk_hashes = materialize(chunk_hashes, "chunk-hashes")
    duplicate_hashes = (
        chunk_hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return _chunk_numbers_by_document(
        chunk_hashes.join(materialize(duplicate_hashes, "repeated-hashes"), "hash")
    )


def find_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return, per ``row_key``, the ``numbers`` of the chunks that duplicate an earlier chunk.

    The numbers are indices into the result of :func:`split_line_chunks`.
    """

    def build_annotations(match: Column) -> dict[str, Column]:
        def select_candidates(chunks: Column) -> Column:
            def build_candidate(chunk_index: Column) -> Column:
                location = F.struct(
                    match.row_key.doc_id.isNull().alias("anonymous"),
                    match.row_key.alias("row_key"),
                    chunk_index.alias("number"),
                )
                return F.struct(
                    chunks[chunk_index].alias("chunk"), location.alias("place")
                )

            return F.transform(match.numbers, build_candidate)

        return {"nominees": bind(split_line_chunks("text"), select_candidates)}

    candidate_docs = join_annotations(
        docs, _find_candidate_chunks(docs, min_lines), build_annotations, "inner"
    )
    chunks = candidate_docs.select(F.inline("nominees"))
    first_occurrences = chunks.groupBy("chunk").agg(F.min("place").alias("first"))
    # Rebalancing leaves the join with plain exchanges, so Spark can split skewed partitions.
    duplicates = chunks.join(first_occurrences.hint("rebalance"), "chunk").filter(
        F.col("place") != F.col("first")
    )
    return _chunk_numbers_by_document(duplicates.select("place.*"))


def remove_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove duplicate chunks from ``docs`` and add ``n_lines`` and ``n_lines_removed``.

    A chunk is eligible if at least ``min_lines`` of its lines contain a word. Its first occurrence
    is kept, ordered by document id (nulls last) and then position. Duplicate rows count as one
    document and get the same result. A null text stays null and has zero lines, an empty text has
    one, and a text with all its chunks removed becomes empty. Empty input returns no rows.
    """

    def build_deduplicated_columns(duplicates: Column) -> dict[str, Column]:
        def join_remaining_chunks(chunks: Column) -> Column:
            remaining_indices = F.array_except(
                index_range(F.size(chunks)), duplicates.numbers
            )
            return F.array_join(
                F.transform(remaining_indices, lambda i: chunks[i]), "\n"
            )

        def count_removed_lines(chunks: Column) -> Column:
            return F.aggregate(
                duplicates.numbers,
                F.lit(0),
                lambda acc, i: acc + F.size(split_lines(chunks[i])),
            )

        is_unchanged = duplicates.isNull()
        chunks = split_line_chunks("text")
        n_lines = F.when(F.col("text").isNull(), 0).otherwise(
            F.size(split_lines("text"))
        )
        return {
            "text": F.when(is_unchanged, F.col("text")).otherwise(
                bind(chunks, join_remaining_chunks)
            ),
            "n_lines": n_lines.cast("long"),
            "n_lines_removed": F.when(is_unchanged, 0)
            .otherwise(bind(chunks, count_removed_lines))
            .cast("long"),
        }

    return join_annotations(
        docs, find_repeated_chunks(docs, min_lines), build_deduplicated_columns
    )
