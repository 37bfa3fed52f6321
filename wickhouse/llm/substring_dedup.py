"""Substring deduplication: remove long passages that already occur in an earlier document.

A word is removed if it lies in a 50-word window that also occurs in a document with a smaller id.
Comparing all windows would shuffle many times the corpus size, so recompression prunes candidates:

1. Each window is assigned an anchor, its highest interior symbol. Consecutive windows with the same
   anchor form a segment. Only anchors shared by multiple documents can indicate a duplicate.
2. A segment whose anchor and digest occur in an earlier document is an exact duplicate. This
   handles full copies and the interior of long passages, however many documents contain them.
3. If an anchor has multiple distinct segments, as at a passage boundary, the first occurrence of
   each is compared window by window. Hot anchors are salted into small groups, and only the first
   occurrence of each window in a group is then compared across groups.

Two spans are considered equal if both their anchors and their 64-bit digests match.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.llm.recompression import find_window_anchors
from wickhouse.llm.rows import join_annotations, row_key
from wickhouse.llm.text import SPACE, WORD, bind, index_range, find_matches, encode_utf8
from wickhouse.storage.scratch import materialize

WINDOW_WORDS = 50
# Approximate number of distinct segments per group when salting a hot anchor. This only affects
# how the work is distributed, not the result.
HOT_ANCHOR_VARIANTS = 32

# Short documents are batched for recompression into blocks of about this many words.
_BLOCK_WORDS = 1 << 16
_SEGMENT_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, start int, windows int, anchor long"
)


def _hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    spans = map(
        word_hashes.data.__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64).view(np.int64)


def _iter_word_hash_blocks(
    texts: pa.Array, window: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield blocks of word hashes keyed by row index, skipping texts shorter than a window."""
    block, block_words = {}, 0
    for row_idx, text in enumerate(texts):
        word_hashes = _hash_words(text.as_py())
        if len(word_hashes) >= window:
            block[row_idx], block_words = word_hashes, block_words + len(word_hashes)
        if block_words >= _BLOCK_WORDS:
            yield block
            block, block_words = {}, 0
    if block:
        yield block


def _segment_block(
    keys: pa.Array, block: dict[int, np.ndarray], window: int
) -> pa.RecordBatch:
    # An anchor depends only on its window, so documents can be concatenated without separators.
    word_hashes = np.concatenate(list(block.values()))
    anchors = find_window_anchors(word_hashes, window)
    lengths = np.array([len(document) for document in block.values()])
    offsets = np.cumsum(lengths) - lengths
    limits = offsets + lengths - window + 1
    boundaries = np.union1d(
        np.flatnonzero(np.diff(anchors)) + 1, np.append(offsets, limits)
    )
    doc_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < limits[doc_idx]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    doc_idx = doc_idx[in_bounds]
    return pa.record_batch(
        {
            "row_key": keys.take(np.array(list(block))[doc_idx]),
            "start": (starts - offsets[doc_idx]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "anchor": anchors[starts],
            "digest": _hash_spans(word_hashes, starts, ends + window - 1),
        }
    )


def _segment_documents(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per segment with its ``start``, number of ``windows``, anchor and digest."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            yield from (
                _segment_block(keys, block, window)
                for block in _iter_word_hash_blocks(texts, window)
            )

    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        row_key(), encode_utf8("text")
    )
    return texts.mapInArrow(segment_batches, f"{_SEGMENT_SCHEMA}, digest long")


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments with a shared anchor, adding ``is_copy`` and the anchor's ``variants`` count.

    Counts are pre-aggregated and joined back from materialized tables, so that partitions skewed
    by hot anchors can be split.
    """
    doc_id = F.col("row_key.doc_id")
    anchors = segments.groupBy("anchor").agg(
        (F.min(doc_id) < F.max(doc_id)).alias("shared")
    )
    anchors = materialize(anchors.filter("shared").select("anchor"), "shared-anchors")
    shared = materialize(segments.join(anchors, "anchor"), "shared-segments")
    first_ids = shared.groupBy("anchor", "digest").agg(F.min(doc_id).alias("first_id"))
    first_ids = materialize(first_ids, "segment-variants")
    variant_counts = (
        first_ids.groupBy("anchor")
        .agg(F.count("*").alias("variants"))
        .hint("rebalance")
    )
    annotated = shared.join(
        first_ids.join(variant_counts, "anchor"), ["anchor", "digest"]
    )
    return annotated.withColumn("is_copy", doc_id > F.col("first_id")).drop(
        "digest", "first_id"
    )


def _with_window_digests(
    docs: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Add a ``digests`` array to ``segments`` with the digest of each window, in order."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, segment_lists = batch.columns
            digests = []
            for text, doc_segments in zip(texts, segment_lists):
                spans = zip(
                    *(
                        doc_segments.values.field(name).to_pylist()
                        for name in ("start", "windows")
                    )
                )
                starts = np.concatenate(
                    [np.arange(start, start + n) for start, n in spans]
                )
                digests.append(
                    _hash_spans(_hash_words(text.as_py()), starts, starts + window)
                )
            flattened = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            offsets = np.append(0, np.cumsum(flattened["windows"]))
            digest_lists = pa.ListArray.from_arrays(offsets, np.concatenate(digests))
            yield flattened.append_column("digests", digest_lists)

    fields = F.struct("row_key", "start", "windows", "anchor", "groups")
    segments_by_doc = segments.groupBy("row_key").agg(
        F.collect_set(fields).alias("segments")
    )
    matched_docs = join_annotations(
        docs,
        segments_by_doc,
        lambda annotation: {"segments": annotation.segments},
        "inner",
    )
    schema = f"{_SEGMENT_SCHEMA}, groups long, digests array<long>"
    return matched_docs.select(encode_utf8("text"), "segments").mapInArrow(
        hash_windows, schema
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        groups = combined["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def _compare_within_groups(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return runs of windows seen in an earlier document of the same group, flagged ``is_repeat``.

    If the anchor has multiple groups, also emit each remaining window for cross-group comparison.
    """
    counts = segments["windows"].to_numpy()
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(segment_idx)) - (np.cumsum(counts) - counts)[segment_idx]
    group = segments["group"].to_numpy()[segment_idx]
    digest = segments["digests"].flatten().to_numpy()
    doc_id = segments["row_key"].field("doc_id").to_numpy()[segment_idx]

    order = np.lexsort((doc_id, digest, group))
    is_first = np.append(
        True, (np.diff(group[order]) != 0) | (np.diff(digest[order]) != 0)
    )
    is_repeat = np.empty_like(is_first)
    is_repeat[order] = doc_id[order] > doc_id[order[is_first]][np.cumsum(is_first) - 1]

    run_starts = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1) & (offset > 0)))
    run_lengths = np.diff(run_starts, append=len(segment_idx))
    emit_mask = is_repeat[run_starts] | (
        segments["groups"].to_numpy()[segment_idx[run_starts]] > 1
    )
    run_starts, rows = run_starts[emit_mask], segment_idx[run_starts[emit_mask]]
    return pa.record_batch(
        {
            "row_key": segments["row_key"].take(rows),
            "start": (segments["start"].to_numpy()[rows] + offset[run_starts]).astype(
                np.int32
            ),
            "windows": run_lengths[emit_mask].astype(np.int32),
            "anchor": segments["anchor"].take(rows),
            "digest": digest[run_starts],
            "is_repeat": is_repeat[run_starts],
        }
    )


def _find_repeated_windows(
    docs: DataFrame, segments: DataFrame, window: int, hot_anchor_variants: int
) -> DataFrame:
    """Find runs of windows in ``segments`` that also occur in an earlier document's segments."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_compare_within_groups, _rebatch_by_group(batches))

    with_group_counts = segments.withColumn(
        "groups", F.ceil(F.col("variants") / hot_anchor_variants)
    )
    flagged = (
        _with_window_digests(docs, with_group_counts, window)
        .withColumn(
            "group",
            F.xxhash64("anchor", F.pmod(F.xxhash64("row_key"), F.col("groups"))),
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            compare_batches, f"{_SEGMENT_SCHEMA}, digest long, is_repeat boolean"
        )
    )
    doc_id = F.col("row_key.doc_id")
    join_keys = ["anchor", "digest"]
    remaining = flagged.filter(~F.col("is_repeat"))
    first_ids = (
        remaining.groupBy(*join_keys)
        .agg(F.min(doc_id).alias("first_id"))
        .hint("rebalance")
    )
    cross_group_repeats = (
        remaining.join(first_ids, join_keys)
        .filter(doc_id > F.col("first_id"))
        .drop("first_id")
    )
    return flagged.filter("is_repeat").unionByName(cross_group_repeats)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier.end < later.start, F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    hot_anchor_variants: int = HOT_ANCHOR_VARIANTS,
) -> DataFrame:
    """Return the repeated ``spans`` of each affected ``row_key`` as sorted, half-open word ranges."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    segments = materialize(_segment_documents(docs, window), "segments")
    shared = materialize(_find_shared_segments(segments), "judged-segments")
    duplicates = shared.filter("is_copy").select("row_key", "start", "windows")
    candidates = shared.filter(~F.col("is_copy") & (F.col("variants") > 1))
    runs = _find_repeated_windows(docs, candidates, window, hot_anchor_variants)
    repeats = duplicates.union(runs.select(*duplicates.columns))
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + window - 1).alias("end")
    )
    spans = F.sort_array(F.collect_list(span))
    return repeats.groupBy("row_key").agg(bind(spans, _merge_spans).alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""

    def concat_remaining(tokens: Column) -> Column:
        def slice_before_span(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1).end, F.lit(0))
            end = F.coalesce(F.get(spans, i).start, F.size(tokens))
            return F.slice(tokens, start + 1, end - start)

        return F.array_join(
            F.flatten(F.transform(index_range(F.size(spans) + 1), slice_before_span)),
            "",
        )

    return bind(find_matches(text, rf"\G{SPACE}*+{WORD}{SPACE}*"), concat_remaining)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    hot_anchor_variants: int = HOT_ANCHOR_VARIANTS,
) -> DataFrame:
    """Remove repeated passages from ``docs`` and add ``n_removed`` and ``removed_spans``.

    Words must match exactly, but whitespace between them is ignored. Windows are compared on the
    original input. Repeats within a document, or among rows with the same id, are kept. Texts that
    are null, empty or shorter than a window are unchanged. Rows with a null id cannot be ordered,
    so they are unchanged and do not affect other rows. Empty input returns no rows.
    """

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        spans = F.coalesce(annotation.spans, F.array())
        zero = F.lit(0).cast("long")
        text = F.when(annotation.isNull(), F.col("text")).otherwise(
            _remove_spans(F.col("text"), annotation.spans)
        )
        return {
            "text": text,
            "n_removed": F.aggregate(
                spans, zero, lambda acc, span: acc + span.end - span.start
            ),
            "removed_spans": spans,
        }

    return join_annotations(
        docs,
        find_repeated_spans(docs, window, hot_anchor_variants),
        build_output_columns,
    )
