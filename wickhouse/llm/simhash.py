"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled Hamming search.

Flipping a bit changes the popcount by one, so the difference between two fingerprints' popcounts is
a lower bound on their Hamming distance. The bound still holds when the 64 bits are split into
ranges and the per-range differences are summed. A tile contains fingerprints with equal popcounts.
Tile pairs whose popcounts differ by more than the radius are never generated; the rest are compared
exhaustively with XOR and popcount. Larger corpora use more bit ranges, which keeps the comparisons
per fingerprint roughly constant. Bit ranges and tiles only partition the work and do not affect
which fingerprints are connected.
"""

import json
import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.llm.rows import row_key, unused_column_name
from wickhouse.llm.text import encode_utf8
from wickhouse.operators.components import connected_components
from wickhouse.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TILE_SIZE = 4096

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
# Tile rows compared per batch, sized so that the XOR results fit in the CPU cache.
_COMPARE_BATCH_SIZE = 32


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash_fingerprint(
    text: str | Column, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle. Null
    texts and texts with no words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(value.as_py(), shingle_size) for value in texts),
            pa.int64(),
        )

    return simhash(encode_utf8(text))


def _choose_bit_ranges(n_fingerprints: int, tile_size: int) -> list[tuple[int, int]]:
    """Return the fewest bit ranges for which the largest popcount bucket is expected to fit one tile."""
    for n_ranges in range(1, _FINGERPRINT_BITS // 4 + 1):
        bit_ranges = list(
            pairwise(_FINGERPRINT_BITS * i // n_ranges for i in range(n_ranges + 1))
        )
        widths = [end - start for start, end in bit_ranges]
        max_bucket_fraction = math.prod(
            math.comb(width, width // 2) / 2**width for width in widths
        )
        if n_fingerprints * max_bucket_fraction <= tile_size:
            break
    return bit_ranges


def _popcount_offsets(n_ranges: int, radius: int) -> list[list[int]]:
    """Enumerate all vectors of per-range popcount offsets with an L1 norm of at most ``radius``."""
    if not n_ranges:
        return [[]]
    return [
        [offset, *rest]
        for offset in range(-radius, radius + 1)
        for rest in _popcount_offsets(n_ranges - 1, radius - abs(offset))
    ]


def _build_tiles(
    distinct_df: DataFrame, bit_ranges: list[tuple[int, int]], tile_size: int
) -> DataFrame:
    popcounts = [
        F.bit_count(
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", start), _FINGERPRINT_BITS - (end - start)
            )
        )
        for start, end in bit_ranges
    ]
    popcounts_df = distinct_df.select(
        "fingerprint", F.array(*popcounts).alias("counts")
    )
    tile_counts_df = popcounts_df.groupBy("counts").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return (
        popcounts_df.join(materialize(tile_counts_df, "simhash-tile-counts"), "counts")
        .groupBy(
            "counts", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _candidate_tile_pairs(tiles_df: DataFrame, n_ranges: int, radius: int) -> DataFrame:
    """Return each unordered pair of tiles whose popcounts are within ``radius``, exactly once."""
    forward_offsets_json = json.dumps(
        [
            offset
            for offset in _popcount_offsets(n_ranges, radius)
            if offset >= [0] * n_ranges
        ]
    )
    probes_df = tiles_df.select(
        F.struct("counts", "tile").alias("origin"),
        F.col("members").alias("visitors"),
        F.explode(F.from_json(F.lit(forward_offsets_json), "array<array<int>>")).alias(
            "step"
        ),
    ).withColumn(
        "counts",
        F.zip_with("origin.counts", "step", lambda count, offset: count + offset),
    )
    is_canonical_pair = (F.col("origin.counts") != F.col("counts")) | (
        F.col("origin.tile") <= F.col("tile")
    )
    return (
        probes_df.join(tiles_df, "counts")
        .filter(is_canonical_pair)
        .select("visitors", "members")
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(left), _COMPARE_BATCH_SIZE):
        left_batch = left[start : start + _COMPARE_BATCH_SIZE]
        within_radius = (
            np.bitwise_count((left_batch[:, None] ^ right).view(np.uint64)) <= radius
        )
        if within_radius.any():
            left_idx, right_idx = np.nonzero(within_radius)
            yield np.stack([left_batch[left_idx], right[right_idx]])


def _spanning_forest_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce ``pairs`` to at most one edge per fingerprint, preserving the connected components."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    labels = np.arange(len(nodes))
    while np.any(labels[endpoints[0]] != labels[endpoints[1]]):
        roots = labels[endpoints]
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        labels = labels[labels]
    is_non_root = nodes != nodes[labels]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]}
    )


def build_similarity_edges(
    distinct_df: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build (``node``, ``other``) edges that connect all ``fingerprint`` values within ``radius``."""
    bit_ranges = _choose_bit_ranges(distinct_df.count(), tile_size)
    tiles_df = materialize(
        _build_tiles(distinct_df, bit_ranges, tile_size), "simhash-tiles"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                pairs = list(
                    _find_pairs_within_radius(
                        left.values.to_numpy(), right.values.to_numpy(), radius
                    )
                )
                if pairs:
                    yield _spanning_forest_edges(np.hstack(pairs))

    return _candidate_tile_pairs(tiles_df, len(bit_ranges), radius).mapInArrow(
        compare_tiles, "node long, other long"
    )


def _assign_clusters(
    docs: DataFrame, shingle_size: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``cluster``.

    ``cluster`` is the smallest fingerprint in the row's connected component.
    """
    fingerprints_df = docs.select(
        row_key(), simhash_fingerprint("text", shingle_size).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "simhash-fingerprints")
    distinct_df = materialize(
        fingerprints_df.select("fingerprint").distinct(), "simhash-distinct"
    )
    edges_df = materialize(
        build_similarity_edges(distinct_df, radius, tile_size), "simhash-links"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    # Materialized tables join through plain exchanges, so Spark can split skewed partitions.
    joined_df = fingerprints_df.join(
        materialize(components_df, "simhash-components"), "fingerprint", "left"
    )
    cluster = F.coalesce("component", "fingerprint").alias("cluster")
    return joined_df.select("row_key", "fingerprint", cluster)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Documents are connected when their fingerprints differ in at most ``radius`` bits. Null and
    empty texts have fingerprint zero and are matched like any other. Rows with a null id are also
    matched, but ``component_id`` is null only if every id in the group is null. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    clustered_df = _assign_clusters(docs, shingle_size, radius, tile_size)
    component_ids_df = clustered_df.groupBy("cluster").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    joined_df = clustered_df.join(
        materialize(component_ids_df, "simhash-names"), "cluster"
    )
    return joined_df.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Null ids sort last, and only one copy of a duplicate row is kept.
    """
    clustered_df = _assign_clusters(docs, shingle_size, radius, tile_size)
    sort_key = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    key_col = unused_column_name(docs, "row_key")
    row_number_col = unused_column_name(docs, "copy")
    canonical_keys_df = (
        clustered_df.groupBy("cluster")
        .agg(F.min(sort_key).row_key.alias(key_col))
        .select(key_col)
    )
    # Spark applies this window group limit in each task before the shuffle, which the join reuses.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    deduplicated_df = (
        docs.withColumn(key_col, row_key())
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduplicated_df.join(
        materialize(canonical_keys_df, "simhash-keepers"), key_col
    ).drop(key_col, row_number_col)
