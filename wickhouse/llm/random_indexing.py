"""Random indexing word vectors (Kanerva et al., 2000) and per-document pooling.

A word's hash determines its index vector, a sparse vector with a few +1 or -1 entries. Its word
vector is the L2-normalized sum of the index vectors of its context words, over every occurrence in
the corpus. Words that appear in similar contexts therefore get similar vectors. The vocabulary is
hashed into a fixed 8 MB table, so the model size is independent of the corpus size.
"""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.llm.text import encode_utf8

DIMENSIONS = 64
TABLE_ROWS = 1 << 15
POOLED_FEATURES = 2 * DIMENSIONS + 3

_CONTEXT_RADIUS = 2
# Words can only collide if their last bytes are in the same character class, so a rare word still
# gets a vector typical of its class. Each entry is (last bytes, first row, row count); later
# entries override earlier ones.
_TABLE_REGIONS = [
    (bytes(range(128)), 0, 4096),
    (b"0123456789", 4096, 2048),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 6144, 2048),
    (b".,;:", 8192, 8192),
    (b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), 16384, 16384),
]
_REGION_BY_LAST_BYTE = {
    byte: (first_row, row_count)
    for last_bytes, first_row, row_count in _TABLE_REGIONS
    for byte in last_bytes
}
_FIRST_ROW, _ROW_COUNT = np.array([_REGION_BY_LAST_BYTE[byte] for byte in range(256)]).T
_LAST_BYTE_HASHES = np.uint8(
    [xxhash.xxh3_64_intdigest(bytes([byte])) % 256 for byte in range(256)]
)


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's table row and four hash bytes, each selecting an index vector entry.

    One hash byte depends only on the word's last byte, so even words seen once resemble others
    with the same ending.
    """
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "<u8", len(words))
    last_bytes = np.frombuffer(bytes(map(itemgetter(-1), words)), np.uint8)
    rows = (
        _FIRST_ROW[last_bytes]
        + (hashes >> 32).astype(np.int64) % _ROW_COUNT[last_bytes]
    )
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, :4]
    hash_bytes[:, 0] = _LAST_BYTE_HASHES[last_bytes]
    return rows, hash_bytes


def _accumulate_context_vectors(sums: np.ndarray, text: bytes) -> None:
    rows, hash_bytes = _hash_words(text)
    row_offsets = rows[:, None] * DIMENSIONS
    dims = hash_bytes % DIMENSIONS
    signs = np.where(hash_bytes < 128, 1, -1)
    for distance in range(1, _CONTEXT_RADIUS + 1):
        left = slice(None, -distance)
        right = slice(distance, None)
        for target, context in ((left, right), (right, left)):
            np.add.at(
                sums,
                (row_offsets[target] + dims[context]).ravel(),
                signs[context].ravel(),
            )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn the word vector table from the full corpus.

    The sums are integers, so the table does not depend on how the corpus is partitioned.
    """
    dim_cols = [f"axis_{dim}" for dim in range(DIMENSIONS)]

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((TABLE_ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            for text in batch.column(0):
                _accumulate_context_vectors(sums.reshape(-1), text.as_py())
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], names=["row", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["row", *dim_cols])
    partial_sums_df = docs.select(encode_utf8("text")).mapInArrow(
        sum_context_vectors, schema
    )
    vector = F.expr(
        f"array({', '.join(f'float(sum({dim_col}))' for dim_col in dim_cols)})"
    )
    totals = partial_sums_df.groupBy("row").agg(vector.alias("vector")).toArrow()
    vectors = np.zeros((TABLE_ROWS, DIMENSIONS), np.float32)
    flat_values = totals["vector"].combine_chunks().flatten().to_numpy()
    vectors[totals["row"].to_numpy()] = flat_values.reshape(-1, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, or zeros for a text with no words.

    The features are the mean and standard deviation of the word vectors, the log word count, and
    the fractions of hashed words that are distinct and that repeat the previous word.
    """
    features = np.zeros((len(texts), POOLED_FEATURES), np.float32)
    for pooled, text in zip(features, texts):
        token_ids, _ = _hash_words(text.as_py())
        unique_ids, counts = np.unique(token_ids, return_counts=True)
        if len(unique_ids):
            frequencies = (counts / len(token_ids)).astype(np.float32)
            token_vectors = vectors[unique_ids]
            mean = frequencies @ token_vectors
            pooled[:DIMENSIONS] = mean
            pooled[DIMENSIONS:-3] = np.sqrt(
                frequencies @ np.square(token_vectors - mean)
            )
            pooled[-3] = np.log1p(len(token_ids))
            pooled[-2:] = np.divide(
                [len(unique_ids), np.sum(np.diff(token_ids) == 0)], len(token_ids)
            )
    return features
