"""Apply NumPy functions per group, for recurrences that SQL window functions cannot express.

Callers aggregate their data in the JVM first, typically to hourly bars per series.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wickhouse
from wickhouse.schemas import schema_of

# Serialize kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(wickhouse)

Kernel = Callable[..., Mapping[str, ArrayLike]]
Scanner = Callable[[Iterator[list[np.ndarray]]], Iterator[tuple]]

_OUTPUT_BATCH_ROWS = 10_000


def apply_kernel(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    kernel: Kernel,
    output_schema: StructType,
) -> DataFrame:
    """Call ``kernel`` with each group's ``input_cols`` as arrays, sorted by the first input column.

    The kernel returns equal-length arrays keyed by the field names of ``output_schema``. NaN is
    converted to null. The result contains ``keys`` followed by the output columns.
    """
    schema = schema_of(df.select(*keys).schema, output_schema)
    output_fields = list(to_arrow_schema(output_schema))

    def process_group(group):
        sorted_inputs = group.select(input_cols).sort_by(input_cols[0])
        result = kernel(*[column.to_numpy() for column in sorted_inputs.columns])
        value_arrays = [
            pa.array(result[f.name], f.type, from_pandas=True) for f in output_fields
        ]
        key_arrays = [pa.repeat(group[key][0], len(value_arrays[0])) for key in keys]
        return pa.table(key_arrays + value_arrays, names=schema.names)

    return (
        df.select(*keys, *input_cols).groupBy(*keys).applyInArrow(process_group, schema)
    )


def _iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key_count: int
) -> Iterator[tuple[tuple, list]]:
    """Yield (key, value arrays) for each run of equal keys within each sorted batch.

    The first ``key_count`` columns form the key and must be non-null.
    """
    for batch in batches:
        keys = batch.columns[:key_count]
        values = [column.to_numpy() for column in batch.columns[key_count:]]
        run_ends = np.unique(
            np.concatenate([pc.run_end_encode(key).run_ends for key in keys])
        )
        for start, end in pairwise([0, *run_ends.tolist()]):
            yield tuple(key[start].as_py() for key in keys), [
                v[start:end] for v in values
            ]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    scan: Scanner,
    output_schema: StructType,
) -> DataFrame:
    """Process groups like :func:`apply_kernel`, without loading a whole group into memory.

    ``scan`` receives each group as an iterator over sorted chunks of ``input_cols`` and yields
    rows matching ``output_schema``, so groups can be of any size.
    """
    schema = schema_of(df.select(*keys).schema, output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_group_chunks(batches, len(keys)), itemgetter(0))
        results = (
            key + row
            for key, chunks in groups
            for row in scan(map(itemgetter(1), chunks))
        )
        while batch_rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    sorted_df = (
        df.select(*keys, *input_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, input_cols[0])
    )
    return sorted_df.mapInArrow(process_partition, schema)


def decayed_sum(values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
    """Solve ``y[t] = values[t] + decay * y[t - 1]`` along the last axis, starting from zero.

    Uses a prefix scan that doubles its offset at each step, so n values take log2(n) array
    operations. If ``decay`` is a column vector, the result has one row per decay value.
    """
    sums = values * np.ones_like(decay, dtype=float)
    offset = 1
    while offset < sums.shape[-1]:
        sums[..., offset:] += decay**offset * sums[..., :-offset]
        offset *= 2
    return sums
