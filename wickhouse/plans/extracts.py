"""Export globally sorted candles with sequence numbers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.files import save_table
from wickhouse.storage.scratch import checkpoint

EXTRACT_ORDER = ["timestamp", *SERIES_KEY]

# ``monotonically_increasing_id`` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def write_ordered_extract(minutes: DataFrame, path: str) -> DataFrame:
    """Write minute candles sorted by timestamp, symbol and exchange, numbered from 1 as ``seq``.

    Reading the files in name order preserves the sort order. Each range partition is numbered by
    its own task, offset by the row count of the preceding partitions.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    ordered = minutes.repartitionByRange(*EXTRACT_ORDER).sortWithinPartitions(
        *EXTRACT_ORDER
    )
    indexed = checkpoint(
        ordered.withColumns({"range": F.spark_partition_id(), "position": position})
    )
    sizes = dict(indexed.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    first_seq = F.lit(list(offsets)).cast("array<bigint>")[F.col("range")]
    numbered = indexed.select(
        (first_seq + F.col("position")).alias("seq"), *minutes.columns
    )
    return save_table(numbered, path)
