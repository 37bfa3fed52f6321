"""Daily return correlations between symbols on an exchange. Input: cleaned minute candles.

A self-join on the day would shuffle one row per pair and day. Instead, each series is collected
into a vector, each exchange's vectors are hash-partitioned into tiles, and each pair of tiles is
correlated by matrix multiplication. Larger exchanges get more tiles, and intermediate symbol pairs
stay local to a task.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.operators.bars import daily_bars, with_returns
from wickhouse.operators.components import connected_components
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.scratch import materialize

SYMBOLS_PER_TILE = 512

# A variance below this fraction of the raw sum of squares is unreliable (catastrophic cancellation).
_CONDITIONING_THRESHOLD = 1e-4


class _SymbolPairs(NamedTuple):
    """Index pairs into the sorted ``symbols`` of two tiles, with ``first`` < ``second``."""

    symbols: pa.ChunkedArray
    first: np.ndarray
    second: np.ndarray
    days: np.ndarray
    correlation: np.ndarray


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate vector ``x`` with each row of matrix ``y``, treating NaN as a missing day."""
    both_present = ~np.isnan(x + y)
    deviations = []
    for values in (
        np.where(both_present, x, np.nan),
        np.where(both_present, y, np.nan),
    ):
        has_variance = np.nanmax(values, axis=1) > np.nanmin(values, axis=1)
        centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        norm = np.where(has_variance, np.linalg.norm(centred, axis=1), np.nan)
        deviations.append(centred / norm[:, None])
    return (deviations[0] * deviations[1]).sum(axis=1)


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation for each pair of rows from two matrices.

    The correlation uses only common days and is NaN if either row is constant over them.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = (
        np.nan_to_num(m - np.nanmedian(m, axis=1, keepdims=True)) for m in (left, right)
    )
    days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / days
        sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_unstable = (sq_dev_x < _CONDITIONING_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CONDITIONING_THRESHOLD * sum_sq_y
    )
    is_unstable &= days >= min_days
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[row, is_unstable[row]] = _two_pass_correlation(
            left[row], right[is_unstable[row]]
        )
    return days.astype(np.int64), np.clip(correlation, -1, 1)


def _correlate_tile_pair(tiles: pa.Table, min_days: int) -> _SymbolPairs:
    """Correlate symbols across two tiles, keeping pairs with at least ``min_days`` common days."""
    tiles = tiles.sort_by("symbol")
    vectors = tiles["returns"].combine_chunks()
    epoch_days, returns = (
        column.to_numpy() for column in pc.list_flatten(vectors).flatten()
    )
    unique_days, day_index = np.unique(epoch_days, return_inverse=True)
    matrix = np.full((tiles.num_rows, len(unique_days)), np.nan)
    matrix[pc.list_parent_indices(vectors).to_numpy(), day_index] = returns

    low_tile = tiles["low_tile"][0].as_py()
    high_tile = tiles["high_tile"][0].as_py()
    tile_ids = tiles["tile"].to_numpy()
    left = np.flatnonzero(tile_ids == low_tile)
    right = np.flatnonzero(tile_ids == high_tile)
    days, correlation = _pairwise_correlation(matrix[left], matrix[right], min_days)
    has_min_days = days >= min_days
    i, j = np.nonzero(
        np.triu(has_min_days, 1) if low_tile == high_tile else has_min_days
    )
    first = np.minimum(left[i], right[j])
    second = np.maximum(left[i], right[j])
    return _SymbolPairs(tiles["symbol"], first, second, days[i, j], correlation[i, j])


def _build_return_vectors(minutes: DataFrame) -> DataFrame:
    """Collect daily ``returns`` into one array per series, empty for a single-day series."""
    epoch_day = F.unix_date("day").alias("day")
    entry = F.when(F.isnotnull("pct_change"), F.struct(epoch_day, "pct_change"))
    bars = with_returns(daily_bars(minutes), "day")
    return materialize(
        bars.groupBy(*SERIES_KEY).agg(F.collect_list(entry).alias("returns")), "vectors"
    )


def _map_tile_pairs(
    vectors: DataFrame,
    min_days: int,
    tile_symbols: int,
    to_rows: Callable[[_SymbolPairs], dict],
    schema: str,
) -> DataFrame:
    """Correlate each exchange's tile pairs, apply ``to_rows`` and prepend an ``exchange`` column."""

    def process_tile_pair(tiles):
        rows = pa.table(to_rows(_correlate_tile_pair(tiles, min_days)))
        return rows.add_column(
            0, "exchange", pa.repeat(tiles["exchange"][0], rows.num_rows)
        )

    eligible_vectors = vectors.where(F.size("returns") >= min_days)
    tile_counts = eligible_vectors.groupBy("exchange").agg(
        F.ceil(F.count("*") / tile_symbols).alias("tiles")
    )
    return (
        eligible_vectors.join(tile_counts, "exchange")
        .withColumn("tile", F.pmod(F.xxhash64("symbol"), F.col("tiles")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low_tile", F.least("tile", "partner"))
        .withColumn("high_tile", F.greatest("tile", "partner"))
        .groupBy("exchange", "low_tile", "high_tile")
        .applyInArrow(process_tile_pair, f"exchange string, {schema}")
    )


def _to_correlation_rows(pairs: _SymbolPairs) -> dict:
    return {
        "symbol_a": pairs.symbols.take(pairs.first),
        "symbol_b": pairs.symbols.take(pairs.second),
        "days": pairs.days,
        "correlation": pa.array(pairs.correlation, from_pandas=True),
    }


def pairwise_correlation(
    minutes: DataFrame, min_days: int = 10, tile_symbols: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Correlate daily returns for each pair of symbols on an exchange, over their common days."""
    schema = "symbol_a string, symbol_b string, days bigint, correlation double"
    return _map_tile_pairs(
        _build_return_vectors(minutes),
        min_days,
        tile_symbols,
        _to_correlation_rows,
        schema,
    )


def _to_spanning_forest(pairs: _SymbolPairs, threshold: float) -> dict:
    """Return each connected symbol's degree and component root (smallest symbol) in a tile pair."""
    is_edge = pairs.correlation >= threshold
    src = np.concatenate([pairs.first[is_edge], pairs.second[is_edge]])
    dst = np.concatenate([pairs.second[is_edge], pairs.first[is_edge]])
    root = np.arange(len(pairs.symbols))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    nodes, degrees = np.unique(src, return_counts=True)
    symbols = pairs.symbols
    return {
        "node": symbols.take(nodes),
        "other": symbols.take(root[nodes]),
        "links": degrees,
    }


def linked_clusters(
    minutes: DataFrame,
    threshold: float = 0.7,
    min_days: int = 10,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Cluster series into connected components, with an edge for each correlation >= ``threshold``.

    Each task emits a spanning forest instead of its full edge list, which would include nearly all
    pairs in a highly correlated market.
    """
    vectors = _build_return_vectors(minutes)
    to_rows = partial(_to_spanning_forest, threshold=threshold)
    schema = "node string, other string, links bigint"
    forests = materialize(
        _map_tile_pairs(vectors, min_days, tile_symbols, to_rows, schema), "forests"
    )
    node_key = ["exchange", "node"]
    members = (
        vectors.select("exchange", F.col("symbol").alias("node"))
        .join(connected_components(forests, ["exchange"]), node_key, "left")
        .withColumn("cluster", F.coalesce("component", "node"))
    )
    cluster_sizes = members.groupBy("exchange", "cluster").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        members.join(
            forests.groupBy(*node_key).agg(F.sum("links").alias("links")),
            node_key,
            "left",
        )
        .join(cluster_sizes, ["exchange", "cluster"])
        .select(
            "exchange",
            F.col("node").alias("symbol"),
            "cluster",
            "cluster_size",
            F.zeroifnull("links").alias("links"),
        )
    )
