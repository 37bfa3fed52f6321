"""Statistical factors of daily returns: the leading singular vectors of a series-by-day matrix.

Uses the block Davidson method with restarts, so neither that matrix nor its day-by-day Gram matrix
is materialized. Each pass over the series multiplies the Gram matrix by a small block of vectors,
and the residuals of the current Ritz vectors form the next block. Memory is linear rather than
quadratic in the number of days.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.models.artifacts import save_rows
from wickhouse.operators.bars import daily_returns
from wickhouse.schemas import DATE, DOUBLE, INT, SERIES_KEY, schema_of
from wickhouse.storage.scratch import materialize

_BLOCK_VECTORS = 64
_BASIS_VECTORS = 8 * _BLOCK_VECTORS
_MAX_PASSES = 500
# The fit converges when every factor's residual is below this fraction of the largest eigenvalue.
_RESIDUAL_TOLERANCE = 1e-12

# Eigenvalues below this fraction of the largest are discarded as floating-point noise.
_RANK_TOLERANCE = 1e-12

_FACTOR_VALUE_SCHEMA = schema_of(factor=INT, day=DATE, value=DOUBLE, explained=DOUBLE)


def unit_return_vectors(minutes: DataFrame, min_returns: int = 5) -> DataFrame:
    """Collect each series' mean-centred, L2-normalized daily returns into ``entries``.

    Series with constant returns or fewer than ``min_returns`` returns are dropped.
    """
    window = Window.partitionBy(*SERIES_KEY)
    daily_return = F.col("pct_change")
    return_count = F.count("*").over(window)
    norm = F.sqrt(F.var_pop(daily_return).over(window) * return_count)
    has_variance = F.max(daily_return).over(window) > F.min(daily_return).over(window)
    return (
        daily_returns(minutes)
        .withColumn(
            "weight",
            F.try_divide(daily_return - F.avg(daily_return).over(window), norm),
        )
        .withColumn("is_kept", has_variance & (return_count >= min_returns))
        .filter("is_kept")
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("day", "weight")).alias("entries"))
    )


def _apply_gram(vectors: DataFrame, days: list[date], block: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix by ``block`` (one row per day) by summing per-series products."""
    day_index = np.array(days, dtype="datetime64[D]")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(block)
        for batch in batches:
            for entries in batch["entries"]:
                day, weight = map(np.asarray, entries.values.flatten())
                rows = day_index.searchsorted(day)
                sums[rows] += np.outer(weight, weight @ block[rows])
        yield pa.record_batch({"row": np.arange(len(day_index)), "sums": list(sums)})

    cells = (
        vectors.select("entries")
        .mapInArrow(compute_partial_sums, "row bigint, sums array<double>")
        .select("row", F.posexplode("sums").alias("column", "sum"))
        .groupBy("row", "column")
        .agg(F.sum("sum"))
    )
    rows, columns, sums = (column.to_numpy() for column in cells.toArrow().columns)
    product = np.zeros_like(block)
    product[rows, columns] = sums
    return product


def _leading_eigenpairs(
    vectors: DataFrame, days: list[date], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's top ``k`` eigenvalues (descending) and eigenvectors (as columns)."""
    basis = gram_basis = np.empty((len(days), 0))
    candidates = np.random.default_rng(0).normal(
        size=(len(days), max(k, _BLOCK_VECTORS))
    )
    for _ in range(_MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, candidates])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, _apply_gram(vectors, days, block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1][:, : candidates.shape[1]]
        ritz_vectors = basis @ rotation
        gram_ritz_vectors = gram_basis @ rotation
        candidates = gram_ritz_vectors - ritz_vectors * eigenvalues[: rotation.shape[1]]
        residual = np.linalg.norm(candidates[:, :k], axis=0).max()
        if residual <= _RESIDUAL_TOLERANCE * eigenvalues[0] or basis.shape[1] == len(
            days
        ):
            return eigenvalues[:k], ritz_vectors[:, :k]
        if basis.shape[1] >= _BASIS_VECTORS:
            basis = ritz_vectors
            gram_basis = gram_ritz_vectors
    raise ArithmeticError(f"the factors did not converge in {_MAX_PASSES} passes")


def fit_factors(vectors: DataFrame, num_factors: int = 3) -> list[dict]:
    """Return each factor's daily values, signed so that its largest-magnitude entry is positive."""
    days = sorted(
        day for (day,) in vectors.select(F.explode("entries.day")).distinct().collect()
    )
    if not days:
        return []
    eigenvalues, eigenvectors = _leading_eigenpairs(vectors, days, num_factors)
    series_count = vectors.count()
    rank = int((eigenvalues > _RANK_TOLERANCE * eigenvalues[0]).sum())
    rows = []
    for factor in range(1, rank + 1):
        eigenvector = eigenvectors[:, factor - 1]
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        explained_ratio = float(eigenvalues[factor - 1] / series_count)
        rows += [
            {"factor": factor, "day": day, "value": value, "explained": explained_ratio}
            for day, value in zip(days, eigenvector.tolist())
        ]
    return rows


def train_factors(minutes: DataFrame, factors_path: str) -> DataFrame:
    """Fit and save the daily factor values, and return the ``loading`` per series and factor."""
    vectors = materialize(unit_return_vectors(minutes), "unit-returns")
    factors = save_rows(
        minutes.sparkSession, fit_factors(vectors), _FACTOR_VALUE_SCHEMA, factors_path
    )
    return (
        vectors.select(*SERIES_KEY, F.inline("entries"))
        .join(factors, "day")
        .groupBy(*SERIES_KEY, "factor")
        .agg(
            F.sum(F.col("weight") * F.col("value")).alias("loading"),
            F.max("explained").alias("explained"),
        )
    )
