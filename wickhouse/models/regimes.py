"""K-means clustering of trading days into regimes by direction, closing position and volume.

K-means needs many restarts to avoid poor local optima, and each would take many passes over the
data. The restarts therefore run on a fixed-size grid summary computed in a single aggregation, and
only the best initialization is refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import sum_columns
from wickhouse.models.artifacts import load_rows, save_rows
from wickhouse.operators.bars import daily_bars
from wickhouse.schemas import DOUBLE, INT, SERIES_KEY, schema_of
from wickhouse.storage.scratch import materialize

FEATURES = ["body", "close_position", "activity"]

_CENTROID_SCHEMA = schema_of(regime=INT, **dict.fromkeys(FEATURES, DOUBLE))

# Grid steps per feature, which limits the grid summary to 21^3 rows.
_GRID_STEPS = 20
_RESTARTS = 16
_INIT_ITERATIONS = 40

MAX_ITERATIONS = 300
# Refinement converges once this fraction of days keep their cluster after a centroid update.
CONVERGENCE_FRACTION = 0.99


def day_features(minutes: DataFrame) -> DataFrame:
    """Compute clustering features per series and day, excluding days with a zero price range."""
    price_range = F.col("high") - F.col("low")
    avg_volume = F.avg("volume").over(Window.partitionBy(*SERIES_KEY))
    activity = F.zeroifnull(
        F.try_divide("volume", F.col("volume") + F.col("usual_volume"))
    )
    days = (
        daily_bars(minutes)
        .withColumn("usual_volume", avg_volume)
        .filter(price_range > 0)
    )
    return days.select(
        *SERIES_KEY,
        "day",
        ((F.col("close") - F.col("open")) / price_range).alias("body"),
        ((F.col("close") - F.col("low")) / price_range).alias("close_position"),
        activity.alias("activity"),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = [
        sum_columns(
            (F.col(name) - value) ** 2 for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids.tolist()
    ]
    indexed_distances = [
        F.struct(distance.alias("distance"), F.lit(index).alias("index"))
        for index, distance in enumerate(distances)
    ]
    return F.array_min(F.array(indexed_distances))


def nearest_centroid_index(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid for each row of :func:`day_features`."""
    return _nearest_centroid(centroids)["index"]


def _group_means(days: DataFrame, group: Column) -> tuple[np.ndarray, np.ndarray]:
    means = [F.avg(name) for name in FEATURES]
    rows = sorted(days.groupBy(group).agg(F.count("*"), F.array(means)).collect())
    return np.array([row[2] for row in rows]), np.array(
        [row[1] for row in rows], dtype=float
    )


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the best centroids from several weighted k-means runs, each seeded by k-means++."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, points.shape[1]))
        seed_weights = weights
        while len(centroids) < k:
            centroids = np.vstack(
                [centroids, rng.choice(points, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_INIT_ITERATIONS):
            membership = (
                squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            if not membership.any(axis=1).all():
                break
            previous = centroids
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    runs = [run_kmeans() for _ in range(_RESTARTS)]
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _refine_centroids(
    days: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray | None:
    """Run Lloyd's algorithm on all days until convergence.

    A missing or empty cluster is reseeded with the point farthest from the remaining centroids.
    Returns None if there are fewer than ``k`` distinct feature vectors.
    """
    for _ in range(MAX_ITERATIONS):
        means, _ = _group_means(days, nearest_centroid_index(centroids))
        if len(means) < k:
            distance_and_point = F.struct(
                _nearest_centroid(means)["distance"], F.array(FEATURES)
            )
            distance, farthest_point = days.agg(F.max(distance_and_point)).first()[0]
            if distance == 0 or len(days.select(*FEATURES).distinct().take(k)) < k:
                return None
            centroids = np.vstack([means, farthest_point])
            continue
        is_unchanged = (
            nearest_centroid_index(means) == nearest_centroid_index(centroids)
        ).cast("int")
        if days.agg(F.avg(is_unchanged)).first()[0] >= CONVERGENCE_FRACTION:
            return centroids[
                np.argsort(means[:, FEATURES.index("body")], kind="stable")
            ]
        centroids = means
    raise ArithmeticError(f"the regimes did not settle in {MAX_ITERATIONS} iterations")


def fit_centroids(days: DataFrame, k: int = 4) -> np.ndarray:
    """Fit ``k`` centroids, ordered by each cluster's mean ``body``.

    Returns a single centroid if there are fewer than ``k`` distinct feature vectors.
    """
    bounds = days.agg(
        *[F.array([agg_fn(name) for name in FEATURES]) for agg_fn in (F.min, F.max)]
    )
    mins, maxs = np.nan_to_num(np.array(bounds.first(), dtype=float))
    max_range = float((maxs - mins).max())
    if max_range == 0:
        return mins[None]
    step = max_range / _GRID_STEPS
    cell = F.array(
        [F.floor((F.col(f) - low) / step) for f, low in zip(FEATURES, mins.tolist())]
    )
    points, weights = _group_means(days, cell)
    centroids = _refine_centroids(
        days, _init_centroids(points, weights, min(k, len(points))), k
    )
    return (
        np.average(points, axis=0, weights=weights)[None]
        if centroids is None
        else centroids
    )


def load_centroids(spark: SparkSession, path: str) -> np.ndarray:
    """Load the saved centroids, ordered by regime, for labelling new days."""
    rows = sorted(
        load_rows(spark, _CENTROID_SCHEMA, path), key=lambda row: row["regime"]
    )
    return np.array([[row[name] for name in FEATURES] for row in rows])


def train_regimes(minutes: DataFrame, centroids_path: str) -> DataFrame:
    """Fit and save the regime centroids, and return each day with its ``regime``."""
    days = materialize(day_features(minutes), "day-features")
    centroids = fit_centroids(days)
    rows = [
        dict(zip(_CENTROID_SCHEMA.names, [i, *centroid]))
        for i, centroid in enumerate(centroids.tolist())
    ]
    save_rows(minutes.sparkSession, rows, _CENTROID_SCHEMA, centroids_path)
    return days.withColumn("regime", nearest_centroid_index(centroids))
