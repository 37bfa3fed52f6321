"""Forecast a day's median minute range from previous days, using one model for all series.

The features are the mean ranges over the previous trading day, week and month, following Corsi's
heterogeneous autoregressive (HAR) model of volatility (2009).
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.arrays import sorted_median
from wickhouse.functions.epochs import utc_date
from wickhouse.models.linear import LinearModel, Scaling, linear_score, save_model
from wickhouse.operators.bars import series_window
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.files import join_path, save_table
from wickhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

# Lookback window of each rolling mean feature, counting only days that have candles.
FEATURE_DAYS = {"range_1d": 1, "range_5d": 5, "range_20d": 20}

# Features count as collinear when their correlation matrix has a singular value below this.
_RANK_TOLERANCE = 1e-11


def build_range_examples(minutes: DataFrame) -> DataFrame:
    """Build features and the target ``actual`` (median ln(high/low)) per series and day.

    The first day of each series is dropped because it has no history.
    """
    ranges = F.sort_array(F.collect_list(F.log(F.col("high") / F.col("low")))).alias(
        "ranges"
    )
    daily_ranges = minutes.groupBy(utc_date("timestamp").alias("day"), *SERIES_KEY).agg(
        ranges
    )
    features = {
        name: F.avg("actual").over(series_window("day").rowsBetween(-lookback, -1))
        for name, lookback in FEATURE_DAYS.items()
    }
    examples = daily_ranges.select(
        *SERIES_KEY, "day", sorted_median("ranges").alias("actual")
    )
    return examples.withColumns(features).dropna(subset=list(features))


def fit_least_squares(examples: DataFrame) -> LinearModel | None:
    """Fit OLS from covariances computed in one pass. Return None if there is no unique solution."""
    features = list(FEATURE_DAYS)
    covariances = [
        F.array([F.covar_samp(a, b) for b in [*features, "actual"]]) for a in features
    ]
    moments = examples.agg(
        *Scaling.aggregates(features),
        F.array(covariances).alias("covariances"),
        F.avg("actual").alias("mean_actual"),
    ).first()
    if not all(moments.stds):
        return None
    stds = np.array(moments.stds)
    covariance = np.array(moments.covariances)
    correlation = covariance[:, :-1] / np.outer(stds, stds)
    if np.linalg.matrix_rank(correlation, tol=_RANK_TOLERANCE) < len(features):
        return None
    weights = np.linalg.solve(correlation, covariance[:, -1] / stds)
    return LinearModel(
        Scaling.from_row(features, moments), weights.tolist(), moments.mean_actual
    )


def predict_ranges(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Return the model's forecast and a naive previous-day ``baseline`` for each example."""
    baseline = F.col("range_1d").alias("baseline")
    predicted = linear_score(model).alias("predicted")
    return examples.select(*SERIES_KEY, "day", "actual", baseline, predicted)


def train_range_forecast(
    minutes: DataFrame, holdout_from: date, output_dir: str
) -> DataFrame:
    """Train on the days before ``holdout_from`` and return forecasts for the holdout period.

    Writes the ``model`` and the holdout ``errors`` (model and baseline) to ``output_dir``.
    """
    examples = materialize(build_range_examples(minutes), "range-examples")
    is_holdout = F.col("day") >= holdout_from
    model = fit_least_squares(examples.filter(~is_holdout))
    save_model(minutes.sparkSession, model, join_path(output_dir, "model"))

    forecasts = predict_ranges(examples.filter(is_holdout), model)
    rmse = [
        F.sqrt(F.avg((F.col(forecast) - F.col("actual")) ** 2)).alias(
            f"{forecast}_rmse"
        )
        for forecast in ["predicted", "baseline"]
    ]
    errors = forecasts.agg(F.count("*").alias("days"), *rmse)
    errors = save_table(errors, join_path(output_dir, "errors"))
    log.info("held-out error of the range forecast: %s", errors.first().asDict())
    return forecasts
