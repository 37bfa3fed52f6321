"""Logistic regression that predicts whether a series' next hourly bar closes higher."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.epochs import HOUR_MS, utc_date, utc_hour
from wickhouse.functions.sessions import ZONE_HOURS, in_zone
from wickhouse.models.linear import LinearModel, Scaling, linear_score, save_model
from wickhouse.operators.bars import series_window, hourly_bars
from wickhouse.schemas import SERIES_KEY
from wickhouse.storage.files import join_path, save_table
from wickhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ["log_body", "log_range", *ZONE_HOURS]

MAX_ITERATIONS = 1000


def direction_examples(minutes: DataFrame) -> DataFrame:
    """Build features and a ``label`` for each hourly bar followed by a bar in the next hour."""
    window = series_window("hour_ms")
    has_next_hour = F.lead("hour_ms").over(window) - F.col("hour_ms") == HOUR_MS
    next_closes_higher = F.lead("close").over(window) > F.col("close")
    examples = hourly_bars(minutes).select(
        *SERIES_KEY,
        "hour_ms",
        F.log(F.col("close") / F.col("open")).alias("log_body"),
        F.log(F.col("high") / F.col("low")).alias("log_range"),
        *[
            in_zone(utc_hour("hour_ms"), zone).cast("double").alias(zone)
            for zone in ZONE_HOURS
        ],
        F.when(has_next_hour, next_closes_higher.cast("int")).alias("label"),
    )
    return examples.filter(F.isnotnull("label"))


def fit_logistic(examples: DataFrame, l2_penalty: float = 0.005) -> LinearModel | None:
    """Fit an L2-regularized logistic regression, or return None unless both classes are present.

    The objective is mean log loss plus ``l2_penalty`` times the sum of squared weights.
    """
    has_both_labels = (F.max("label") > F.min("label")).alias("has_both_labels")
    summary = examples.agg(*Scaling.aggregates(FEATURES), has_both_labels).first()
    if not summary.has_both_labels:
        return None
    scaling = Scaling.from_row(FEATURES, summary)
    feature_vector = array_to_vector(F.array(scaling.columns()))
    train_df = examples.select("label", feature_vector.alias("features"))
    # Double the penalty because MLlib scales its L2 term by 1/2.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, tol=1e-13, maxIter=MAX_ITERATIONS
    )
    fitted = estimator.fit(train_df)
    if fitted.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the regression did not converge in {MAX_ITERATIONS} iterations"
        )
    return LinearModel(
        scaling, fitted.coefficients.toArray().tolist(), fitted.intercept
    )


def rise_probability(model: LinearModel | None) -> Column:
    """Return the probability of a higher next close for each row of :func:`direction_examples`."""
    return 1 / (1 + F.exp(-linear_score(model)))


def _compute_holdout_losses(scored: DataFrame) -> DataFrame:
    label = F.col("label")
    probability = F.col("probability")
    is_test = F.col("split") == "test"
    loss = -F.log(F.when(label == 1, probability).otherwise(1 - probability))
    base_rate = F.avg(F.when(~is_test, label))
    test_rate = F.avg(F.when(is_test, label))
    base_loss = -test_rate * F.log(base_rate) - (1 - test_rate) * F.log(1 - base_rate)
    return scored.agg(
        F.count_if(is_test).alias("examples"),
        F.avg(F.when(is_test, loss)).alias("log_loss"),
        base_loss.alias("base_rate_log_loss"),
    )


def train_direction_classifier(
    minutes: DataFrame, holdout_from: date, output_dir: str
) -> DataFrame:
    """Train on bars whose label is known before ``holdout_from``, then score all examples.

    Writes the ``model`` and the holdout ``losses`` (model and base rate) to ``output_dir``.
    """
    is_training = utc_date(F.col("hour_ms") + HOUR_MS) < holdout_from
    examples = materialize(direction_examples(minutes), "direction-examples")
    model = fit_logistic(examples.filter(is_training))
    save_model(minutes.sparkSession, model, join_path(output_dir, "model"))

    scored = examples.select(
        *SERIES_KEY,
        F.timestamp_millis("hour_ms").alias("tf_time"),
        F.when(is_training, "train").otherwise("test").alias("split"),
        "label",
        rise_probability(model).alias("probability"),
    )
    losses = save_table(
        _compute_holdout_losses(scored), join_path(output_dir, "losses")
    )
    log.info("held-out loss of the direction classifier: %s", losses.first().asDict())
    return scored
