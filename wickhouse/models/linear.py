"""A linear model over standardized features, shared by the regression and the classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wickhouse.functions.arithmetic import sum_columns
from wickhouse.models.artifacts import load_rows, save_rows
from wickhouse.schemas import DOUBLE, STRING, schema_of

_SCALING_SCHEMA = schema_of(
    features=ArrayType(STRING), means=ArrayType(DOUBLE), stds=ArrayType(DOUBLE)
)
_MODEL_SCHEMA = schema_of(
    scaling=_SCALING_SCHEMA, weights=ArrayType(DOUBLE), intercept=DOUBLE
)


@dataclass(frozen=True)
class Scaling:
    """Training mean and sample standard deviation per feature. Constant features have std 0."""

    features: list[str]
    means: list[float]
    stds: list[float]

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions to run on the training set for :meth:`from_row`."""
        stds = [
            F.when(F.max(f) > F.min(f), F.stddev_samp(f)).otherwise(0.0)
            for f in features
        ]
        return [
            F.array([F.avg(f) for f in features]).alias("means"),
            F.array(stds).alias("stds"),
        ]

    @classmethod
    def from_row(cls, features: Sequence[str], row: Row) -> Scaling:
        """Build a ``Scaling`` from a row computed with :meth:`aggregates`."""
        return cls(list(features), row.means, row.stds)

    def columns(self) -> list[Column]:
        """Return the standardized feature columns. Constant features map to 0."""
        return [
            (F.col(feature) - mean) / std if std else F.lit(0.0)
            for feature, mean, std in zip(self.features, self.means, self.stds)
        ]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per standardized feature."""

    scaling: Scaling
    weights: list[float]
    intercept: float


def linear_score(model: LinearModel | None) -> Column:
    """Return the linear predictor for each row, or null if no model could be fitted."""
    if model is None:
        return F.lit(None).cast("double")
    terms = [
        weight * column
        for weight, column in zip(model.weights, model.scaling.columns())
    ]
    return sum_columns(terms) + model.intercept


def save_model(spark: SparkSession, model: LinearModel | None, path: str) -> None:
    """Save the model and its scaling, or write an empty table if ``model`` is None."""
    save_rows(spark, [asdict(model)] if model else [], _MODEL_SCHEMA, path)


def load_model(spark: SparkSession, path: str) -> LinearModel | None:
    """Load a model written by :func:`save_model`, or return None if the table is empty."""
    for row in load_rows(spark, _MODEL_SCHEMA, path):
        return LinearModel(
            Scaling(**row["scaling"].asDict()), row["weights"], row["intercept"]
        )
    return None
