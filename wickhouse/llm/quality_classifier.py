"""Score document quality with a small calibrated network over pooled random-indexing vectors.

Word vectors are learned from the whole corpus without labels. Only the network is trained on a
bounded sample. A document's score depends only on its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.llm.network import MLPClassifier, fit_network
from wickhouse.llm.random_indexing import (
    POOLED_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)
from wickhouse.llm.rows import unused_column_name
from wickhouse.llm.text import encode_utf8

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and classifier used for scoring, with a fixed size of about 8 MB."""

    word_vectors: np.ndarray
    network: MLPClassifier


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for at most ``max_examples`` documents, ordered by id hash."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in pool_word_vectors(texts, broadcast_vectors.value)
            ],
            pa.binary(),
        )

    sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            sample_key,
            "quality",
            extract_features(encode_utf8("text")).alias("features"),
        )
        .groupBy("draw", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("draw", "ascending"), ("quality", "ascending")])
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    return features.reshape(-1, POOLED_FEATURES), examples["quality"].to_numpy()


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Train a model on ``docs`` and ``labels``, which map some ids to a ``quality`` of 0 or 1.

    The network is trained on at most ``max_examples`` labelled documents, sampled by id hash.
    Null labels and labels with a null or unknown id are ignored, and duplicate rows count as one
    example. Unless both classes are present, every text gets the same score (0.5 with no labels).
    """
    vectors = learn_word_vectors(docs)
    features, targets = _sample_training_examples(
        docs, labels, vectors, max_examples, seed
    )
    return QualityModel(vectors, fit_network(features, targets, seed))


def score_quality(
    docs: DataFrame, model: QualityModel, score_col: str = "score"
) -> DataFrame:
    """Add the probability that each full text is high quality. Null text is scored as empty."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(pool_word_vectors(texts, broadcast_vectors.value)),
            pa.float64(),
        )

    return docs.withColumn(score_col, predict_probability(encode_utf8("text")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    score_col = unused_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
