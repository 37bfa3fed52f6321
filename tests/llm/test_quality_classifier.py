"""Tests for the quality classifier's held-out accuracy, calibration and word vectors."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from wickhouse.llm import queries
from wickhouse.llm.network import fit_temperature, fit_network
from wickhouse.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from wickhouse.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_recall_meets_per_class_thresholds(
    spark, larger_sample_dir, sample_labels
):
    result = queries.quality_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    for label, min_recall in ((1, 0.97), (0, 0.9)):
        held_out_rows = [
            row
            for row in result
            if row.held_out and sample_labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out_rows)
            >= min_recall * len(held_out_rows)
            > 0
        )
    training_ids = {
        row.doc_id
        for row in queries.training_labels(spark, larger_sample_dir).collect()
    }
    assert not training_ids & {row.doc_id for row in result if row.held_out}


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    texts = [
        "we feed the cat every day",
        "we feed the dog every day",
        "prices of oil fell sharply",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    vectors = learn_word_vectors(docs)
    cat, dog, oil = pool_word_vectors(pa.array([b"cat", b"dog", b"oil"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ oil < 0.5
    assert np.array_equal(vectors, learn_word_vectors(docs.repartition(3)))


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:1000], labels[:1000])
    assert (
        np.mean((network.probabilities(points[1000:]) >= 0.5) == labels[1000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_documents_and_labels(spark):
    texts = [
        random_text(n, 40) if n % 2 else random_text(n, 40).replace(" ", "$$ ")
        for n in range(80)
    ]
    docs = make_documents_df(
        spark, [*enumerate(texts), *edge_case_rows(), (None, texts[1])]
    )
    label_rows = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (908, 1),
        (None, 1),
        (901, None),
        (7777, 0),
    ]
    model = fit_quality_model(docs, make_labels_df(spark, label_rows), max_examples=50)
    scores = score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    score_by_id = {row.doc_id: row.score for row in scores}
    assert (score_by_id[901], score_by_id[None]) == pytest.approx(
        (score_by_id[902], score_by_id[1])
    )
    accepted_rows = (
        filter_by_quality(docs, model).filter("doc_id BETWEEN 60 AND 79").collect()
    )
    assert sorted(row.doc_id for row in accepted_rows) == list(range(61, 80, 2))
    assert len(accepted_rows[0]) == 2 + len(COLLIDING_COLUMNS)
    assert_colliding_columns_unchanged(accepted_rows)


def test_scores_are_constant_with_fewer_than_two_classes():
    features = np.random.default_rng(0).normal(size=(3, 4))
    for n_positives, expected_score in ((0, 0.5), (3, 0.8)):
        network = fit_network(features[:n_positives], np.ones(n_positives))
        assert network.probabilities(features) == pytest.approx([expected_score] * 3)


def test_empty_tables(spark):
    docs = make_documents_df(spark, [])
    assert (
        score_quality(
            docs, fit_quality_model(docs, make_labels_df(spark, []))
        ).collect()
        == []
    )
