from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint

from newsloom.operators.svm import train_svm
from newsloom.queries.classification import svm_binary
from newsloom.session import BROADCAST_BYTES_KEY
from newsloom.sources.store import Store
from tests.tables import (
    collect_column,
    collect_rows,
    setting,
    make_vectors,
    write_tables,
)


@pytest.fixture(scope="module")
def points():
    """Return a count matrix and labels with a zero vector, duplicate vectors, an unused feature and no class 2 rows."""
    rng = np.random.default_rng(1)
    labels = rng.choice([0, 0, 1, 3], 50)
    matrix = rng.poisson(0.3 + (np.arange(30) % 4 == labels[:, None])).astype(float)
    matrix[0], matrix[1], matrix[:, 7] = 0, matrix[2], 0
    return matrix, labels


def reference_train_svm(
    matrix, labels, classes, steps, is_sampled=lambda step, row: True
):
    weights = np.zeros((len(classes), matrix.shape[1]))
    for step in range(1, steps + 1):
        batch, learning_rate = [
            row for row in range(len(matrix)) if is_sampled(step, row)
        ], step**-0.5
        for w, positive_class in zip(weights, classes):
            signed_vectors = [
                matrix[row] if labels[row] == positive_class else -matrix[row]
                for row in batch
            ]
            if batch:
                w[:] = (1 - 0.01 * learning_rate) * w + learning_rate * sum(
                    x for x in signed_vectors if x @ w < 1 - 1e-9
                ) / len(batch)
    return weights


def collect_margins(model, vectors):
    margins = [
        margin
        for *_, margin in collect_rows(
            model.margins(vectors), "point_id", "class_no", "margin"
        )
    ]
    return np.reshape(margins, (-1, len(model.classes)))


def test_training_matches_reference_implementation(spark, points, any_budget):
    matrix, labels = points
    vectors = make_vectors(spark, matrix, labels)
    model = train_svm(vectors, range(4), steps=3)
    expected = matrix @ reference_train_svm(matrix, labels, range(4), 3).T
    np.testing.assert_allclose(collect_margins(model, vectors), expected, atol=1e-9)
    np.testing.assert_array_equal(
        collect_column(model.predict(vectors), "prediction"), expected.argmax(axis=1)
    )


def test_training_with_many_classes_matches_reference_implementation(spark, points):
    matrix, labels = points[0], np.arange(50) * 2
    vectors = make_vectors(spark, matrix, labels)
    with setting(spark, BROADCAST_BYTES_KEY, 8 * 99 * 10):
        margins = collect_margins(train_svm(vectors, range(99), steps=2), vectors)
    np.testing.assert_allclose(
        margins, matrix @ reference_train_svm(matrix, labels, range(99), 2).T, atol=1e-9
    )


def test_weights_match_mllib_solver(spark, points):
    matrix, labels = points
    training_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(label == 1, row) for row, label in zip(matrix, labels)], 1
    )
    mllib_model = SVMWithSGD.train(
        training_rdd, iterations=50, step=0.5, regParam=0.1, convergenceTol=0.1
    )
    model = train_svm(
        make_vectors(spark, matrix, labels),
        [1],
        50,
        step_size=0.5,
        regularization=0.1,
        tolerance=0.1,
    )
    np.testing.assert_allclose(
        model.weights.head[:, 0], mllib_model.weights.toArray(), atol=1e-12
    )


def test_mini_batches_are_resampled_each_step_and_empty_batches_are_skipped(
    spark, points
):
    def is_sampled(step, row):
        return (
            int(hashlib.md5(f"batch {step}:1:{row}".encode()).hexdigest()[:8], 16)
            / 2**32
            < 0.02
        )

    matrix, labels = points
    batch_sizes = [
        sum(is_sampled(step, row) for row in range(len(matrix))) for step in range(1, 9)
    ]
    assert min(batch_sizes) == 0 < max(batch_sizes)
    model = train_svm(
        make_vectors(spark, matrix, labels), range(4), steps=8, batch_fraction=0.02
    )
    np.testing.assert_allclose(
        model.weights.head.T,
        reference_train_svm(matrix, labels, range(4), 8, is_sampled),
        atol=1e-12,
    )


def test_two_class_one_vs_rest_matches_binary_model(spark, points):
    matrix, labels = points
    vectors = make_vectors(spark, matrix, np.minimum(labels, 1))
    binary_predictions = (
        collect_column(train_svm(vectors, [1], steps=5).predict(vectors), "margin") > 0
    )
    np.testing.assert_array_equal(
        collect_column(
            train_svm(vectors, [0, 1], steps=5).predict(vectors), "prediction"
        ),
        binary_predictions,
    )


def test_svm_binary_handles_large_feature_indices_and_rejects_invalid_lines(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    matrix = rng.integers(-9, 9, (30, 4)) / 4 * (rng.random((30, 4)) < 0.6)
    matrix[0] = 0
    labels = (matrix @ [1, -1, 1, 0] + rng.normal(size=30) > 0).astype(int)
    lines = [
        " ".join(
            [
                str(label),
                *(
                    f"{index}:{x}"
                    for index, x in zip([1, 5, 70_000, 999_999_999], row)
                    if x
                ),
            ]
        )
        for row, label in zip(matrix, labels)
    ]
    # The last three lines are deliberately unusable: an unsupported label, an invalid index and a comment.
    data_dir = write_tables(
        tmp_path, point_lines=list(enumerate([*lines, "-1 1:1", "1 0:1", "# note"]))
    )

    scored_df = svm_binary(spark, data_dir, str(tmp_path / "out"))
    expected = matrix @ reference_train_svm(matrix, labels, [1], 100)[0]
    np.testing.assert_allclose(
        collect_column(scored_df, "margin", "line_id"), expected, atol=1e-9
    )
    np.testing.assert_array_equal(
        collect_column(scored_df, "prediction", "line_id"), expected > 0
    )
    rejected_df = Store(spark, str(tmp_path / "out")).load("rejected")
    assert collect_rows(rejected_df, "line", "reason") == [
        ("-1 1:1", "other_label"),
        ("1 0:1", "bad_pair"),
    ]
