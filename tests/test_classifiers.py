from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from newsloom.operators.bayes import BayesModel
from newsloom.queries import classification
from tests.tables import collect_column, collect_rows, make_vectors


def fit_bayes(vectors):
    return BayesModel.fit(vectors, n_classes=5)


@pytest.fixture(scope="module")
def separable():
    """Return a separable dataset with one distinct feature per class. Labels 1 and 3 are unused."""
    labels = np.array([0, 2, 4] * 20)
    return 3.0 * (np.arange(5) == labels[:, None]), labels


@pytest.mark.parametrize("fit", [fit_bayes])
def test_preserves_non_contiguous_labels(spark, separable, fit):
    vectors = make_vectors(spark, *separable)
    np.testing.assert_array_equal(
        collect_column(fit(vectors).predict(vectors), "prediction"), separable[1]
    )


@pytest.mark.parametrize("fit", [fit_bayes])
@pytest.mark.parametrize(
    "labels", [[3] * 20, [3] * 19 + [4]], ids=["one class", "two classes"]
)
def test_predicts_majority_class_without_features(spark, fit, labels):
    vectors = make_vectors(spark, np.zeros((20, 0)), labels)
    assert (
        collect_column(fit(vectors).predict(vectors), "prediction").tolist() == [3] * 20
    )


def test_bayes_matches_spark_naive_bayes(spark, any_budget):
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.5, (40, 30))
    matrix[0], matrix[:, 3] = 0, 0
    vectors = make_vectors(spark, matrix, rng.choice([0, 0, 1, 2], 40))
    spark_model = NaiveBayes(smoothing=0.5).fit(vectors.to_ml())
    expected_scores = spark_model.pi.toArray() + matrix @ spark_model.theta.toArray().T
    predictions = BayesModel.fit(vectors, 3, smoothing=0.5).predict(vectors)
    np.testing.assert_allclose(
        collect_column(predictions, "score"), expected_scores.max(axis=1)
    )
    np.testing.assert_array_equal(
        collect_column(predictions, "prediction"), expected_scores.argmax(axis=1)
    )


@pytest.mark.parametrize(
    ("query", "times_commonest"),
    [
        (classification.decision_tree, 1.5),
        (classification.random_forest, 1.5),
        (classification.svm_minibatch, 2),
        (classification.logistic_regression, 5),
    ],
)
def test_held_out_accuracy_beats_majority_class_baseline(
    spark, small_data, query, times_commonest
):
    rows = collect_rows(query(spark, small_data), "label", "held_out", "prediction")
    majority_class_share = max(Counter(label for label, _, _ in rows).values()) / len(
        rows
    )
    is_correct = [
        label == prediction for label, held_out, prediction in rows if held_out
    ]
    assert len(is_correct) / len(rows) == pytest.approx(0.3, abs=0.06)
    assert np.mean(is_correct) >= times_commonest * majority_class_share


@pytest.mark.parametrize(
    "query",
    [
        classification.decision_tree,
        classification.random_forest,
        classification.svm_minibatch,
        classification.logistic_regression,
        classification.linear_regression,
    ],
)
def test_predictions_cover_all_labelled_points_and_match_for_duplicate_vectors(
    spark, awkward_data, query
):
    predictions = collect_rows(query(spark, awkward_data), "point_id", "prediction")
    assert [point_id for point_id, _ in predictions] == [
        n for n in range(30) if n % 5 != 4
    ]
    assert all(np.isfinite(prediction) for _, prediction in predictions)
    assert predictions[1][1] == predictions[2][1]


def test_regression_rmse_uses_held_out_points(spark, small_data):
    result = classification.linear_regression(spark, small_data).toPandas()
    errors = (result.prediction - result.label)[result.held_out]
    assert result.rmse.unique().tolist() == [pytest.approx(np.sqrt(np.mean(errors**2)))]
