from __future__ import annotations

import json
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from newsloom.operators.count_trees import CountTrees
from newsloom.operators.text_classifier import TextClassifier, cross_validate, words
from newsloom.queries import classification
from newsloom.session import create_small_dataframe
from newsloom.sources.store import Store
from tests.tables import collect_column, collect_rows, make_vectors

CORPUS_SCHEMA = "id long, label long, fold long, tokens array<string>"


def purity(labels):
    return Fraction(sum(n * n for n in Counter(labels.tolist()).values()), len(labels))


def reference_tree_predictions(matrix, labels, depth):
    """Return the training predictions of a decision tree fitted by exhaustive split search in exact arithmetic."""
    best_split, best_purity = None, purity(labels)
    for right_mask in (
        column >= threshold
        for column in matrix.T
        for threshold in np.unique(column)
        if depth
    ):
        if (
            0 < right_mask.sum() < len(labels)
            and purity(labels[right_mask]) + purity(labels[~right_mask]) > best_purity
        ):
            best_split = right_mask
            best_purity = purity(labels[right_mask]) + purity(labels[~right_mask])
    predictions = np.full(len(labels), np.bincount(labels).argmax())
    for child_mask in () if best_split is None else (best_split, ~best_split):
        predictions[child_mask] = reference_tree_predictions(
            matrix[child_mask], labels[child_mask], depth - 1
        )
    return predictions


def weighted_f1(pdf):
    true_positives = Counter(pdf.category[pdf.category == pdf.predicted_category])
    prediction_counts = Counter(pdf.predicted_category)
    return sum(
        2 * true_positives[category] / (n + prediction_counts[category]) * n
        for category, n in Counter(pdf.category).items()
    ) / len(pdf)


def accuracy(pdf):
    return (pdf.category == pdf.predicted_category).mean()


def majority_class_share(pdf):
    return pdf.category.value_counts(normalize=True).max()


def test_jointly_trained_trees_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    labels = rng.choice([0, 0, 1, 3], 1200)
    matrix = rng.poisson(0.4 + 0.8 * (np.arange(12) % 4 == labels[:, None]))
    matrix[:, 5] *= 40
    matrix[:, 7] += 16
    matrix[0], matrix[:, 6] = 0, 0
    vectors = (
        make_vectors(spark, matrix, labels)
        .with_column("tree_no", col("point_id") % 2)
        .checkpoint()
    )
    feature_masks = np.array([np.arange(12) >= 0, np.arange(12) >= 4])

    predictions = collect_column(
        CountTrees.grow(vectors, feature_masks, 4, depth=3).predict(vectors),
        "prediction",
    )
    for tree_no in (0, 1):
        expected = reference_tree_predictions(
            matrix[tree_no::2, feature_masks[tree_no]], labels[tree_no::2], 3
        )
        np.testing.assert_array_equal(predictions[tree_no::2], expected)


@pytest.mark.parametrize(
    ("counts", "n_wrong"), [([17, 30], 0), (range(1000, 1200), 7)], ids=["two", "many"]
)
def test_data_driven_bins_separate_large_counts(spark, counts, n_wrong):
    matrix = np.array(counts)[:, None]
    labels = (matrix[:, 0] > matrix.mean()).astype(int)
    vectors = (
        make_vectors(spark, matrix, labels).with_column("tree_no", lit(0)).checkpoint()
    )
    tree = CountTrees.grow(vectors, np.array([[True]]), 2, depth=1)
    assert (
        collect_column(tree.predict(vectors), "prediction") != labels
    ).sum() <= n_wrong


def test_words_are_lowercased_and_stopword_removal_is_optional(spark):
    documents_df = create_small_dataframe(
        spark, [(1, " The  Goal, THE"), (2, None)], "id long, text string"
    )
    assert collect_rows(
        words(documents_df, create_small_dataframe(spark, [("tHe",)], "word string"))
    ) == [(1, ["goal,"]), (2, [])]
    assert collect_rows(words(documents_df, None)) == [
        (1, ["the", "goal,", "the"]),
        (2, []),
    ]


def test_zero_idf_terms_are_excluded_from_splits(spark, tmp_path):
    # Class 2 differs from class 0 only by a term in just two documents and by the count of a term in every document.
    documents = (
        [(0, ["all"])] * 4
        + [(1, ["all", "three", "three"])] * 3
        + [(2, ["all", "all", "two"])] * 2
    )
    corpus = create_small_dataframe(
        spark,
        [(n, label, 0, tokens) for n, (label, tokens) in enumerate(documents)],
        CORPUS_SCHEMA,
    )
    model = Store(spark, str(tmp_path)).keep("model", TextClassifier.fit(corpus))
    assert (
        collect_column(model.predict(corpus), "prediction", "id").tolist()
        == [0] * 4 + [1] * 3 + [0] * 2
    )
    (example,) = model.preview(corpus.where("label = 1"), "id").collect()
    assert (example.id, [feature.weight for feature in example.features]) == (
        4,
        [pytest.approx(2 * math.log(10 / 4))],
    )


def test_empty_fold_returns_null_predictions_and_selects_smallest_width(spark):
    result = cross_validate(
        create_small_dataframe(spark, [(1, 0, 0, ["alone"])], CORPUS_SCHEMA),
        2,
        widths=(50, 10),
    )
    assert collect_rows(result.predictions, "width", "prediction") == [
        (10, None),
        (50, None),
    ]
    assert result.best_width == 10


def test_validation_fold_does_not_leak_into_training(spark):
    corpus = create_small_dataframe(
        spark, [(n, n % 2, n % 2, [f"word{n % 2}"]) for n in range(12)], CORPUS_SCHEMA
    )
    assert cross_validate(corpus, 2, widths=(100,)).mean_f1 == {100: 0.0}


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_cross_validation_selects_width_with_highest_mean_f1(spark, request, data):
    result_pdf = classification.cross_validate_hash_widths(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert set(result_pdf.groupby(["article_id", "fold"]).size()) == {3}
    for _, width_pdf in result_pdf.groupby("width"):
        expected = np.mean(
            [weighted_f1(fold_pdf) for _, fold_pdf in width_pdf.groupby("fold")]
        )
        assert width_pdf.mean_f1.unique().tolist() == [pytest.approx(expected)]
    best_pdf = result_pdf[result_pdf.is_best]
    assert set(best_pdf.width) == {
        result_pdf[result_pdf.mean_f1 == result_pdf.mean_f1.max()].width.min()
    }
    assert accuracy(best_pdf) > majority_class_share(best_pdf)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_classifier_trained_on_archive_generalizes_to_incoming_files(
    spark, request, data
):
    result_pdf = classification.text_classifier_predict(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert result_pdf.line_id.is_unique
    assert result_pdf.predicted_category.notna().all()
    assert accuracy(result_pdf.dropna()) >= 1.5 * majority_class_share(result_pdf)


def test_preview_returns_first_labelled_lines(spark, awkward_data):
    rows = collect_rows(
        classification.prediction_preview(spark, awkward_data), "line_id", "features"
    )
    assert [line_id for line_id, _ in rows] == [1, 2, 3, 4, 6, 7, 8, 9, 11, 12]
    assert all(
        feature["weight"] > 0
        for _, features in rows
        for feature in json.loads(features)
    )
