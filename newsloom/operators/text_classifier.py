"""Text classification pipeline: tokenization, stop word removal, feature hashing, IDF and a Gini decision tree.

IDF scales each bucket by a constant, which does not affect how rows are split. The tree is therefore trained on
the raw counts of the buckets with non-zero IDF, and prediction needs no IDF lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from newsloom.functions.numbers import inverse_document_frequency
from newsloom.functions.text import whitespace_tokens
from newsloom.operators.count_trees import CountTrees
from newsloom.operators.features import bucketed_vectors
from newsloom.operators.labels import check_class_count
from newsloom.operators.lookup import Lookup
from newsloom.operators.metrics import class_counts, model_measures
from newsloom.operators.stopwords import listed_stop_terms, remove_terms
from newsloom.operators.vectors import Vectors
from newsloom.operators.vocabulary import MIN_DF
from newsloom.session import checkpoint

CANDIDATE_WIDTHS = (100, 1_000, 100_000)


def words(
    documents: DataFrame, stop_words: DataFrame | None, key: str | None = None
) -> DataFrame:
    """Replace ``text`` with its lower-cased ``tokens``, removing any ``stop_words``."""
    corpus = documents.withColumn(
        "tokens", array_remove(whitespace_tokens("text"), "")
    ).drop("text")
    if stop_words is None:
        return corpus
    return remove_terms(corpus, listed_stop_terms(stop_words), key).drop("n_removed")


def _hash_bucket(word: Column, width: Column | int) -> Column:
    return pmod(F.hash(word), lit(width))


@dataclass(frozen=True)
class TextClassifier:
    """A decision tree classifier over ``width`` hash buckets.

    ``idf`` holds the non-zero IDF per ``feature_id``, and ``tree`` the stacked arrays of a ``CountTrees``.
    """

    idf: DataFrame
    width: int
    tree: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, width: int = 1_000, max_depth: int = 5
    ) -> TextClassifier:
        """Train a classifier to predict ``label`` from a corpus tokenized by ``words``."""
        vectors = bucketed_vectors(
            corpus.select("label", "tokens"), None, width, _hash_bucket
        ).checkpoint()
        tree, idf = _fit_trees(vectors.with_column("tree_no", lit(0)), 1, max_depth)
        return cls(idf.drop("tree_no"), width, np.array(tree))

    def predict(self, corpus: DataFrame) -> DataFrame:
        """Return the passthrough columns and the ``prediction``, which is 0 if there were no training rows."""
        vectors = bucketed_vectors(corpus, None, self.width, _hash_bucket).with_column(
            "tree_no", lit(0)
        )
        return (
            CountTrees(*self.tree)
            .predict(vectors)
            .drop("tree_no")
            .fillna(0, "prediction")
        )

    def preview(self, corpus: DataFrame, key: str, n_rows: int = 1) -> DataFrame:
        """Return the predictions and non-zero TF-IDF ``features`` for the ``n_rows`` lowest keys."""
        sample = checkpoint(corpus.orderBy(key).limit(n_rows))
        entries = bucketed_vectors(
            sample.select(key, "tokens"), key, self.width, _hash_bucket
        ).entries(keep_empty=True)
        weight = col("feature_value") * col("idf")
        tfidf_entries = collect_list(
            when(weight > 0, struct("feature_id", weight.alias("weight")))
        )
        features = (
            Lookup.measured(self.idf, "feature_id").attach(entries, "idf").groupBy(key)
        )
        return self.predict(sample).join(
            features.agg(sort_array(tfidf_entries).alias("features")), key
        )


class CrossValidationResult(NamedTuple):
    """The out-of-fold ``prediction`` per document and ``width``, and the mean weighted F1 per width."""

    predictions: DataFrame
    mean_f1: dict[int, float | None]

    @property
    def best_width(self) -> int:
        """The width with the highest mean weighted F1. Ties go to the smallest width."""
        return min(
            self.mean_f1, key=lambda width: (-(self.mean_f1[width] or 0.0), width)
        )


def cross_validate(
    corpus: DataFrame,
    n_folds: int,
    widths: Sequence[int] = CANDIDATE_WIDTHS,
    max_depth: int = 5,
) -> CrossValidationResult:
    """Cross-validate hash widths on a corpus tokenized by ``words``, with ``label`` and ``fold`` columns.

    All trees are trained in the same passes over the data.
    """
    replicated = corpus.select(
        "*", posexplode(lit(list(widths))).alias("width_no", "width")
    )
    vectors = bucketed_vectors(
        replicated, None, max(widths), lambda word, _: _hash_bucket(word, col("width"))
    ).checkpoint()

    # Each width has one tree per fold, which is trained on the other folds and predicts the held-out fold.
    first_tree = col("width_no") * n_folds
    holdout_tree = first_tree + col("fold").cast("int")
    training_trees = explode(
        array_remove(sequence(first_tree, first_tree + n_folds - 1), holdout_tree)
    )
    trees, _ = _fit_trees(
        vectors.with_column("tree_no", training_trees), len(widths) * n_folds, max_depth
    )
    predictions = checkpoint(
        trees.predict(vectors.with_column("tree_no", holdout_tree)).drop(
            "tree_no", "width_no"
        )
    )
    fold_metrics = model_measures(
        class_counts(predictions, ["width", "fold"]), ["width", "fold"]
    )
    scores = dict(fold_metrics.groupBy("width").agg(avg("weighted_f1")).collect())
    return CrossValidationResult(
        predictions, {width: scores.get(width) for width in widths}
    )


def _fit_trees(
    vectors: Vectors, n_trees: int, max_depth: int
) -> tuple[CountTrees, DataFrame]:
    """Fit one tree per ``tree_no``. Return the trees and each tree's non-zero ``idf`` per ``feature_id``."""
    docs_per_tree = array(
        *(count_if(col("tree_no") == tree_no) for tree_no in range(n_trees))
    )
    n_docs, n_classes = vectors.rows.agg(docs_per_tree, F.max("label") + 1).first()
    idf = inverse_document_frequency(count("*"), lit(n_docs)[col("tree_no")], MIN_DF)
    idf_weights = (
        vectors.entries()
        .groupBy("tree_no", "feature_id")
        .agg(idf.alias("idf"))
        .where("idf > 0")
    )

    # Safe to collect: there is at most one row per tree and hash bucket, regardless of corpus size.
    idf_arrow = idf_weights.toArrow()
    feature_mask = np.zeros((n_trees, vectors.width), dtype=bool)
    feature_mask[
        idf_arrow["tree_no"].to_numpy(), idf_arrow["feature_id"].to_numpy()
    ] = True
    n_classes = check_class_count(vectors.rows.sparkSession, n_classes or 1)
    return CountTrees.grow(vectors, feature_mask, n_classes, max_depth), idf_weights
