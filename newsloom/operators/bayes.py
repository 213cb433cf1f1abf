"""Multinomial naive Bayes. The model is stored as a count matrix, so it scales to any vocabulary size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from newsloom.operators.blocks import SparseBlock, argmax_with_tolerance
from newsloom.operators.labels import Labels
from newsloom.operators.matrix import Matrix, class_sums, score
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.vectors import Vectors

# Scores within this tolerance are treated as ties, which are broken by the lowest class index.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BayesModel:
    """Naive Bayes model with per-class feature totals (``counts``) and row counts (``class_sizes``)."""

    counts: Matrix
    class_sizes: np.ndarray
    smoothing: float = 1.0

    @classmethod
    def fit(
        cls, vectors: Vectors, n_classes: int, smoothing: float = 1.0
    ) -> BayesModel:
        """Fit the model by counting features per class, for vectors with a ``label`` below ``n_classes``."""
        return cls(*class_sums(vectors, np.arange(n_classes)), smoothing)

    @classmethod
    def from_term_counts(
        cls,
        terms: DataFrame,
        feature_col: str,
        n_features: int,
        labels: Labels,
        smoothing: float = 1.0,
    ) -> BayesModel:
        """Build a model from a profile's ``term_count`` per ``category``, summing terms by ``feature_col``."""
        entries = Vectors.from_entries(
            labels.encode(terms), feature_col, "term_count", n_features
        )
        counts, _ = class_sums(entries, np.arange(labels.size))
        return cls(counts, labels.class_sizes(), smoothing)

    def predict(self, vectors: Vectors) -> DataFrame:
        """Return each row's ``prediction``, the class with the highest log probability ``score``.

        Each token contributes the log probability of a term unseen in the class, plus an adjustment for its count
        in that class. The adjustment is 0 for a count of 0, so the model stays sparse.
        """
        sizes = self.class_sizes
        smoothing = self.smoothing
        log_priors = np.log(
            (sizes + smoothing)
            / (sizes.sum() + smoothing * max(np.count_nonzero(sizes), 1))
        )
        log_priors[sizes == 0] = -np.inf
        unseen_log_probs = np.log(
            smoothing
            / (self.counts.column_sums() + smoothing * max(self.counts.width, 1))
        )
        log_ratios = self.counts.divided_by(np.full(len(sizes), smoothing)).log1p()

        def predict_block(block: SparseBlock, adjustment: np.ndarray) -> tuple:
            return argmax_with_tolerance(
                log_priors + block.row_sums()[:, None] * unseen_log_probs + adjustment,
                SCORE_TOLERANCE,
            )

        return score(
            vectors, log_ratios, predict_block, "prediction long, score double"
        )


def build_bayes_table(profile: CorpusProfile, smoothing: float = 1.0) -> DataFrame:
    """Build a table of naive Bayes parameters from a profile, with one row per observed (group, term) pair.

    ``log_probability_absent`` is the ``log_probability`` of any vocabulary term unseen in the group.
    """
    vocab_size = profile.terms.select("term").distinct().count()
    smoothed_tokens = col("n_tokens") + smoothing * vocab_size
    smoothed_docs = profile.n_docs + smoothing * profile.n_groups
    return profile.with_group_sizes(profile.terms).select(
        profile.group,
        "term",
        log((col("n_docs") + smoothing) / smoothed_docs).alias("log_prior"),
        log((col("term_count") + smoothing) / smoothed_tokens).alias("log_probability"),
        log(smoothing / smoothed_tokens).alias("log_probability_absent"),
    )
