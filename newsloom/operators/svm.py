"""One-vs-rest linear support vector machines, trained by gradient descent."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, lit, posexplode

from newsloom.functions.draws import uniform_draw
from newsloom.operators.blocks import (
    SparseBlock,
    argmax_with_tolerance,
    matrix_to_lists,
)
from newsloom.operators.matrix import Matrix, accumulate, repeated_passes, score
from newsloom.operators.vectors import Vectors
from newsloom.session import get_shuffle_partitions

# Margins within this tolerance are treated as equal, so that results do not depend on summation order.
MARGIN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SvmModel:
    """A linear SVM without an intercept. Column ``i`` of ``weights`` separates ``classes[i]`` from all other labels."""

    weights: Matrix
    classes: np.ndarray

    def predict(self, vectors: Vectors) -> DataFrame:
        """Return each row's ``prediction``, the class with the largest ``margin``. Ties go to the first class."""
        classes = self.classes

        def predict_block(_: SparseBlock, margins: np.ndarray) -> tuple:
            best_indices, best_margins = argmax_with_tolerance(
                margins, MARGIN_TOLERANCE
            )
            return classes[best_indices], best_margins

        return score(
            vectors, self.weights, predict_block, "prediction long, margin double"
        )

    def margins(self, vectors: Vectors) -> DataFrame:
        """Return one row per input row and ``class_no``, with the raw ``margin``."""
        scored = score(
            vectors,
            self.weights,
            lambda _, margins: [matrix_to_lists(margins)],
            "margin array<double>",
        )
        return self._per_class(scored, "margin")

    def feature_weights(self, features: DataFrame, feature_col: str) -> DataFrame:
        """Return one row per row of ``features`` and ``class_no``, with the ``weight`` of the id in ``feature_col``."""
        # Fix the partition count, because adaptive query execution cannot anticipate the per-class explode.
        features = features.repartition(
            get_shuffle_partitions(features.sparkSession), feature_col
        )
        weights = features.join(
            self.weights.rows().toDF(feature_col, "weight"), feature_col, "left"
        )
        zeros = array_repeat(lit(0.0), len(self.classes))
        return self._per_class(
            weights.withColumn("weight", coalesce("weight", zeros)), "weight"
        )

    def _per_class(self, df: DataFrame, array_col: str) -> DataFrame:
        classes = lit(self.classes).cast("array<long>")
        other_cols = [column for column in df.columns if column != array_col]
        exploded = df.select(
            *other_cols, posexplode(array_col).alias("class_no", array_col)
        )
        return exploded.withColumn("class_no", classes[col("class_no")])


def train_svm(
    vectors: Vectors,
    classes: Sequence[int],
    steps: int = 3,
    step_size: float = 1.0,
    regularization: float = 0.01,
    batch_fraction: float = 1.0,
    tolerance: float = 0.0,
    seed: int = 1,
    hinge_slack: float = MARGIN_TOLERANCE,
) -> SvmModel:
    """Minimize L2-regularized hinge loss for each of ``classes``, using ``label`` as the target.

    Step ``t`` has learning rate ``step_size / sqrt(t)`` and updates all classes in a single pass. With a
    ``batch_fraction`` below 1, each step samples a new mini-batch. A positive ``tolerance`` stops training
    early once no class's weights change by more than that fraction of their norm. A row contributes to a
    class's gradient while its signed margin is below ``1 - hinge_slack``.
    """
    if batch_fraction < 1:
        vectors = vectors.keyed()
    class_ids = np.array(classes, dtype=np.int64)
    weights = Matrix.zeros(vectors.rows.sparkSession, vectors.width, len(class_ids))

    def hinge(block: SparseBlock, margins: np.ndarray | float = 0.0) -> tuple:
        signs = np.where(block["label"][:, None] == class_ids, 1.0, -1.0)
        return signs * (signs * margins < 1 - hinge_slack), np.full(
            len(class_ids), block.n_rows
        )

    with (
        repeated_passes(vectors, len(class_ids)) if steps > 1 else nullcontext(vectors)
    ) as examples:
        for step in range(1, steps + 1):
            batch = examples
            if batch_fraction < 1:
                batch = examples.where(
                    uniform_draw(examples.key, f"batch {step}", seed) < batch_fraction
                )
            neg_grad, (row_counts,) = accumulate(
                batch,
                ["label"],
                [weights] if step > 1 else [],
                hinge,
                len(class_ids),
                1,
            )
            if not row_counts.any():
                if batch is examples:
                    break
                continue
            lr = step_size / math.sqrt(step)
            previous, weights = weights, weights.blend(
                1 - regularization * lr, neg_grad, lr / row_counts[0]
            )
            if tolerance > 0 and _has_converged(previous, weights, tolerance):
                break
    return SvmModel(weights, class_ids)


def _has_converged(previous: Matrix, current: Matrix, tolerance: float) -> bool:
    update_norms = np.sqrt(current.blend(1, previous, -1).column_sums(power=2))
    return bool(
        np.all(
            update_norms
            < tolerance * np.maximum(np.sqrt(current.column_sums(power=2)), 1)
        )
    )
