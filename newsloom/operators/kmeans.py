"""K-means initialized from the rows' labels instead of random centroids.

Each cluster's id is the label that seeded it. A cluster that becomes empty stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from newsloom.functions.numbers import round_half_up
from newsloom.operators.blocks import argmax_with_tolerance, one_hot
from newsloom.operators.labels import (
    Labels,
    check_class_count,
    class_capacity,
    distinct_labels,
    replicate_per_class,
)
from newsloom.operators.matrix import (
    Matrix,
    WeightedBlock,
    accumulate,
    class_sums,
    repeated_passes,
    score,
    split_squares,
)
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.sampling import repeat_rows, sample_count
from newsloom.operators.vectors import INDICES_COL, VALUES_COL, Vectors

# Distances within this relative tolerance are treated as ties, which go to the lowest cluster id.
DISTANCE_TOLERANCE = 1e-9
# Bound on the relative rounding error of a mean or a dot product.
_ROUNDING = 2.0**-45


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids. Column ``i`` of ``means`` is the mean of the ``sizes[i]`` rows of cluster ``clusters[i]``."""

    means: Matrix
    clusters: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_labels(cls, vectors: Vectors, weight: str | None = None) -> Centroids:
        """Compute the mean vector of each ``label``, optionally weighted by a column."""
        clusters = distinct_labels(vectors.rows)
        sums, sizes = class_sums(vectors, clusters, weight)
        return cls._of_sums(sums, clusters, sizes)

    @classmethod
    def of_categories(cls, profile: CorpusProfile) -> Centroids:
        """Compute the mean term-count vector of each category directly from a corpus profile."""
        labels = profile.labels
        vocabulary = profile.vocabulary
        terms = vocabulary.lookup.attach(labels.encode(profile.terms), "term_id")
        clusters = np.arange(labels.size)
        sums, _ = class_sums(
            Vectors.from_entries(terms, "term_id", "term_count", vocabulary.size),
            clusters,
        )
        return cls._of_sums(sums, clusters, labels.class_sizes())

    @classmethod
    def _of_sums(
        cls, sums: Matrix, clusters: np.ndarray, sizes: np.ndarray
    ) -> Centroids:
        return cls(sums.divided_by(np.where(sizes > 0, sizes, 1.0)), clusters, sizes)

    def assign(self, vectors: Vectors) -> DataFrame:
        """Assign each row to its nearest ``cluster``, with the squared Euclidean distance as ``sq_distance``."""
        clusters, norms = self.clusters, self.norms

        def assign_block(block: WeightedBlock, products: np.ndarray) -> tuple:
            nearest, distance = _nearest(block, block.weights[0], products, norms)
            return clusters[nearest], distance

        return score(
            vectors, self.means, assign_block, "cluster long, sq_distance double"
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` of each ``feature_id`` present in a ``cluster``, with the cluster size as ``n_docs``."""
        cells = self.means.cells()
        n_docs = lit(self.sizes)[col("column_no")]
        return cells.select(
            lit(self.clusters)[col("column_no")].cast("long").alias("cluster"),
            "feature_id",
            (col("value") * n_docs).alias("total"),
            n_docs.cast("long").alias("n_docs"),
        )

    @cached_property
    def norms(self) -> Norms:
        """The squared L2 norms of the centroids."""
        sq_norms = self.means.column_sums(power=2)
        scale = np.ldexp(2.0, np.frexp(sq_norms)[1])
        return Norms(
            np.where(self.sizes > 0, sq_norms, np.inf),
            scale,
            self.means.split_square_sums(scale),
        )


class Norms(NamedTuple):
    """Each centroid's ``squared`` L2 norm, set to infinity for an empty cluster so that no row is assigned to it.

    ``parts`` holds it at twice the precision, as the sums of ``split_squares`` with ``scale``.
    """

    squared: np.ndarray
    scale: np.ndarray
    parts: np.ndarray


def _nearest(
    block: WeightedBlock, means: np.ndarray, products: np.ndarray, norms: Norms
) -> tuple:
    """Return the index of each row's nearest centroid and the squared distance to it.

    Expanding the square computes all pairs at once, but suffers catastrophic cancellation when a row's norm is much
    larger than its distance. Those pairs are recomputed directly if they could be the nearest.
    """
    row_sq_norms = block.row_sums(power=2)[:, None]
    distances = row_sq_norms - 2 * products + norms.squared
    errors = _ROUNDING * (row_sq_norms + norms.parts[0])
    is_candidate = distances - errors <= (distances + errors).min(
        axis=1, keepdims=True
    ) * (1 + DISTANCE_TOLERANCE)
    needs_recompute = is_candidate & (errors > distances * DISTANCE_TOLERANCE / 10)
    for cluster in np.flatnonzero(needs_recompute.any(axis=0)):
        row_mask = needs_recompute[:, cluster]
        entry_mask = row_mask[block.owners]
        row_idx, values = block.owners[entry_mask], block.values[entry_mask]
        mean = means[block.features.searchsorted(block.indices[entry_mask]), cluster]
        differences = np.where(
            np.abs(values - mean) > _ROUNDING * np.abs(values), values - mean, 0.0
        )
        present_sq = [
            np.bincount(row_idx, part, block.n_rows)
            for part in split_squares(mean, norms.scale[cluster])
        ]
        absent_sq = (norms.parts[:, [cluster]] - present_sq).sum(axis=0)
        absent_sq[absent_sq < _ROUNDING**2 * norms.squared[cluster]] = 0.0
        distances[row_mask, cluster] = (
            np.bincount(row_idx, differences**2, block.n_rows) + absent_sq
        )[row_mask]
    nearest, neg_distances = argmax_with_tolerance(
        -distances, DISTANCE_TOLERANCE * distances.min(axis=1)
    )
    return nearest, -neg_distances


class KMeansStep(NamedTuple):
    """The result of one k-means iteration."""

    centroids: Centroids
    cost: float
    n_moved: int


def step(
    vectors: Vectors, current: Centroids, previous: Centroids | None = None
) -> KMeansStep:
    """Assign every row to its nearest centroid and recompute the centroids in a single pass.

    Assignments are never stored. ``n_moved`` counts the rows whose cluster differs from their assignment under the
    ``previous`` centroids, or from their ``label`` if ``previous`` is None.
    """
    clusters = current.clusters
    centroid_sets = [current] if previous is None else [current, previous]
    norms = [centroids.norms for centroids in centroid_sets]

    def reassign(
        block: WeightedBlock,
        products: np.ndarray,
        prev_products: np.ndarray | None = None,
    ) -> tuple:
        nearest, distance = _nearest(block, block.weights[0], products, norms[0])
        prev_clusters = block["label"]
        if prev_products is not None:
            prev_clusters = clusters[
                _nearest(block, block.weights[1], prev_products, norms[1])[0]
            ]
        members = one_hot(nearest, len(clusters))
        return (
            members,
            members.sum(axis=0),
            distance @ members,
            (clusters[nearest] != prev_clusters) @ members,
        )

    means = [centroids.means for centroids in centroid_sets]
    sums, (sizes, costs, moved_counts) = accumulate(
        vectors, ["label"], means, reassign, len(clusters), 3
    )
    return KMeansStep(
        Centroids._of_sums(sums, clusters, sizes),
        float(costs.sum()),
        int(moved_counts.sum()),
    )


def run(vectors: Vectors, steps: int, sample: float = 1.0) -> DataFrame:
    """Return each row's ``cluster`` and ``sq_distance`` after ``steps`` iterations, initialized from ``label``.

    If ``sample`` is below 1, the centroids are fitted on that fraction of the rows, drawn by ``with_sample_weights``.
    Only the last iteration then reads all rows.
    """
    if steps < 1:
        raise ValueError(f"k-means needs at least one step, got {steps}")
    vectors = train_vectors = vectors.checkpoint()
    if sample < 1:
        sampled_df = repeat_rows(
            with_sample_weights(vectors.keyed(), sample).rows, col("n_uses")
        )
        train_vectors = Vectors(
            sampled_df.select("label", INDICES_COL, VALUES_COL), None, vectors.width
        ).checkpoint()
    centroids = Centroids.of_labels(train_vectors)
    with repeated_passes(train_vectors, len(centroids.clusters)) as prepared_vectors:
        for _ in range(steps - 1):
            centroids = step(prepared_vectors, centroids).centroids
    return centroids.assign(vectors)


def iterate_kmeans(vectors: Vectors, steps: int) -> Iterator[KMeansStep]:
    """Yield the result of each of ``steps`` iterations, initialized from the labels. Empty input yields nothing."""
    vectors = vectors.checkpoint()
    previous = None
    current = Centroids.of_labels(vectors)
    result = None
    with repeated_passes(vectors, len(current.clusters)) as prepared_vectors:
        for _ in range(steps if current.sizes.any() else 0):
            if result is None or result.n_moved:
                result = step(prepared_vectors, current, previous)
                previous, current = current, result.centroids
            yield result


def with_sample_weights(vectors: Vectors, fraction: float, seed: int = 1) -> Vectors:
    """Add ``n_uses``: the row's count in a sample with replacement, plus 1 for each label's lowest key.

    The extra count guarantees every label a centroid, however small the sample.
    """
    spark = vectors.rows.sparkSession
    min_keys = (
        vectors.rows.groupBy("label")
        .agg(F.min(vectors.key))
        .take(class_capacity(spark) + 1)
    )
    check_class_count(spark, len(min_keys))
    is_min_key = col(vectors.key).isin([key for _, key in min_keys])
    return vectors.with_column(
        "n_uses", sample_count(vectors.key, fraction, seed) + is_min_key.cast("long")
    )


def cluster_composition(assignments: DataFrame, labels: Labels) -> DataFrame:
    """Return ``label``, ``category``, ``n_docs`` and ``share`` (two decimals) per non-empty ``cluster`` and class."""
    counts = assignments.groupBy("cluster", "label").agg(count("*").alias("n_docs"))
    clusters = counts.groupBy("cluster").agg(
        F.sum("n_docs").alias("size"),
        map_from_entries(collect_list(struct("label", "n_docs"))).alias("mix"),
    )
    cluster_classes = labels.decode(
        replicate_per_class(clusters, labels.size, "label"), "label", "category"
    )
    n_docs = coalesce(try_element_at("mix", "label"), lit(0))
    return cluster_classes.where(col("category").isNotNull()).select(
        "cluster",
        "label",
        "category",
        n_docs.alias("n_docs"),
        round_half_up(n_docs / col("size"), 2).alias("share"),
    )
