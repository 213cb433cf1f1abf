from __future__ import annotations

import numpy as np
import pytest

from newsloom.operators import kmeans
from newsloom.operators.corpus import tokenize
from newsloom.plans import cluster_resumably
from newsloom.plans.training_set import TrainingSet
from newsloom.queries import inputs
from tests.tables import collect_column, collect_rows, make_vectors


def reference_kmeans_step(matrix, clusters):
    cluster_ids = np.unique(clusters)
    centroids = np.array(
        [matrix[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    sq_distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    return cluster_ids[sq_distances.argmin(axis=1)], sq_distances.min(axis=1)


def test_iteration_history_matches_reference(spark, any_budget):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 25)) * (rng.random((60, 25)) < 0.4)
    matrix[0] = 0
    clusters = rng.choice([-3, 0, 0, 70], 60)
    history = list(kmeans.iterate_kmeans(make_vectors(spark, matrix, clusters), 3))
    for step in history:
        new_clusters, sq_distances = reference_kmeans_step(matrix, clusters)
        assert (step.n_moved, step.cost) == (
            (new_clusters != clusters).sum(),
            pytest.approx(sq_distances.sum()),
        )
        clusters = new_clusters
    assert history[0].cost >= history[1].cost >= history[2].cost


def test_ties_resolve_to_lowest_cluster_id_and_empty_clusters_are_dropped(spark):
    # Clusters 2 and 5 share a centroid. If cluster 5 were kept as a zero vector, the first row would be assigned to it.
    vectors = make_vectors(spark, np.array([[0.0], [8.0], [3.0], [5.0]]), [2, 2, 5, 5])
    result = kmeans.run(vectors, steps=3)
    assert collect_column(result, "cluster").tolist() == [2, 2, 2, 2]
    assert collect_column(result, "sq_distance").tolist() == [16, 16, 1, 1]


def test_duplicate_vectors_get_lowest_cluster_id_and_zero_distance(spark):
    matrix = np.tile(np.random.default_rng(1).normal(size=64), (21, 1))
    result = kmeans.run(
        make_vectors(spark, matrix, [4] * 3 + [5] * 7 + [6] * 11), steps=1
    )
    assert collect_rows(result, "cluster", "sq_distance") == [(4, 0.0)] * 21


@pytest.mark.parametrize("case", ["two points", "common offset", "unlisted features"])
def test_distances_are_numerically_stable_for_large_values(spark, any_budget, case):
    rng = np.random.default_rng(1)
    matrix = {
        "two points": np.array([[1e8, 1], [1e8, 6]]),
        "common offset": 1e8 + rng.integers(-50, 50, (16, 40)) / 8,
        "unlisted features": np.where(
            np.arange(40) % 39 == 0, 123_456_789_012, rng.poisson(0.5, (16, 40))
        ),
    }[case]
    labels = np.arange(len(matrix)) % 2
    result, (clusters, sq_distances) = kmeans.run(
        make_vectors(spark, matrix, labels), steps=1
    ), reference_kmeans_step(matrix, labels)
    expected = [
        (n, cluster, pytest.approx(sq_distances[n], rel=1e-9))
        for n, cluster in enumerate(clusters)
    ]
    assert collect_rows(result, "point_id", "cluster", "sq_distance") == expected


def test_centroids_use_sample_when_requested(spark):
    matrix = np.random.default_rng(1).normal(size=(90, 3))
    labels = np.arange(90) % 3
    vectors = make_vectors(spark, matrix, labels)
    sample_weights = collect_column(
        kmeans.with_sample_weights(vectors, 0.4).rows, "n_uses"
    )
    sample = matrix.repeat(sample_weights, axis=0)
    clusters, _ = reference_kmeans_step(sample, labels.repeat(sample_weights))
    sq_distances = (
        (matrix[:, None] - [sample[clusters == k].mean(axis=0) for k in range(3)]) ** 2
    ).sum(axis=2)
    assert collect_column(
        kmeans.run(vectors, 2, sample=0.4), "sq_distance"
    ) == pytest.approx(sq_distances.min(axis=1))


def test_iteration_history_continues_after_convergence(spark):
    history = kmeans.iterate_kmeans(
        make_vectors(spark, np.array([[0.0], [1.0], [9.0]]), [0, 1, 1]), 4
    )
    assert [(step.n_moved, step.cost) for step in history] == [
        (1, 17.0),
        (0, 0.5),
        (0, 0.5),
        (0, 0.5),
    ]


def test_centroids_treat_missing_terms_as_zero(four_articles):
    result = kmeans.run(
        TrainingSet.of(tokenize(four_articles)).count_vectors(), steps=1
    )
    assert collect_rows(result, "article_id", "sq_distance") == [
        (1, 1.75),
        (2, 1.75),
        (3, 0.0),
        (4, 0.0),
    ]


def test_interrupted_run_resumes_after_last_completed_step(
    spark, awkward_data, tmp_path, monkeypatch
):
    articles = inputs.articles(spark, awkward_data)
    expected = collect_rows(
        kmeans.run(TrainingSet.of(tokenize(articles)).count_vectors(), 4),
        "article_id",
        "cluster",
    )
    original_step, calls = kmeans.step, []

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return original_step(*args)

    monkeypatch.setattr(kmeans, "step", fail_on_second_call)
    with pytest.raises(InterruptedError):
        cluster_resumably(articles, str(tmp_path), steps=4)
    assert (
        collect_rows(
            cluster_resumably(articles, str(tmp_path), steps=4), "article_id", "cluster"
        )
        == expected
    )
    assert len(calls) == 4
