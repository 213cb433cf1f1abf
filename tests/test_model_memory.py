"""Tasks that apply a model must use bounded memory regardless of the input batch size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from newsloom.operators import kmeans
from newsloom.operators.kmeans import Centroids
from newsloom.operators.lookup import Lookup
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.vectors import Vectors
from newsloom.session import create_small_dataframe
from tests.tables import collect_rows

WIDTH = 4000
N_CLUSTERS = 32
IDS_PER_ROW = 1000


@pytest.fixture
def long_vectors(spark, monkeypatch):
    """Build one batch of 400,000 entries and patch the nearest-centroid search to fail unless the batch is split."""
    original_nearest = kmeans._nearest

    def nearest_with_size_limit(block, *args):
        if len(block.values) > 2**18:
            raise MemoryError(f"a block of {len(block.values)} entries")
        return original_nearest(block, *args)

    monkeypatch.setattr(kmeans, "_nearest", nearest_with_size_limit)
    df = spark.range(100, numPartitions=1).selectExpr("id", "id % 2 AS label")
    return Vectors.from_dense(
        df.selectExpr("*", f"array_repeat(label + 1, {WIDTH}) AS x"), "id", "x", WIDTH
    )


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Fail any ``mapInArrow`` task whose peak traced memory exceeds 24 MiB, including broadcasts."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_memory_limit(df, func, schema):
        def run_with_tracemalloc(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_bytes = tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            if peak_bytes > 24 * 1024**2:
                raise MemoryError(f"a task took {peak_bytes} bytes")

        return original_map_in_arrow(df, run_with_tracemalloc, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_memory_limit)


@pytest.fixture(params=[4, 10], ids=["broadcast", "joined"])
def wide_vectors(spark, request):
    """Build several rows per cluster with disjoint terms, so the centroids are high-dimensional and sparse."""
    n_rows = N_CLUSTERS * request.param
    df = spark.range(n_rows, numPartitions=20).selectExpr(
        "id",
        f"id % {N_CLUSTERS} AS label",
        f"sequence(id * {IDS_PER_ROW}, (id + 1) * {IDS_PER_ROW} - 1, 100) AS feature_indices",
        f"array_repeat(1D, {IDS_PER_ROW // 100}) AS feature_values",
    )
    return Vectors(df, "id", n_rows * IDS_PER_ROW).checkpoint()


def test_cluster_assignment_uses_bounded_blocks(long_vectors):
    assignments = Centroids.of_labels(long_vectors).assign(long_vectors)
    assert collect_rows(assignments, "id", "cluster", "sq_distance") == [
        (n, n % 2, 0.0) for n in range(100)
    ]


def test_cluster_aggregation_uses_bounded_blocks(long_vectors):
    totals = kmeans.step(
        long_vectors, Centroids.of_labels(long_vectors)
    ).centroids.totals()
    assert collect_rows(totals) == [
        (k, feature, 50.0 * (k + 1), 50) for k in (0, 1) for feature in range(WIDTH)
    ]


def test_kmeans_step_with_joined_centroids_uses_bounded_blocks(
    long_vectors, tight_budget
):
    assignments = kmeans.run(long_vectors, steps=1)
    assert collect_rows(assignments, "id", "cluster", "sq_distance") == [
        (n, n % 2, 0.0) for n in range(100)
    ]


def test_cluster_aggregation_avoids_dense_term_cluster_matrix(
    wide_vectors, small_workers
):
    totals = kmeans.step(
        wide_vectors, Centroids.of_labels(wide_vectors)
    ).centroids.totals()
    n_docs = wide_vectors.width // IDS_PER_ROW // N_CLUSTERS
    expected = [
        (term // IDS_PER_ROW % N_CLUSTERS, term, 1.0, n_docs)
        for term in range(0, wide_vectors.width, 100)
    ]
    assert collect_rows(totals) == sorted(expected)


def test_kmeans_step_avoids_dense_term_cluster_matrix(wide_vectors, small_workers):
    n_rows = wide_vectors.width // IDS_PER_ROW
    sq_distance = pytest.approx(10 * (1 - N_CLUSTERS / n_rows), rel=1e-12)
    assignments = kmeans.run(wide_vectors, steps=1)
    assert collect_rows(assignments, "id", "cluster", "sq_distance") == [
        (n, n % N_CLUSTERS, sq_distance) for n in range(n_rows)
    ]


def test_large_vocabulary_has_low_memory_overhead(spark, small_workers):
    vocabulary = Lookup.measured(
        spark.range(800_000).selectExpr("concat('word', id) AS term", "id"), "term"
    )
    corpus = create_small_dataframe(
        spark,
        [(1, ["word799999", "unknown", "word7", "word7"])],
        "id long, tokens array<string>",
    )
    assert vocabulary.fits_budget
    assert collect_rows(
        Vectorizer.of(vocabulary, "id", 800_000).apply(corpus).rows
    ) == [(1, [7, 799_999], [2.0, 1.0])]
