from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit

from newsloom.operators import count_trees
from newsloom.operators.count_trees import CountTrees
from tests.tables import make_vectors


def test_merge_histograms_flushes_partial_results_to_bound_memory():
    histograms = ((np.arange(2**17) + n * 2**16, np.ones(2**17)) for n in range(40))
    partial_histograms = list(
        count_trees._merge_histograms(histograms, count_trees._CELLS_PER_MERGE)
    )
    assert max(len(cells) for cells, _ in partial_histograms) <= 2**20
    totals = np.bincount(*map(np.concatenate, zip(*partial_histograms)))
    np.testing.assert_array_equal(totals, np.repeat([1, *[2] * 39, 1], 2**16))


def test_trees_are_independent_of_histogram_shard_count(spark, monkeypatch):
    labels = np.arange(90) % 3
    matrix = np.tile(
        np.random.default_rng(2).poisson(0.5 + (np.arange(10) % 3 == labels[:, None])),
        2,
    )
    vectors = (
        make_vectors(spark, matrix, labels).with_column("tree_no", lit(0)).checkpoint()
    )
    expected = CountTrees.grow(vectors, np.ones((1, 20), bool), 3, depth=2)
    monkeypatch.setattr(count_trees, "_CELLS_PER_SHARE", 1)
    np.testing.assert_array_equal(
        CountTrees.grow(vectors, np.ones((1, 20), bool), 3, depth=2), expected
    )
    assert 0 <= expected.features.max() < 10
