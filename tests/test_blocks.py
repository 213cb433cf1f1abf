from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.operators.blocks import SparseBlock, one_hot, sum_sparse_entries
from newsloom.operators.vectors import INDICES_COL, VALUES_COL


@pytest.mark.parametrize("n_columns", [1, 2, 7])
@pytest.mark.parametrize("density", [0.0, 0.1, 1.0])
def test_sparse_matmul_matches_dense(n_columns, density):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 9, (40, 300)) * (
        rng.random((40, 300)) < np.linspace(0, density, 40)[:, None]
    )
    block = SparseBlock(
        pa.record_batch(
            sum_sparse_entries(*matrix.nonzero(), matrix[matrix > 0], 40),
            [INDICES_COL, VALUES_COL],
        )
    )
    weights = rng.integers(-9, 9, (300, n_columns)).astype(float)
    np.testing.assert_array_equal(
        block.times(weights[block.features]), matrix @ weights
    )

    coefficients = one_hot(rng.integers(0, n_columns, 40), n_columns)
    coefficients[::3], coefficients[::5], coefficients[::7] = (
        2 * coefficients[::3] - 1,
        weights[:8],
        0,
    )
    np.testing.assert_array_equal(
        block.transposed_times(coefficients), (matrix.T @ coefficients)[block.features]
    )
