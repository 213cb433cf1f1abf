from __future__ import annotations

import numpy as np
import pytest

from newsloom.operators.shared_rows import BroadcastMatrix


@pytest.mark.parametrize("n_columns", [0, 1, 8, 31])
@pytest.mark.parametrize("density", [0.0, 0.1, 1.0])
def test_broadcast_matrix_round_trip_is_bit_exact(spark, n_columns, density):
    rng = np.random.default_rng(1)
    values = rng.choice([*rng.normal(size=50), -0.0, np.nan, np.inf], (9000, n_columns))
    matrix = np.where(rng.random(values.shape) < density, values, 0.0)
    matrix[:100] = 0
    broadcast_matrix = BroadcastMatrix(spark, matrix[100:], 100)
    for row_indices in (
        np.arange(9000),
        np.flatnonzero(rng.random(9000) < 0.3),
        np.arange(50),
        np.arange(0),
    ):
        rows = broadcast_matrix.take(row_indices)
        assert (rows.shape, rows.tobytes()) == (
            matrix[row_indices].shape,
            matrix[row_indices].tobytes(),
        )
