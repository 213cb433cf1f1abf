"""Executor-side row lookups in a broadcast matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

_CELLS_PER_SLICE = 2**16


class BroadcastMatrix:
    """A broadcast of a matrix's rows from index ``start`` onwards. The rows must fit the broadcast budget.

    Every Python worker holds a copy, and most terms occur in few classes, so a sparse matrix is stored
    as a bitmask plus its non-zero values. A task unpacks only the rows it requests.
    """

    def __init__(self, spark: SparkSession, rows: np.ndarray, start: int):
        self.start, self.n_columns = start, rows.shape[1]
        mask = (rows != 0) | np.signbit(rows)
        self._is_packed = 2 * (np.count_nonzero(mask) + len(rows)) < rows.size
        if self._is_packed:
            offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
            self._shared = spark.sparkContext.broadcast(
                (np.packbits(mask, axis=1), offsets, rows[mask])
            )
        else:
            self._shared = spark.sparkContext.broadcast(rows)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the rows at ``indices``, which must be ascending. Indices below ``start`` give all-zero rows."""
        rows = np.zeros((len(indices), self.n_columns))
        step = 1 + _CELLS_PER_SLICE // max(self.n_columns, 1)
        for offset in range(indices.searchsorted(self.start), len(indices), step):
            self._fill(
                rows[offset : offset + step],
                indices[offset : offset + step] - self.start,
            )
        return rows

    def destroy(self) -> None:
        """Destroy the broadcast variable. Call this only once no task needs it."""
        self._shared.destroy()

    def _fill(self, rows: np.ndarray, indices: np.ndarray) -> None:
        if not self._is_packed:
            rows[:] = self._shared.value[indices]
            return
        bitmask, offsets, values = self._shared.value
        sizes = offsets[indices + 1] - offsets[indices]
        value_indices = np.repeat(
            offsets[indices + 1] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        rows[
            np.unpackbits(bitmask[indices], axis=1, count=self.n_columns).view(bool)
        ] = values[value_indices]
