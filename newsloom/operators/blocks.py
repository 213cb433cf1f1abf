"""NumPy views of the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from newsloom.operators.vectors import INDICES_COL, VALUES_COL

# Spark limits batches by row count, but a task's working arrays scale with the number of tokens or vector entries.
BLOCK_ENTRIES = 2**18
_PIECE_ENTRIES = 64
# Number of matrix elements that fit in the CPU cache.
_PRODUCT_CELLS = 2**16


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_ENTRIES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the row count plus the element count of the list ``column`` is at most ``limit``.

    A row that exceeds the limit by itself is yielded as a single-row batch.
    """
    for batch in batches:
        sizes = np.asarray(batch[column].value_lengths().fill_null(0)) + 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < batch.num_rows:
            stop = max(
                int(offsets.searchsorted(offsets[start] + limit, "right")) - 1,
                start + 1,
            )
            yield batch[start:stop]
            start = stop


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.asarray(lists.flatten(), dtype=np.float64).reshape(len(lists), length)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(
        np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0))
    )


def group_into_lists(
    elements: np.ndarray | pa.Array, row_ids: np.ndarray, n_rows: int
) -> pa.Array:
    """Group elements into a list column by ``row_ids``, which must be non-decreasing."""
    return pa.ListArray.from_arrays(
        row_ids.searchsorted(np.arange(n_rows + 1)), elements
    )


def sum_sparse_entries(
    row_ids: np.ndarray, indices: np.ndarray, values: np.ndarray, n_rows: int
) -> list[pa.Array]:
    """Convert COO entries to sparse index and value columns, sorting indices, summing duplicates and dropping zeros."""
    width = indices.max(initial=0) + 1
    flat_indices, inverse = np.unique(row_ids * width + indices, return_inverse=True)
    sums = np.bincount(inverse, values).astype(np.float64, copy=False)
    row_ids, indices = np.divmod(flat_indices[sums != 0], width)
    return [
        group_into_lists(column, row_ids, n_rows)
        for column in (indices, sums[sums != 0])
    ]


def one_hot(indices: np.ndarray, n_columns: int) -> np.ndarray:
    """One-hot encode ``indices`` as a matrix with ``n_columns`` columns."""
    return (indices[:, None] == np.arange(n_columns)).astype(np.float64)


def argmax_with_tolerance(
    scores: np.ndarray, tolerance: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of the first column within ``tolerance`` of each row's maximum."""
    best = (scores >= (scores.max(axis=1) - tolerance)[:, None]).argmax(axis=1)
    return best, scores[np.arange(len(scores)), best]


class SparseRows:
    """A batch of sparse vectors in COO format: entry ``i`` is at row ``owners[i]`` and column ``indices[i]``."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.n_rows = batch.num_rows
        self.indices = np.asarray(batch[INDICES_COL].flatten())
        self.values = np.asarray(batch[VALUES_COL].flatten())
        self.owners = parent_row_indices(batch[INDICES_COL])

    def __getitem__(self, name: str) -> np.ndarray:
        return np.asarray(self.batch[name])

    def row_sums(self, power: int = 1) -> np.ndarray:
        """Raise each value to ``power`` and return the sum per row."""
        return np.bincount(self.owners, self.values**power, self.n_rows)

    def values_at(self, features: np.ndarray) -> np.ndarray:
        """Return the value of feature ``features[i]`` for each row ``i``."""
        is_match = self.indices == features[self.owners]
        return np.bincount(self.owners[is_match], self.values[is_match], self.n_rows)

    def dense(self, width: int) -> np.ndarray:
        """Convert the vectors to a dense matrix."""
        matrix = np.zeros((self.n_rows, width))
        matrix[self.owners, self.indices] = self.values
        return matrix


class SparseBlock(SparseRows):
    """A sparse matrix whose columns are the distinct ``features`` present in the batch."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__(batch)
        self._columns, self.features = pd.factorize(self.indices, sort=True)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the block by a dense matrix of shape (n_features, n_columns)."""
        return _sparse_dense_matmul(
            self.owners, self._columns, self.values, weights, self.n_rows
        )

    def transposed_times(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by a dense matrix of shape (n_rows, n_columns).

        Most coefficient rows have a single nonzero or are one-vs-rest (``c`` in one column and ``-c`` in the others).
        A fast path handles all such rows in one pass.
        """
        row_min = coefficients.min(axis=1)
        n_features = len(self.features)
        baseline = np.where(row_min == -coefficients.max(axis=1), row_min, 0.0)
        residual = coefficients - baseline[:, None]
        is_fast_path = np.count_nonzero(residual, axis=1) <= 1
        product = np.zeros((n_features, coefficients.shape[1]))
        flat_indices = (
            self._columns * product.shape[1]
            + (residual != 0).argmax(axis=1)[self.owners]
        )
        np.add.at(
            product.reshape(-1),
            flat_indices,
            self.values
            * np.where(is_fast_path, residual.sum(axis=1), 0.0)[self.owners],
        )
        if baseline[is_fast_path].any():
            product += np.bincount(
                self._columns,
                self.values * np.where(is_fast_path, baseline, 0.0)[self.owners],
            )[:, None]
        if not is_fast_path.all():
            entries = np.flatnonzero(~is_fast_path[self.owners])
            codes, unique_cols = pd.factorize(self._columns[entries])
            row_ids = self.owners[entries]
            values = self.values[entries]
            sums = np.empty((residual.shape[1], len(unique_cols)))
            for k, column in enumerate(np.ascontiguousarray(coefficients.T)):
                sums[k] = np.bincount(codes, column[row_ids] * values)
            product[unique_cols] += sums.T
        return product


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a ``dense`` matrix. ``rows`` must be non-decreasing.

    Rows are split into short chunks. Equal-length chunks form a rectangular array, so all output columns are computed
    in one pass.
    """
    dense = np.ascontiguousarray(dense, np.float64)
    row_nnz = np.bincount(rows, minlength=n_rows)
    n_chunks = -(-row_nnz // _PIECE_ENTRIES)
    row_ids = np.repeat(np.arange(n_rows), n_chunks)
    first_chunk = np.cumsum(n_chunks) - n_chunks
    starts = (np.cumsum(row_nnz) - row_nnz)[row_ids] + (
        np.arange(len(row_ids)) - first_chunk[row_ids]
    ) * _PIECE_ENTRIES
    lengths = np.diff(starts, append=len(rows))
    sums = np.empty((len(starts), dense.shape[1]))
    for length in np.flatnonzero(np.bincount(lengths)):
        bucket = np.flatnonzero(lengths == length)
        step = 1 + _PRODUCT_CELLS // (length * max(dense.shape[1], 1))
        for offset in range(0, len(bucket), step):
            chunk_ids = bucket[offset : offset + step]
            entries = starts[chunk_ids, None] + np.arange(length)
            sums[chunk_ids] = (
                values[entries][:, None] @ dense.take(columns[entries], axis=0)
            )[:, 0]
    product = np.zeros((n_rows, dense.shape[1]))
    is_single_chunk = n_chunks == 1
    is_split = n_chunks > 1
    product[is_single_chunk] = sums[first_chunk[is_single_chunk]]
    product[is_split] = np.add.reduceat(
        sums[is_split[row_ids]], np.cumsum(n_chunks[is_split]) - n_chunks[is_split]
    )
    return product
