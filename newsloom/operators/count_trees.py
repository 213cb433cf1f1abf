"""Gini classification trees over wide, sparse count vectors.

Spark's own tree learner densifies every row, which at 100,000 hash buckets is a thousand times the size of a
news article. Here each level takes one pass over the non-zero counts only, and the zero bin is derived by
subtraction. Tasks aggregate their rows into histogram cells, the cells are shuffled by feature, and each
feature shard (the ``share`` column) emits its best candidate splits. Any number of trees are trained in the
same passes, identified by ``tree_no``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, max_by, struct

from newsloom.operators.blocks import SparseRows, limit_batch_size, matrix_to_lists
from newsloom.operators.vectors import INDICES_COL, VALUES_COL, Vectors
from newsloom.session import extend_schema, get_shuffle_partitions

# Each distinct count of a feature in a node gets its own bin. Above this limit, quantile bins are used instead.
MAX_BINS = 32
_MIN_GAIN = 1e-12
# These two limits bound a task's memory, however many rows it reads.
_CELLS_PER_SHARE = 2**19
_CELLS_PER_MERGE = 2**19
_SPLIT_SCHEMA = (
    "place long, gain double, feature long, threshold long, right array<double>"
)


class CountTrees(NamedTuple):
    """Decision trees stored as arrays indexed by tree and node. Node 1 is the root, and feature -1 marks a leaf.

    Node ``n`` routes a row to ``2n + 1`` if its count of the feature is at least the threshold, else to ``2n``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    classes: np.ndarray

    @classmethod
    def grow(
        cls, vectors: Vectors, feature_mask: np.ndarray, n_classes: int, depth: int
    ) -> CountTrees:
        """Train trees to predict ``label`` from checkpointed count vectors.

        ``feature_mask[tree_no, feature]`` marks the features each tree may split on.
        """
        trees = cls(*np.full((3, len(feature_mask), 2 ** (depth + 1)), -1))
        # Safe to collect for any corpus: n distinct counts require n * n / 2 tokens.
        n_entries = dict(
            vectors.rows.select(explode(VALUES_COL)).groupBy("col").count().collect()
        )
        shape = (
            trees.features.size,
            vectors.width,
            n_classes,
            int(max(n_entries, default=0)) + 1,
        )
        totals = np.zeros((*trees.features.shape, n_classes))
        for tree, label, n_rows in (
            vectors.rows.groupBy("tree_no", "label").count().collect()
        ):
            totals[tree, 1, label] = n_rows
        parallelism = vectors.rows.sparkSession.sparkContext.defaultParallelism
        for level in range(depth):
            max_cells = sum(
                min(int(feature_mask.sum()) * 2**level * n_classes, n)
                for n in n_entries.values()
            )
            n_shards = max(parallelism, math.ceil(max_cells / _CELLS_PER_SHARE))
            for row in _find_level_splits(
                vectors, trees, feature_mask, totals, level, shape, n_shards
            ).collect():
                tree, node = divmod(row.place, trees.features.shape[1])
                trees.features[tree, node], trees.thresholds[tree, node] = (
                    row.feature,
                    row.threshold,
                )
                totals[tree, 2 * node : 2 * node + 2] = (
                    totals[tree, node] - row.right,
                    row.right,
                )
            trees.classes[:] = np.where(totals.any(axis=2), totals.argmax(axis=2), -1)
            if (trees.features[:, 2**level :] < 0).all():
                break
        return trees

    def predict(self, vectors: Vectors) -> DataFrame:
        """Return the passthrough columns and each row's ``prediction``, null if its tree had no training rows."""
        passthrough_cols = vectors.carried

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_size(batches, INDICES_COL):
                rows = SparseRows(batch)
                classes = self.classes[rows["tree_no"], self.nodes(rows)]
                yield batch.select(passthrough_cols).append_column(
                    "prediction", pa.array(classes, mask=classes < 0)
                )

        return vectors.rows.mapInArrow(
            predict_batches, extend_schema(vectors.carried_schema, "prediction long")
        )

    def nodes(self, rows: SparseRows) -> np.ndarray:
        """Return the leaf node that each row reaches."""
        tree_ids = rows["tree_no"]
        nodes = np.ones(rows.n_rows, dtype=np.int64)
        while ((features := self.features[tree_ids, nodes]) >= 0).any():
            goes_right = rows.values_at(features) >= self.thresholds[tree_ids, nodes]
            nodes = np.where(features >= 0, 2 * nodes + goes_right, nodes)
        return nodes


def _find_level_splits(
    vectors: Vectors,
    trees: CountTrees,
    feature_mask: np.ndarray,
    totals: np.ndarray,
    level: int,
    shape: tuple[int, ...],
    n_shards: int,
) -> DataFrame:
    """Return the best split of each node at ``level``, omitting nodes with no gain.

    ``totals`` holds row counts by tree, node and class. A histogram cell is a flat index into ``shape``, whose
    axes are ``place`` (the flattened tree and node index), feature, class and count.
    """
    spark = vectors.rows.sparkSession

    def build_histogram(rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        tree_ids = rows["tree_no"]
        labels = rows["label"]
        nodes = trees.nodes(rows)
        flat_nodes = tree_ids * trees.features.shape[1] + nodes
        is_active = nodes >= 2**level
        entry_mask = (
            is_active[rows.owners] & feature_mask[tree_ids[rows.owners], rows.indices]
        )
        row_idx = rows.owners[entry_mask]
        bins = rows.values[entry_mask].astype(np.int64)
        cells = np.ravel_multi_index(
            (flat_nodes[row_idx], rows.indices[entry_mask], labels[row_idx], bins),
            shape,
        )
        return np.unique(cells, return_counts=True)

    def shard_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = (
            build_histogram(SparseRows(batch))
            for batch in limit_batch_size(batches, INDICES_COL)
        )
        for cells, counts in _merge_histograms(histograms, _CELLS_PER_MERGE):
            shard_ids = cells // math.prod(shape[2:]) % n_shards
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            sizes = np.bincount(shard_ids)
            offsets = np.concatenate([[0], np.cumsum(sizes[sizes > 0])])
            list_arrays = (
                pa.ListArray.from_arrays(offsets, column[order])
                for column in (cells, counts)
            )
            yield pa.record_batch(
                [np.flatnonzero(sizes), *list_arrays],
                names=["share", "cells", "counts"],
            )

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (batch["cells"].flatten(), batch["counts"].flatten())
            for batch in limit_batch_size(batches, "cells")
        )
        for cells, counts in _merge_histograms(parts):
            yield _select_best_splits(
                cells, counts, totals.reshape(shape[0], shape[2]), shape
            )

    rows = vectors.rows.select("tree_no", "label", INDICES_COL, VALUES_COL)
    histograms = rows.mapInArrow(
        shard_histograms, "share long, cells array<long>, counts array<double>"
    )
    n_tasks = min(
        n_shards,
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )
    candidates = (
        histograms.repartition(n_tasks, "share")
        .groupBy("share")
        .applyInArrow(find_splits, _SPLIT_SCHEMA)
    )
    best = max_by(
        struct("feature", "threshold", "right"), struct("gain", -col("feature"))
    ).alias("best")
    return (
        candidates.where(col("gain") > _MIN_GAIN)
        .groupBy("place")
        .agg(best)
        .select("place", "best.*")
    )


def _merge_histograms(
    histograms: Iterable[tuple], limit: float = math.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``(cells, counts)`` histograms, sorting by cell and flushing once the result reaches ``limit`` cells.

    Inputs are buffered until they are larger than the merged result, so each cell is sorted only a few times.
    """

    def merge(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(cells, kind="stable")
        cells, counts = cells[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        return cells[starts], np.add.reduceat(counts, starts, dtype=np.float64)

    buffer, n_merged, n_pending = [], 0, 0
    for histogram in histograms:
        if len(histogram[0]):
            buffer.append(histogram)
            n_pending += len(histogram[0])
        if n_pending > max(n_merged, _CELLS_PER_MERGE):
            buffer, n_pending = [merge(buffer)], 0
            n_merged = len(buffer[0][0])
        if n_merged >= limit:
            yield buffer.pop()
            n_merged = 0
    if buffer:
        yield merge(buffer)


def _select_best_splits(
    cells: np.ndarray, counts: np.ndarray, totals: np.ndarray, shape: tuple[int, ...]
) -> pa.RecordBatch:
    """Return each node's split with the highest Gini gain, along with the class counts of its right child.

    With T rows of a class in the node and R of them routed right, the gain depends on the sums over classes of
    R, R*R and T*R. Each cell contributes additively, so suffix sums over the bins evaluate every split.
    """
    flat_node, feature, label, bin_idx = np.unravel_index(cells, shape)
    suffix_counts = _segment_suffix_sums(cells // shape[3], counts)
    split_shape = shape[0], shape[1], shape[3]
    splits, split_idx = np.unique(
        np.ravel_multi_index((flat_node, feature, bin_idx), split_shape),
        return_inverse=True,
    )
    r, rr, tr = (
        _segment_suffix_sums(
            splits // shape[3], np.bincount(split_idx, counts * factor)
        )
        for factor in (1.0, 2 * suffix_counts - counts, totals[flat_node, label])
    )
    split_nodes, split_features, thresholds = np.unravel_index(splits, split_shape)
    n = totals.sum(axis=1)[split_nodes]
    tt = (totals**2).sum(axis=1)[split_nodes]
    gains = np.where(
        r < n, (rr / r + (tt - 2 * tr + rr) / np.maximum(n - r, 1) - tt / n) / n, 0.0
    )
    gains *= _is_bin_edge(splits // shape[3], r)

    unique_nodes, starts = np.unique(split_nodes, return_index=True)
    best_idx = starts + [
        node_gains.argmax() for node_gains in np.split(gains, starts[1:])
    ]
    best_per_cell = best_idx[unique_nodes.searchsorted(flat_node)]
    goes_right = (feature == split_features[best_per_cell]) & (
        bin_idx >= thresholds[best_per_cell]
    )
    right_counts = _sum_by_node_and_class(flat_node, label, counts * goes_right, shape)
    split_cols = {
        "gain": gains[best_idx],
        "feature": split_features[best_idx],
        "threshold": thresholds[best_idx],
    }
    return pa.record_batch(
        {"place": unique_nodes}
        | split_cols
        | {"right": matrix_to_lists(right_counts[unique_nodes])}
    )


def _sum_by_node_and_class(
    place: np.ndarray, label: np.ndarray, counts: np.ndarray, shape: tuple
) -> np.ndarray:
    n_nodes, _, n_classes, _ = shape
    return np.bincount(place * n_classes + label, counts, n_nodes * n_classes).reshape(
        n_nodes, n_classes
    )


def _is_bin_edge(segments: np.ndarray, suffix_counts: np.ndarray) -> np.ndarray:
    """Mark the ascending counts in each segment that start one of at most ``MAX_BINS`` bins, including the zero bin."""
    _, starts, segment_idx, sizes = np.unique(
        segments, return_index=True, return_inverse=True, return_counts=True
    )
    quantiles = np.ceil(
        (MAX_BINS - 1) * suffix_counts / suffix_counts[starts][segment_idx]
    )
    return (sizes[segment_idx] < MAX_BINS) | (
        np.diff(segment_idx * MAX_BINS + quantiles, prepend=-1) != 0
    )


def _segment_suffix_sums(segments: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the inclusive suffix sums of ``values`` within each segment."""
    sums, shift = values.copy(), 1
    while (same_segment := segments[:-shift] == segments[shift:]).any():
        sums[:-shift] += np.where(same_segment, sums[shift:], 0.0)
        shift *= 2
    return sums
