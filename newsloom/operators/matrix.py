"""Multiply sparse vectors by a features-by-classes matrix, the core operation of all linear models.

The matrix grows with the vocabulary, so it is split in two. The *head* holds the highest feature ids, as many as
fit the broadcast budget. In a vocabulary these are the most frequent terms, so the head covers nearly all
vector entries, and every hot key, without a shuffle. The *tail* remains a DataFrame and is joined to the
few entries of rare features. A small model has no tail.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from newsloom.operators.array_sums import sum_arrays
from newsloom.operators.blocks import (
    BLOCK_ENTRIES,
    SparseBlock,
    limit_batch_size,
    lists_to_matrix,
    one_hot,
    matrix_to_lists,
)
from newsloom.operators.labels import check_class_count
from newsloom.operators.shared_rows import BroadcastMatrix
from newsloom.operators.vectors import INDICES_COL, VALUES_COL, Vectors
from newsloom.session import (
    get_broadcast_budget,
    checkpoint,
    extend_schema,
    get_shuffle_partitions,
    create_small_dataframe,
)

ROW_SCHEMA = "feature_id long, weights array<double>"
# Partial sums up to this total size are aggregated on the driver, which saves a shuffle in every pass.
_DIRECT_SUM_BYTES = 4 * 1024**2
_BATCH_BYTES = 4 * 1024**2
# Approximate limit on entries times classes per batch, so memory use does not grow with the number of classes.
_BLOCK_CELLS = 2**23
# Each task keeps running sums for this many of the most frequent features, regardless of vocabulary size.
_HOT_FEATURES = 2**15
_TRAINING_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Matrix:
    """A matrix split at feature ``head_start``: ``head`` has the rows from there on, ``tail`` the other non-zero rows."""

    spark: SparkSession
    head_start: int
    head: np.ndarray
    tail: DataFrame | None = None

    @classmethod
    def zeros(cls, spark: SparkSession, width: int, n_columns: int) -> Matrix:
        """Create an all-zero matrix with ``width`` rows."""
        head_size = min(
            width, _head_capacity(spark, check_class_count(spark, n_columns))
        )
        return cls(spark, width - head_size, np.zeros((head_size, n_columns)))

    @classmethod
    def from_rows(cls, df: DataFrame, width: int, n_columns: int) -> Matrix:
        """Build a matrix from a DataFrame with at most one row of ``weights`` per ``feature_id``."""
        return cls.zeros(df.sparkSession, width, n_columns)._filled(df)[0]

    def _filled(self, df: DataFrame, n_stats: int = 0) -> tuple[Matrix, np.ndarray]:
        """Return a matrix of this shape populated from ``df``, and the statistics stored under ids -1, -2 and so on.

        Tail rows are not collected, so the broadcast budget bounds the data sent to the driver.
        """
        tail = None
        if self.head_start > 0:
            df = checkpoint(df)
            in_tail = col("feature_id").between(0, self.head_start - 1)
            df, tail = df.where(~in_tail), df.where(in_tail)
        head = np.zeros_like(self.head)
        stats = np.zeros((n_stats, self.n_columns))
        for batch in df.toArrow().to_batches():
            ids = batch["feature_id"].to_numpy()
            weights = lists_to_matrix(batch["weights"], self.n_columns)
            _scatter_add_rows(head, ids[ids >= 0] - self.head_start, weights[ids >= 0])
            _scatter_add_rows(stats, -1 - ids[ids < 0], weights[ids < 0])
        return replace(self, head=head, tail=tail), stats

    @property
    def width(self) -> int:
        return self.head_start + len(self.head)

    @property
    def n_columns(self) -> int:
        return self.head.shape[1]

    @cached_property
    def shared_head(self) -> BroadcastMatrix:
        """The head, broadcast once and reused every time the matrix is applied."""
        return BroadcastMatrix(self.spark, self.head, self.head_start)

    def rows(self) -> DataFrame:
        """Return the matrix as a DataFrame of ``feature_id`` and ``weights``. All-zero rows may be omitted."""
        broadcast_head = self.shared_head

        def lookup_head_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = np.asarray(batch["id"])
                yield from _row_batches(ids, broadcast_head.take(ids))

        n_tasks = 1 + self.head.nbytes // _BATCH_BYTES
        head = self.spark.range(
            self.head_start, self.width, numPartitions=n_tasks
        ).mapInArrow(lookup_head_rows, ROW_SCHEMA)
        return head if self.tail is None else head.unionByName(self.tail)

    def cells(self) -> DataFrame:
        """Return the non-zero cells as rows of ``feature_id``, ``column_no`` and ``value``."""
        cells = self.rows().select(
            "feature_id", posexplode("weights").alias("column_no", "value")
        )
        return cells.where(col("value") != 0)

    def divided_by(self, divisors: np.ndarray) -> Matrix:
        """Divide each column by the corresponding divisor."""
        if self.tail is None:
            return replace(self, head=self.head / divisors)
        weights = zip_with(
            "weights", lit(divisors.tolist()), lambda weight, divisor: weight / divisor
        )
        return replace(
            self,
            head=self.head / divisors,
            tail=self.tail.withColumn("weights", weights),
        )

    def log1p(self) -> Matrix:
        """Apply ``ln(1 + x)`` element-wise, which preserves sparsity."""
        if self.tail is None:
            return replace(self, head=np.log1p(self.head))
        weights = transform("weights", lambda weight: F.log1p(weight))
        return replace(
            self,
            head=np.log1p(self.head),
            tail=self.tail.withColumn("weights", weights),
        )

    def blend(self, self_factor: float, other: Matrix, other_factor: float) -> Matrix:
        """Return the linear combination ``self_factor * self + other_factor * other``."""
        head = self_factor * self.head + other_factor * other.head
        tails = [
            matrix.tail.withColumn("factor", lit(float(factor)))
            for matrix, factor in ((self, self_factor), (other, other_factor))
            if matrix.tail is not None
        ]
        if not tails:
            return replace(self, head=head)
        tail_rows = tails[0] if len(tails) == 1 else tails[0].unionByName(tails[1])
        tail = sum_arrays(
            tail_rows, "feature_id", "weights", self.n_columns, times="factor"
        )
        return replace(self, head=head, tail=checkpoint(tail))

    def column_sums(self, power: int = 1) -> np.ndarray:
        """Raise each cell to ``power`` and sum by column."""
        return (self.head**power).sum(axis=0) + self._tail_sums(F.pow("col", power))[0]

    def split_square_sums(self, scale: np.ndarray) -> np.ndarray:
        """Return per-column sums of the high and low parts of the squared cells (see ``split_squares``)."""
        square = col("col") * col("col")
        column_scale = lit(scale)[col("pos")]
        high = square + column_scale - column_scale
        return split_squares(self.head, scale).sum(axis=1) + self._tail_sums(
            high, square - high
        )

    def _tail_sums(self, *exprs: Column) -> np.ndarray:
        sums = np.zeros((len(exprs), self.n_columns))
        if self.tail is not None:
            cells = self.tail.select(posexplode("weights"))
            for column, *totals in (
                cells.groupBy("pos").agg(*map(F.sum, exprs)).collect()
            ):
                sums[:, column] = totals
        return sums


class WeightedBlock(SparseBlock):
    """A sparse block with its feature weights: row ``i`` of ``weights[m]`` is matrix ``m``'s row for ``features[i]``."""

    def __init__(self, batch: pa.RecordBatch, heads: Sequence[BroadcastMatrix]):
        super().__init__(batch)
        self.weights = []
        for matrix_no, head in enumerate(heads):
            weights = head.take(self.features)
            if f"tail_{matrix_no}" in batch.column_names:
                tail_features, tail_weights = (
                    batch[f"tail_{matrix_no}"].flatten().flatten()
                )
                weights[self.features.searchsorted(tail_features)] = lists_to_matrix(
                    tail_weights, head.n_columns
                )
            self.weights.append(weights)


def split_squares(values: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Split squares into high and low parts. Sums of high parts are exact while below ``scale``, a power of two."""
    squares = values * values
    high = squares + scale - scale
    return np.array([high, squares - high])


def score(
    vectors: Vectors,
    matrix: Matrix,
    output_fn: Callable[[WeightedBlock, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Multiply the vectors by ``matrix`` and return their passthrough columns plus the outputs in ``schema``.

    ``output_fn`` takes a block of vectors and its product with the matrix, and returns one array per output column.
    """
    passthrough_cols = vectors.carried
    output_schema = extend_schema(vectors.carried_schema, schema)
    if matrix.n_columns == 0:
        return create_small_dataframe(matrix.spark, [], output_schema)
    head = matrix.shared_head
    output_cols = output_schema.names

    def score_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = WeightedBlock(batch, [head])
        results = output_fn(block, block.times(block.weights[0]))
        return pa.record_batch(
            [*(batch[name] for name in passthrough_cols), *results], names=output_cols
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(score_block, _limit_batch_size(batches, head.n_columns))

    return _with_tail_rows(vectors, passthrough_cols, [matrix]).mapInArrow(
        score_partition, output_schema
    )


def accumulate(
    vectors: Vectors,
    input_cols: Sequence[str],
    matrices: Sequence[Matrix],
    coefficient_fn: Callable[..., Sequence[np.ndarray]],
    n_columns: int,
    n_stats: int,
) -> tuple[Matrix, np.ndarray]:
    """Run one training pass, computing a weighted sum of the vectors for each output column.

    ``coefficient_fn`` takes a block of vectors with its ``input_cols``, and its product with each of ``matrices``.
    It returns the rows-by-columns coefficients followed by ``n_stats`` arrays of per-column statistics.
    The result is the matrix of weighted sums and the summed statistics.

    Each task pre-aggregates its rows, so a frequent feature sends one row per task to the shuffle.
    A pass therefore uses only a few tasks per core, regardless of the input partition count. Only the sums of
    the most frequent features stay in Python. The rest are emitted per block to Spark's aggregation, which can spill.
    """
    spark = vectors.rows.sparkSession
    result = Matrix.zeros(spark, vectors.width, n_columns)
    if n_columns == 0:
        return result, np.zeros((n_stats, 0))
    n_hot = min(len(result.head), _HOT_FEATURES)
    hot_start = vectors.width - n_hot
    heads = [
        BroadcastMatrix(spark, matrix.head, matrix.head_start) for matrix in matrices
    ]

    def aggregate_block(
        batch: pa.RecordBatch, hot_sums: np.ndarray, stat_sums: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        block = WeightedBlock(batch, heads)
        coefficients, *stats = coefficient_fn(block, *map(block.times, block.weights))
        block.weights.clear()
        sums = block.transposed_times(coefficients)
        n_rare = block.features.searchsorted(hot_start)
        hot_sums[block.features[n_rare:] - hot_start] += sums[n_rare:]
        stat_sums += np.reshape(stats, stat_sums.shape)
        yield from _row_batches(block.features[:n_rare], sums[:n_rare])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_sums = np.zeros((n_hot, n_columns))
        stat_sums = np.zeros((n_stats, n_columns))
        for batch in _limit_batch_size(batches, n_columns):
            yield from aggregate_block(batch, hot_sums, stat_sums)
        yield from _row_batches(hot_start + np.arange(n_hot), hot_sums)
        yield from _row_batches(-1 - np.arange(n_stats), stat_sums)

    n_tasks = max(
        _TRAINING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )
    sums_df = (
        _with_tail_rows(vectors, input_cols, matrices)
        .coalesce(n_tasks)
        .mapInArrow(aggregate_partition, ROW_SCHEMA)
    )
    can_sum_on_driver = (
        hot_start == 0
        and vectors.n_partitions is not None
        and vectors.n_partitions * (vectors.width + n_stats) * (n_columns + 1) * 8
        <= _DIRECT_SUM_BYTES
    )
    if not can_sum_on_driver:
        sums_df = sum_arrays(sums_df, "feature_id", "weights", n_columns)
    try:
        return result._filled(sums_df, n_stats)
    finally:
        for head in heads:
            head.destroy()


def class_sums(
    vectors: Vectors, classes: np.ndarray, weight_col: str | None = None
) -> tuple[Matrix, np.ndarray]:
    """Sum and count the vectors per ``label``, optionally weighted. ``classes`` must be in ascending order."""

    def compute_membership(block: SparseBlock) -> tuple:
        membership = one_hot(classes.searchsorted(block["label"]), len(classes))
        if weight_col:
            membership *= block[weight_col][:, None]
        return membership, membership.sum(axis=0)

    sums, (counts,) = accumulate(
        vectors,
        ["label", weight_col] if weight_col else ["label"],
        [],
        compute_membership,
        len(classes),
        1,
    )
    return sums, counts


@contextmanager
def repeated_passes(vectors: Vectors, n_columns: int) -> Iterator[Vectors]:
    """Yield checkpointed vectors for reuse across several ``accumulate`` passes.

    If the model will have a tail, every pass joins the tail rows back to the vectors. In that case the vectors
    are partitioned by the join key and cached, so they are shuffled once instead of in every pass.
    """
    spark = vectors.rows.sparkSession
    if vectors.width <= _head_capacity(spark, n_columns):
        yield vectors.checkpoint()
        return
    vectors = vectors.keyed().checkpoint()
    df = vectors.rows.repartition(
        get_shuffle_partitions(spark), vectors.key
    ).sortWithinPartitions(vectors.key)
    try:
        yield replace(vectors, rows=df.persist())
    finally:
        df.unpersist()


def _head_capacity(spark: SparkSession, n_columns: int) -> int:
    return get_broadcast_budget(spark) // (8 * max(n_columns, 1))


def _with_tail_rows(
    vectors: Vectors, input_cols: Sequence[str], matrices: Sequence[Matrix]
) -> DataFrame:
    """Add a ``tail_<i>`` column for each matrix that has a tail, holding the tail rows of each vector's features.

    A feature that was rare in training may be a hot key in new data. Adaptive execution then splits its partition.
    """
    if any(matrix.tail is not None for matrix in matrices):
        vectors = vectors.keyed().checkpoint()
    df, tail_cols = vectors.rows, []
    for i, matrix in enumerate(matrices):
        if matrix.tail is not None:
            entries = (
                vectors.entries()
                .where(col("feature_id") < matrix.head_start)
                .join(matrix.tail, "feature_id")
            )
            tail_rows = collect_list(struct("feature_id", "weights")).alias(f"tail_{i}")
            df = df.join(
                entries.groupBy(vectors.key).agg(tail_rows), vectors.key, "left"
            )
            tail_cols.append(f"tail_{i}")
    return df.select(*input_cols, INDICES_COL, VALUES_COL, *tail_cols)


def _limit_batch_size(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    return limit_batch_size(
        batches, INDICES_COL, min(BLOCK_ENTRIES, _BLOCK_CELLS // n_columns)
    )


def _row_batches(ids: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero rows in record batches of bounded size."""
    for indices in np.array_split(
        np.flatnonzero(weights.any(axis=1)), 1 + weights.nbytes // _BATCH_BYTES
    ):
        if len(indices):
            yield pa.record_batch(
                {
                    "feature_id": ids[indices].astype(np.int64),
                    "weights": matrix_to_lists(weights[indices]),
                }
            )


def _scatter_add_rows(
    target: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Apply ``target[indices] += rows`` in place, accumulating over duplicate indices."""
    flat_indices = indices[:, None] * target.shape[1] + np.arange(target.shape[1])
    np.add.at(target.reshape(-1), flat_indices.reshape(-1), rows.reshape(-1))
