"""Exact top-k inner-product search using no-random-access (NRA) aggregation (Fagin, Lotem and Naor, 2003).

Each dimension of a block of vectors is a list sorted by value. The lists are scanned sequentially from both ends,
because positive query components favour large values and negative ones favour small values. An unread value lies
between the last values read from either end, which gives each vector a lower and an upper score bound. A query
terminates once no upper bound outside its top k reaches its k-th best lower bound. Only the top k are then scored.

Queries and vectors are partitioned into tiles of bounded size, and each tile returns at most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.arrays import evaluate_once
from newsloom.llm.batches import expand_ranges, run_bounds
from newsloom.llm.workspace import Workspace
from newsloom.operators.ordering import top_k_per_group
from newsloom.session import get_shuffle_partitions

_TILE_CELLS = 2**22
_BLOCK_CELLS = 2**18
_QUERIES_PER_PASS = 256
_FEWEST_TILE_ROWS = 256
_MATCH_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantize(embedding: Column | str, scale: float = 256.0) -> Column:
    """Quantize each component to the integer ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_cells: int = _TILE_CELLS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties are broken by ascending id. A row is dropped if
    its id, vector or any component is null, or if its L2 norm is at least 2**31.5, which would overflow the scores.
    Shorter vectors are zero-padded. Identical queries are deduplicated, different vectors with the same query id are
    ranked separately, and duplicate candidates can occupy several ranks. The result is empty if either input is.
    ``tile_cells`` controls partitioning and does not affect the result.
    """
    spark = vectors.sparkSession
    with Workspace(spark, "top-k") as workspace:
        # Cap duplicates at k, since no more than that can appear in any top-k result.
        copies = explode(
            array_repeat("vector", least("count", lit(k)).cast("int"))
        ).alias("vector")
        vectors = workspace.result(
            _filter_valid_vectors(vectors)
            .groupBy("vec_id", "vector")
            .count()
            .select("vec_id", copies)
        )
        queries = workspace.result(_filter_valid_vectors(queries).distinct())
    shapes = (
        table.agg(count("*"), F.max(size("vector"))).first()
        for table in (vectors, queries)
    )
    (n_vectors, n_dims), (n_queries, _) = shapes
    n_dims = max(n_dims or 0, 1)
    n_rows = math.ceil(max(n_queries, 1) * n_dims / tile_cells)
    min_columns = min(
        get_shuffle_partitions(spark) // n_rows, n_vectors // _FEWEST_TILE_ROWS
    )
    n_columns = max(math.ceil(n_vectors * n_dims / tile_cells), min_columns, 1)

    def group_by_tile(
        table: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        table = table.withColumn("hash", xxhash64("vec_id", "vector", size("vector")))
        replica_id = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        return table.withColumns(
            {bucket_col: pmod("hash", lit(n_buckets)), replica_col: replica_id}
        ).groupBy("row", "column")

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, vector_table.sort_by("vec_id"), n_dims, k, exclude_self
        )

    tiles = group_by_tile(queries, "row", n_rows, "column", n_columns)
    tiles = tiles.cogroup(group_by_tile(vectors, "column", n_columns, "row", n_rows))
    top_k = top_k_per_group(
        tiles.applyInArrow(search, _MATCH_SCHEMA),
        ["query_id", "query_hash"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


def block_winners(
    queries: np.ndarray,
    block: np.ndarray,
    candidates: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` rows of ``block`` as (query, row, score) columns, along with the scan depth.

    A pair must be set in the ``candidates`` mask and reach the query's ``min_scores`` value. Earlier rows win ties.
    """
    n_rows = len(block)
    dims = np.arange(block.shape[1])
    sort_idx = block.argsort(axis=0)
    sorted_values = block[sort_idx, dims]
    seen = np.zeros_like(block)
    unseen = np.ones_like(block)
    active = np.arange(len(queries))
    rows = np.arange(n_rows)
    matches = []
    depth = 0
    while len(active):
        next_depth = _next_depth(depth, n_rows)
        for entries in (
            slice(depth, next_depth),
            slice(n_rows - next_depth, n_rows - depth),
        ):
            seen[sort_idx[entries], dims], unseen[sort_idx[entries], dims] = (
                sorted_values[entries],
                0,
            )
        depth = next_depth

        term_bounds = queries[active] * sorted_values[[depth - 1, n_rows - depth], None]
        partial_scores = queries[active] @ seen[rows].T
        thresholds = min_scores[active, None]
        if len(rows) >= k:
            lower = np.where(
                candidates,
                partial_scores + term_bounds.min(axis=0) @ unseen[rows].T,
                -np.inf,
            )
            lower.partition(-k, axis=1)
            thresholds = np.maximum(thresholds, lower[:, [-k]])
        upper = partial_scores + term_bounds.max(axis=0) @ unseen[rows].T
        candidates = candidates & (upper >= thresholds)
        if 2 * depth >= n_rows:
            above = candidates & (upper > thresholds)
            tied = candidates & (upper == thresholds)
            candidates = above | tied & (
                tied.cumsum(axis=1) + above.sum(axis=1, keepdims=True) <= k
            )

        is_done = candidates.sum(axis=1) <= k
        query_idx, row_idx = candidates[is_done].nonzero()
        matches.append([active[is_done][query_idx], rows[row_idx]])
        row_mask = candidates[~is_done].any(axis=0)
        active = active[~is_done]
        rows = rows[row_mask]
        candidates = candidates[~is_done].compress(row_mask, axis=1)
    query_idx, row_idx = np.concatenate(matches, axis=1)
    scores = (queries[query_idx] * block[row_idx]).sum(axis=1)
    return (
        np.array([query_idx, row_idx, scores], np.int64)[
            :, scores >= min_scores[query_idx]
        ],
        depth,
    )


def _next_depth(depth: int, n_rows: int) -> int:
    """Return how deep to scan from each end of the sorted lists before checking the score bounds again.

    The scan is shared by all queries, whereas a check does work for every query-vector pair. The first check therefore
    runs after half of each list is read, and each later one when a sixteenth of the previously unread entries remain.
    """
    return depth + max(1, (n_rows - 2 * depth) * 15 // 32 if depth else n_rows // 4)


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    table = table.select(
        col("vec_id").cast("long"),
        evaluate_once(col("vector").cast("array<long>")).alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return table.where(
        col("vec_id").isNotNull() & (squared_norm < 2.0**63 * (1 - 1e-9))
    )


def _search_tile(
    query_table: pa.Table,
    vector_table: pa.Table,
    n_dims: int,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    query_ids = query_table["vec_id"].to_numpy()
    vector_ids = vector_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["vector"], n_dims)
    vectors = _to_matrix(vector_table["vector"], n_dims)
    # float32 is exact below 2**24 and float64 below 2**53. Both are much faster than arbitrary-precision Python ints.
    score_bound = (
        n_dims
        * int(np.abs(queries).max(initial=0))
        * int(np.abs(vectors).max(initial=0))
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    block_rows = max(min(_BLOCK_CELLS // n_dims, 4096), 1)
    results = [np.empty((3, 0), np.int64)]
    for query_start in range(0, len(queries), _QUERIES_PER_PASS):
        query_slice = slice(query_start, query_start + _QUERIES_PER_PASS)
        batch = queries[query_slice].astype(dtype)
        top_k = results[0]
        min_scores = np.full(len(batch), -np.inf, dtype)
        for block_start in range(0, len(vectors), block_rows):
            block_slice = slice(block_start, block_start + block_rows)
            candidates = (query_ids[query_slice, None] != vector_ids[block_slice]) | (
                not exclude_self
            )
            block_matches, _ = block_winners(
                batch, vectors[block_slice].astype(dtype), candidates, min_scores, k
            )
            top_k = np.concatenate(
                [top_k, block_matches + [[query_start], [block_start], [0]]], axis=1
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            counts = np.diff(run_bounds(top_k[0]))
            _, ranks = expand_ranges(np.ones_like(counts), counts)
            # Later blocks have larger ids and lose ties, so they must strictly exceed the k-th score.
            min_scores[top_k[0, ranks == k] - query_start] = top_k[2, ranks == k] + 1
            top_k = top_k[:, ranks <= k]
        results.append(top_k)
    query_idx, row_idx, scores = np.concatenate(results, axis=1)
    matches = [
        query_ids[query_idx],
        query_table["hash"].to_numpy()[query_idx],
        vector_ids[row_idx],
        scores,
    ]
    return pa.table(matches, ["query_id", "query_hash", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = np.asarray(vectors.value_lengths())
    matrix = np.zeros((len(vectors), max(n_dims, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return matrix[:, :n_dims]
