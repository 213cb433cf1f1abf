"""Nearest-neighbour search over word vectors by cosine similarity.

Small query sets are broadcast and answered in one scan. For large ones, the words are clustered by direction into
cells, and each query is routed only to cells that may contain a neighbour. A large cell is split into shards and
its queries into chunks, so each task compares a tile of bounded size and emits only the top matches per query.

Words get ids in code point order, and pairs carry those ids instead of terms. Both searches return ``word_no``, its
vector norm ``length``, ``neighbour_no``, ``cosine`` and a 1-based ``neighbour_rank``, with ties broken by lower id.
They prune neighbours whose cosine is below the query's minimum, the ``floor`` column, by more than a small tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.arrays import evaluate_once
from newsloom.functions.draws import uniform_draw
from newsloom.operators.blocks import lists_to_matrix
from newsloom.operators.lookup import Lookup
from newsloom.operators.ordering import number_rows, top_k_per_group
from newsloom.session import get_broadcast_budget, checkpoint, extend_schema

TILE_SIDE = 8192
_QUERY_BATCH_SIZE = 256
_SAMPLES_PER_CELL = 32
_RECALL_SAMPLE_SIZE = 400
# Bounds are relaxed by this much so that floating-point error never prunes a true neighbour.
_TOLERANCE = 1e-6
_PAIR_SORT_KEYS = [
    ("word_no", "ascending"),
    ("cosine", "descending"),
    ("neighbour_no", "ascending"),
]
_PAIR_SCHEMA = "word_no long, length double, neighbour_no long, cosine double"


@dataclass(frozen=True)
class SearchableWords:
    """Word vectors prepared for similarity search.

    ``rows`` has each word's ``word_no``, ``vector``, ``length`` and a ``floor`` of -1. ``terms`` maps ids to terms.
    """

    rows: DataFrame
    size: int
    terms: Lookup

    @classmethod
    def of(cls, word_vectors: DataFrame) -> SearchableWords:
        """Assign ids to the non-zero vectors in a DataFrame of ``term`` and ``vector``."""
        squared_norm = aggregate(
            col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
        )
        words = word_vectors.select(
            "term", "vector", evaluate_once(sqrt(squared_norm)).alias("length")
        )
        numbered_df, n_words, n_bytes = number_rows(
            words.where(col("length") > 0), ["term"], "word_no"
        )
        terms = Lookup(numbered_df.select("word_no", "term"), "word_no", n_bytes)
        return cls(
            numbered_df.drop("term").withColumn("floor", lit(-1.0)), n_words, terms
        )

    def named(self, df: DataFrame, **id_cols: str) -> DataFrame:
        """Look up the terms for word ids. Each keyword names an output column, and its value names the id column."""
        for term_col, id_col in id_cols.items():
            terms = Lookup(
                self.terms.table.toDF(id_col, term_col), id_col, self.terms.n_bytes
            )
            df = terms.attach(df, term_col)
        return df


def neighbours_of_few(words: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest other words for up to ``TILE_SIDE`` queries, without shuffling ``words``.

    Each task keeps a running top-k per query, which raises the query's floor for later batches, and emits it at the end.
    """
    if queries.num_rows > TILE_SIDE:
        raise ValueError(f"use a WordIndex for more than {TILE_SIDE} queries")
    queries_bc = words.sparkSession.sparkContext.broadcast(queries.sort_by("word_no"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_table = queries_bc.value.drop_columns("floor")
        floors = np.asarray(queries_bc.value["floor"]).copy()
        top_k = []
        for batch in batches:
            candidates = _top_k_pairs(
                query_table.append_column("floor", pa.array(floors)),
                pa.table(batch),
                k + 1,
            )
            if top_k:
                candidates = pa.concat_tables([*top_k, candidates]).sort_by(
                    _PAIR_SORT_KEYS
                )
            query_indices = np.asarray(query_table["word_no"]).searchsorted(
                candidates["word_no"]
            )
            ranks = np.arange(len(query_indices)) - query_indices.searchsorted(
                query_indices
            )
            floors[query_indices[ranks == k]] = np.asarray(candidates["cosine"])[
                ranks == k
            ]
            top_k = [candidates.filter(ranks <= k)]
        for pairs in top_k:
            yield from pairs.to_batches()

    return _rank_neighbours(words.mapInArrow(search_partition, _PAIR_SCHEMA), k)


@dataclass(frozen=True)
class WordIndex:
    """An inverted file (IVF) index. ``words`` holds the rows of ``SearchableWords`` with their assigned ``cell``.

    A cell holds ``sizes[cell]`` words, all within the angle ``radii[cell]`` of its unit centroid ``centres[cell]``.
    """

    words: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    tile_side: int

    @classmethod
    def build(
        cls,
        searchable: SearchableWords,
        cell_size: int | None = None,
        tile_side: int = TILE_SIDE,
    ) -> WordIndex:
        """Build the index. ``cell_size`` defaults to roughly the square root of the word count."""
        words, n_words = searchable.rows, searchable.size
        dimensions = len(words.first()["vector"]) if n_words else 1
        max_cells = get_broadcast_budget(words.sparkSession) // (8 * dimensions)
        n_cells = min(n_words // (cell_size or math.isqrt(n_words) + 64), max_cells)
        if n_cells < 2:
            single_cell = np.eye(1, dimensions), np.array([np.pi]), np.array([n_words])
            return cls(words.withColumn("cell", lit(0)), *single_cell, tile_side)

        centroids = _fit_centroids(words, n_words, n_cells)
        words = checkpoint(_with_nearest_cell(words, centroids))
        radii = np.zeros(len(centroids))
        sizes = np.zeros(len(centroids), dtype=np.int64)
        for cell, radius, size in (
            words.groupBy("cell").agg(F.max("angle"), F.count("*")).collect()
        ):
            radii[cell], sizes[cell] = radius, size
        return cls(words.drop("angle"), centroids, radii, sizes, tile_side)

    def neighbours(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Find the ``k`` nearest other words for any number of ``queries``, which must be rows of ``words``.

        The search is exact unless ``n_probes`` limits it to each query's nearest cells.
        """
        candidates = self.words
        n_shards = _ceil_divide(self.sizes, self.tile_side)
        if n_shards.sum() > 1:
            queries = checkpoint(self.routed(queries, k, n_probes))
        else:
            queries = queries.withColumn("cells", array("cell"))
        if n_shards.max() > 1:
            # Among duplicate vectors, only the k + 1 with the lowest ids can appear in any query's top k.
            candidates = checkpoint(
                top_k_per_group(candidates, ["vector"], ["word_no"], k + 1).drop("rank")
            )
            n_shards = _ceil_divide(self._rows_per_cell(candidates), self.tile_side)
        probes = queries.withColumn("cell", explode("cells")).drop("cells")
        n_chunks = self._chunks_per_cell(probes)
        probes = probes.withColumn("chunk", _hash_salt(n_chunks)).withColumn(
            "shard", _explode_salts(n_shards)
        )
        candidates = candidates.withColumn("shard", _hash_salt(n_shards)).withColumn(
            "chunk", _explode_salts(n_chunks)
        )
        tiles = _cogroup_by_tile(probes, candidates, ["cell", "shard", "chunk"])
        return _rank_neighbours(
            tiles.applyInArrow(
                lambda left, right: _top_k_pairs(left, right, k + 1), _PAIR_SCHEMA
            ),
            k,
        )

    def probes_for_recall(self, k: int, recall: float, seed: int = 1) -> int:
        """Estimate from a sample how many cells to probe to reach ``recall`` on the true ``k`` nearest neighbours."""
        if len(self.centres) == 1:
            return 1
        sample = self.words.where(
            uniform_draw("word_no", "recall", seed)
            < _RECALL_SAMPLE_SIZE / self.sizes.sum()
        )
        neighbour_cells = self.words.select(
            col("word_no").alias("neighbour_no"), "cell"
        )
        neighbours = neighbours_of_few(self.words, sample.limit(TILE_SIDE).toArrow(), k)
        pairs = neighbours.join(neighbour_cells, "neighbour_no").join(
            sample.select("word_no", "vector"), "word_no"
        )
        centroids_bc = self.words.sparkSession.sparkContext.broadcast(self.centres)

        def rank_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sub_batch, cosines in _iter_cosine_batches(
                    batch, centroids_bc.value
                ):
                    neighbour_cell_cosines = cosines[
                        np.arange(len(cosines)), np.asarray(sub_batch["cell"])
                    ]
                    yield pa.record_batch(
                        {
                            "place": (cosines >= neighbour_cell_cosines[:, None]).sum(
                                axis=1
                            )
                        }
                    )

        n_probes = (
            pairs.mapInArrow(rank_cells, "place long")
            .agg(percentile_approx("place", recall))
            .first()[0]
        )
        return n_probes or len(self.centres)

    def routed(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Raise each query's ``floor`` to a lower bound on its ``k``-th best cosine, and list the ``cells`` to probe.

        By the triangle inequality, the angle to a cell's words is the angle to its centroid, plus or minus its radius.
        The bound comes from the query's own shard, or from the nearest cells that together hold enough words.
        """
        cell_stats_bc = queries.sparkSession.sparkContext.broadcast(
            (self.centres, self.radii, self.sizes)
        )
        n_shards = _ceil_divide(self.sizes, self.tile_side)

        def route_queries(query_table: pa.Table, word_table: pa.Table) -> pa.Table:
            (centroids, radii, sizes), floors, cells = cell_stats_bc.value, [], []
            for batch, cosines in _iter_cosine_batches(
                query_table, _unit_vectors(word_table)
            ):
                centroid_cosines = _unit_vectors(batch) @ centroids.T
                lower_bound = _kth_cosine_lower_bound(
                    _angle(centroid_cosines) + radii, sizes, k + 1
                )
                floor = np.max(
                    [batch["floor"], _kth_highest(cosines, k + 1), lower_bound], axis=0
                )
                probe_mask = (
                    _angle(centroid_cosines) - radii
                    <= _angle(floor)[:, None] + _TOLERANCE
                )
                if n_probes:
                    probe_mask &= (
                        centroid_cosines
                        >= _kth_highest(centroid_cosines, n_probes)[:, None]
                    )
                floors.extend(floor)
                cells.extend(np.flatnonzero(row) for row in probe_mask)
            query_table = query_table.drop_columns("floor").append_column(
                "floor", pa.array(floors, pa.float64())
            )
            return query_table.append_column(
                "cells", pa.array(cells, pa.list_(pa.int32()))
            )

        queries_df, words_df = (
            df.withColumn("shard", _hash_salt(n_shards)) for df in (queries, self.words)
        )
        schema = extend_schema(queries_df.schema, "cells array<int>")
        return (
            _cogroup_by_tile(queries_df, words_df, ["cell", "shard"])
            .applyInArrow(route_queries, schema)
            .drop("shard")
        )

    def _rows_per_cell(self, df: DataFrame) -> np.ndarray:
        counts = np.zeros(len(self.centres), dtype=np.int64)
        for cell, count in df.groupBy("cell").count().collect():
            counts[cell] = count
        return counts

    def _chunks_per_cell(self, probes: DataFrame) -> np.ndarray:
        """Return per-cell chunk counts so that each chunk fits a tile and small workloads still use every core."""
        counts = self._rows_per_cell(probes)
        rows_per_task = counts.sum() // (
            2 * probes.sparkSession.sparkContext.defaultParallelism
        )
        return _ceil_divide(
            counts, min(max(rows_per_task, _QUERY_BATCH_SIZE), self.tile_side)
        )


def build_synonym_queries(words: DataFrame, threshold: float) -> DataFrame:
    """Select the ``words`` whose norm is large enough to have synonyms, and set ``floor`` to the required cosine."""
    return words.where(col("length") > threshold - _TOLERANCE).withColumn(
        "floor", threshold / col("length")
    )


def filter_synonyms(neighbours: DataFrame, threshold: float) -> DataFrame:
    """Keep the neighbours whose ``score``, the cosine times the query vector's norm, exceeds ``threshold``."""
    score = col("cosine") * col("length")
    return neighbours.where(score > threshold).select(
        "word_no", "neighbour_no", "cosine", score.alias("score")
    )


def find_synonyms(
    word_vectors: DataFrame, k: int = 1000, threshold: float = 1.0
) -> DataFrame:
    """Find the synonyms among each word's exact ``k`` nearest neighbours.

    For unit vectors, ``threshold`` is a cosine similarity.
    """
    words = SearchableWords.of(word_vectors)
    index = WordIndex.build(words)
    pairs = filter_synonyms(
        index.neighbours(build_synonym_queries(index.words, threshold), k), threshold
    )
    return words.named(pairs, term="word_no", synonym="neighbour_no").select(
        "term", "synonym", "cosine", "score"
    )


def find_approximate_neighbours(
    word_vectors: DataFrame, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Find each word's approximate ``k`` nearest neighbours, probing just enough cells for the target ``recall``."""
    words = SearchableWords.of(word_vectors)
    index = WordIndex.build(words)
    neighbours = index.neighbours(
        index.words, k, n_probes=index.probes_for_recall(k, recall)
    )
    neighbours = words.named(neighbours, term="word_no", neighbour="neighbour_no")
    return neighbours.select("term", "neighbour", "neighbour_rank", "cosine")


def _fit_centroids(words: DataFrame, n_words: int, n_cells: int) -> np.ndarray:
    """Fit unit centroids with k-means on a sample. They affect the cost of an exact search, never its results."""
    sample = words.where(
        uniform_draw("word_no", "centres", 1) < _SAMPLES_PER_CELL * n_cells / n_words
    )
    unit_vector = array_to_vector(transform("vector", lambda x: x / col("length")))
    model = KMeans(k=n_cells, initMode="random", maxIter=4, seed=1).fit(
        sample.select(unit_vector.alias("features"))
    )
    centroids = np.array(model.clusterCenters())
    centroids[~centroids.any(axis=1), 0] = 1.0
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _with_nearest_cell(words: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = words.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch, cosines in _iter_cosine_batches(batch, centroids_bc.value):
                sub_batch = sub_batch.append_column(
                    "cell", pa.array(cosines.argmax(axis=1), pa.int32())
                )
                yield sub_batch.append_column(
                    "angle", pa.array(_angle(cosines.max(axis=1)))
                )

    return words.mapInArrow(
        assign_cells, extend_schema(words.schema, "cell int, angle double")
    )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    non_self_pairs = pairs.where(col("word_no") != col("neighbour_no"))
    return top_k_per_group(
        non_self_pairs,
        ["word_no"],
        [desc("cosine"), "neighbour_no"],
        k,
        "neighbour_rank",
    )


def _cogroup_by_tile(
    left: DataFrame, right: DataFrame, tile_keys: list[str]
) -> PandasCogroupedOps:
    # toDF assigns new attribute ids, which avoids ambiguous columns when both sides derive from the same DataFrame.
    return left.groupBy(*tile_keys).cogroup(
        right.toDF(*right.columns).groupBy(*tile_keys)
    )


def _hash_salt(salts_per_cell: np.ndarray) -> Column:
    return pmod(xxhash64("word_no"), lit(np.maximum(salts_per_cell, 1))[col("cell")])


def _explode_salts(salts_per_cell: np.ndarray) -> Column:
    n_salts = lit(salts_per_cell)[col("cell")]
    return explode(when(n_salts > 0, sequence(lit(0), n_salts - 1)))


def _ceil_divide(counts: np.ndarray, size: int) -> np.ndarray:
    return (counts + size - 1) // size


def _top_k_pairs(queries: pa.Table, words: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most similar ``words`` with a cosine at or above its ``floor``.

    A matrix product selects the candidates. Their cosines are then recomputed pair by pair, so that identical
    vectors tie exactly even when they are in different tiles.
    """
    match_indices, match_cosines = [], []
    if words.num_rows:
        words = words.sort_by("word_no")
        vectors = _to_matrix(words)
        norms = np.asarray(words["length"])
        for batch, approx_cosines in _iter_cosine_batches(
            queries, _unit_vectors(words)
        ):
            mask = (
                approx_cosines
                >= np.maximum(batch["floor"], _kth_highest(approx_cosines, k))[:, None]
                - _TOLERANCE
            )
            for query_vector, query_norm, row_mask in zip(
                _to_matrix(batch), np.asarray(batch["length"]), mask
            ):
                candidates = np.flatnonzero(row_mask)
                cosines = (vectors[candidates] * query_vector).sum(axis=1) / (
                    query_norm * norms[candidates]
                )
                top_k = np.argsort(-cosines, kind="stable")[:k]
                match_indices.append(candidates[top_k])
                match_cosines.append(cosines[top_k])
    query_indices = np.repeat(
        np.arange(len(match_indices)), [len(indices) for indices in match_indices]
    )
    pairs = queries.select(["word_no", "length"]).take(query_indices)
    pairs = pairs.append_column(
        "neighbour_no",
        words["word_no"].take(np.concatenate([query_indices[:0], *match_indices])),
    )
    return pairs.append_column(
        "cosine", pa.array(np.concatenate([np.empty(0), *match_cosines]))
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return lists_to_matrix(rows["vector"], len(rows["vector"][0]))


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _to_matrix(rows) / np.asarray(rows["length"])[:, None]


def _iter_cosine_batches(
    rows: pa.Table | pa.RecordBatch, unit_vectors: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of ``rows``, each with its cosine similarity matrix against ``unit_vectors``."""
    for start in range(0, rows.num_rows, _QUERY_BATCH_SIZE):
        batch = rows.slice(start, _QUERY_BATCH_SIZE)
        yield batch, _unit_vectors(batch) @ unit_vectors.T


def _kth_highest(cosines: np.ndarray, k: int) -> np.ndarray:
    if cosines.shape[1] < k:
        return np.full(len(cosines), -1.0)
    return np.partition(cosines, -k, axis=1)[:, -k]


def _kth_cosine_lower_bound(
    max_angles: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Return, per query, the cosine of the smallest angle that fully covers cells totalling at least ``k`` words."""
    order = max_angles.argsort(axis=1)
    has_k_words = sizes[order].cumsum(axis=1) >= k
    angles = np.take_along_axis(max_angles, order, axis=1) + _TOLERANCE
    return np.cos(angles.min(axis=1, where=has_k_words, initial=np.pi))


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))
