"""Near-duplicate paragraph detection using MinHash LSH, verified by exact Jaccard similarity.

Exact duplicates are collapsed first. The remaining paragraphs share a bucket when any band of their signatures matches.
Bucket members are compared within a task, which emits one edge per member instead of all matching pairs.

Oversized buckets are split into tiles, and the most frequent paragraph (the pivot) is replicated to each tile. Members
connected to the pivot are transitively connected, so only unmatched members are then compared with the whole bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from newsloom.llm.batches import (
    expand_ranges,
    build_keyed_batch,
    offsets_from_lengths,
    run_bounds,
    rebatch_by_group,
)
from newsloom.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from newsloom.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from newsloom.llm.hashing import SpanHashes, mix
from newsloom.llm.words import Words, split_on_whitespace
from newsloom.llm.workspace import Workspace
from newsloom.operators.blocks import parent_row_indices, group_into_lists

_TILE_WORDS = 2**18
# Unmatched members are replicated to every tile of their bucket, so their tiles are larger by this factor.
_UNMATCHED_TILE_FACTOR = 4
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class LSHConfig:
    """MinHash LSH settings. Paragraphs match if their ``shingle_words``-word shingles reach the Jaccard ``threshold``.

    A pair at the threshold collides with probability at least ``recall``, and the probability rises with similarity.
    ``tile_size`` affects how the work is partitioned, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 80
    tile_size: int = 128

    def shape(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that reach the recall within ``max_hashes``."""
        for n_rows in range(self.max_hashes, 0, -1):
            miss_probability = max(1 - self.threshold**n_rows, 1e-12)
            n_bands = math.ceil(
                math.log(1 - self.recall) / min(math.log(miss_probability), -1e-12)
            )
            if n_bands * n_rows <= self.max_hashes:
                return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


class ParagraphSearch:
    """Two-phase near-duplicate search. The caller fetches the texts in ``requests`` and passes them to ``repeats``.

    A paragraph is a line of any length. Paragraphs shorter than a shingle only match exact duplicates. Because a single
    edit greatly changes a short line's similarity, each maximal run of lines shorter than ``min_words`` (a block) is
    also treated as a paragraph if it totals at least ``min_words``. Spans are identified by the row key, the zero-based
    offset of their ``first`` word, and ``n_words``.
    """

    def __init__(
        self,
        texts_df: DataFrame,
        min_words: int,
        banding: LSHConfig,
        workspace: Workspace,
    ):
        self._banding, self._work = banding, workspace
        sketch = partial(_sketch_paragraphs, min_words, banding)
        schema = f"{ROW_KEY_SCHEMA}, first long, n_words long, is_block boolean, node long, bands array<long>"
        with Workspace(texts_df.sparkSession, "bands") as scratch:
            sketches_df = scratch.table(texts_df.mapInArrow(sketch, schema))
            earliest = F.min(struct(*ROW_KEY, "first", "n_words", "bands")).alias(
                "earliest"
            )
            paragraphs_df = sketches_df.groupBy("node").agg(
                count("*").alias("copies"), earliest
            )
            paragraphs_df = scratch.table(
                paragraphs_df.select("node", "copies", "earliest.*")
            )

            bands_df = paragraphs_df.select(
                "node", "copies", "n_words", explode("bands").alias("bucket")
            )
            buckets_df = bands_df.groupBy("bucket").agg(
                count("*").alias("size"), bit_xor("node").alias("roster")
            )
            # Similar paragraphs collide in many bands, so deduplicate buckets that have the same members.
            buckets_df = (
                buckets_df.where("size > 1")
                .groupBy("size", "roster")
                .agg(F.min("bucket").alias("bucket"))
            )
            members_df = scratch.narrow_table(
                bands_df.join(scratch.narrow_table(buckets_df.drop("roster")), "bucket")
            )
            n_tiles = ceil(
                greatest(count("*") / banding.tile_size, F.sum("n_words") / _TILE_WORDS)
            )
            pivot = F.max(struct("copies", "node"))["node"]
            tiling_df = scratch.narrow_table(
                members_df.groupBy("bucket").agg(
                    n_tiles.alias("n_tiles"), pivot.alias("pivot")
                )
            )
            self._members = workspace.narrow_table(
                members_df.select("bucket", "node", "size").join(tiling_df, "bucket")
            )
            self._occurrences = workspace.table(sketches_df.drop("bands"))
            candidates_df = paragraphs_df.join(self._members, "node", "left_semi")
            self.requests = workspace.narrow_table(
                candidates_df.select(*ROW_KEY, "first", "n_words")
            )

    def repeats(self, fetched_df: DataFrame) -> DataFrame:
        """Return the paragraphs whose cluster also occurs in a document with a smaller id.

        ``fetched_df`` holds each requested ``text`` with its spans in ``stretches``. ``n_repeated`` is the paragraph's
        word count, capped at that of the longest cluster member in an earlier document.
        """
        shingle = partial(_shingle_paragraphs, self._banding.shingle_words)
        shingles_df = self._work.table(
            fetched_df.mapInArrow(shingle, "node long, shingles array<long>")
        )
        components_df = self._work.narrow_table(
            connected_components(self._links(shingles_df), self._work)
        )
        clustered_df = self._occurrences.join(components_df, "node", "left")
        cluster = coalesce("component", "node").alias("cluster")
        clustered_df = self._work.narrow_table(
            clustered_df.select(*ROW_KEY, "first", "n_words", "is_block", cluster)
        )
        lengths_df = clustered_df.groupBy("cluster", "n_words").agg(
            F.min("doc_key").alias("owner"), F.max("doc_key").alias("latest")
        )
        doc_ranges_df = lengths_df.groupBy("cluster").agg(
            F.min("owner").alias("owner"),
            F.max("latest").alias("latest"),
            collect_list(struct("owner", "n_words")).alias("lengths"),
        )
        duplicates_df = clustered_df.join(
            self._work.narrow_table(doc_ranges_df.where("owner < latest")), "cluster"
        )
        earlier_lengths = F.filter(
            "lengths", lambda entry: entry["owner"] < col("doc_key")
        )
        n_repeated = least("n_words", array_max(earlier_lengths["n_words"])).alias(
            "n_repeated"
        )
        return duplicates_df.where("doc_key > owner").select(
            *ROW_KEY, "first", "n_words", n_repeated, "is_block"
        )

    def _links(self, shingles_df: DataFrame) -> DataFrame:
        def verify_candidates(tiled_df: DataFrame) -> DataFrame:
            tiled_df = tiled_df.select(
                "node", "pivot", xxhash64("bucket", "row", "column").alias("tile")
            )
            tiled_df = tiled_df.join(shingles_df, "node").repartition("tile")
            tiled_df = tiled_df.sortWithinPartitions(
                "tile", expr("node != pivot"), "node"
            )
            verify = partial(_verify_tiles, self._banding.threshold)
            return tiled_df.drop("pivot").mapInArrow(verify, EDGE_SCHEMA)

        tile_ids = when(expr("node = pivot"), _all_tile_ids("n_tiles")).otherwise(
            array(_tile_id("n_tiles"))
        )
        pivot_tiles_df = self._members.withColumns(
            {"row": explode(tile_ids), "column": lit(0)}
        )
        edges_df = self._work.narrow_table(verify_candidates(pivot_tiles_df))
        oversized_df = self._members.where("n_tiles > 1 AND node != pivot")
        if oversized_df.isEmpty():
            return edges_df
        oversized_df = oversized_df.withColumn(
            "n_tiles", ceil(col("n_tiles") / _UNMATCHED_TILE_FACTOR)
        )
        unmatched_df = self._work.narrow_table(
            oversized_df.join(
                edges_df.toDF("node", "pivot"), ["node", "pivot"], "left_anti"
            )
        )
        n_columns = ceil(count("*") * F.max("n_tiles") / F.max("size")).alias(
            "n_columns"
        )
        grid_df = self._work.narrow_table(unmatched_df.groupBy("bucket").agg(n_columns))
        all_rows = {
            "row": explode(_all_tile_ids("n_tiles")),
            "column": _tile_id("n_columns"),
        }
        all_cols = {
            "row": _tile_id("n_tiles"),
            "column": explode(_all_tile_ids("n_columns")),
        }
        tiled_dfs = [
            df.join(grid_df, "bucket").withColumns(coords)
            for df, coords in ((unmatched_df, all_rows), (oversized_df, all_cols))
        ]
        return edges_df.union(verify_candidates(DataFrame.unionByName(*tiled_dfs)))


def find_later_occurrences(
    spans_df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Return the spans whose ``key`` also occurs in a document with a smaller id."""
    doc_ranges_df = spans_df.groupBy(key).agg(
        F.min("doc_key").alias("owner"), F.max("doc_key").alias("latest")
    )
    duplicates_df = spans_df.join(
        workspace.narrow_table(doc_ranges_df.where("owner < latest")), key
    ).where("doc_key > owner")
    return duplicates_df.select(*ROW_KEY, "first", "n_words")


def get_requested_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative word offset and the length of each span in the ``stretches`` column."""
    starts, n_words = map(np.asarray, batch["stretches"].flatten().flatten())
    return words.bounds[parent_row_indices(batch["stretches"])] + starts, n_words


def _tile_id(n_tiles_col: str) -> Column:
    return pmod("node", n_tiles_col)


def _all_tile_ids(n_tiles_col: str) -> Column:
    return sequence(lit(0), col(n_tiles_col) - 1)


def _paragraph_hashes(
    words: Words, starts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    spans = zip(starts.tolist(), (starts + n_words).tolist())
    return np.fromiter(
        (xxh3_64_intdigest(words.hashes[start:stop]) for start, stop in spans),
        np.uint64,
    ).view(np.int64)


def _hash_shingles(
    words: Words, starts: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    paragraph_idx, shingle_starts = expand_ranges(starts, n_words - width + 1)
    return paragraph_idx, mix(SpanHashes(words.hashes).windows(width)[shingle_starts])


def _split_paragraphs(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word offset, word count and block flag of every line and block."""
    bounds = np.union1d(
        0,
        words.starts.searchsorted(np.flatnonzero(words.characters.codes == ord("\n"))),
    )
    starts, n_words = bounds[:-1], np.diff(bounds)
    runs = run_bounds(words.owners[starts], n_words < min_words)
    run_words = np.diff(bounds[runs])
    blocks = np.flatnonzero((n_words[runs[:-1]] < min_words) & (run_words >= min_words))
    is_block = np.repeat([False, True], [len(starts), len(blocks)])
    return (
        np.append(starts, starts[runs[blocks]]),
        np.append(n_words, run_words[blocks]),
        is_block,
    )


def _sketch_paragraphs(
    min_words: int, banding: LSHConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_bands, n_rows = banding.shape()
    multipliers = (mix(np.arange(n_bands * n_rows)) | 1).reshape(n_bands, n_rows, 1)
    for batch, words in split_on_whitespace(batches):
        starts, n_words, is_block = _split_paragraphs(words, min_words)
        eligible = np.flatnonzero(n_words >= banding.shingle_words)
        parent_idx, shingles = _hash_shingles(
            words, starts[eligible], n_words[eligible], banding.shingle_words
        )
        shingles = shingles.astype(np.uint32)
        shingle_offsets = run_bounds(parent_idx)[:-1]
        bands = np.empty((len(eligible), n_bands), np.uint64)
        for band, factors in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                factors.astype(np.uint32) * shingles, shingle_offsets, axis=1
            )
            bands[:, band] = mix(minhashes * factors).sum(axis=0)
        parent_idx = words.owners[starts]
        yield build_keyed_batch(
            batch,
            parent_idx,
            first=starts - words.bounds[parent_idx],
            n_words=n_words,
            is_block=is_block,
            node=_paragraph_hashes(words, starts, n_words),
            bands=group_into_lists(
                bands.view(np.int64).ravel(), eligible.repeat(n_bands), len(starts)
            ),
        )


def _shingle_paragraphs(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in split_on_whitespace(batches):
        starts, n_words = get_requested_spans(batch, words)
        paragraph_idx, shingles = _hash_shingles(words, starts, n_words, shingle_words)
        shingles = shingles[np.lexsort((shingles, paragraph_idx))].view(np.int64)
        unique_idx = run_bounds(paragraph_idx, shingles)[:-1]
        shingle_sets = group_into_lists(
            shingles[unique_idx], paragraph_idx[unique_idx], len(starts)
        )
        yield pa.record_batch(
            {
                "node": _paragraph_hashes(words, starts, n_words),
                "shingles": shingle_sets,
            }
        )


def _verify_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit edges from tile members to the first member of their connected component, which is the pivot if present."""
    for batch, bounds in rebatch_by_group(batches, "tile"):
        shingles = np.asarray(batch["shingles"].flatten())
        sizes = np.asarray(batch["shingles"].value_lengths())
        offsets = offsets_from_lengths(sizes)
        roots = np.arange(len(sizes))
        for start, stop in pairwise(bounds.tolist()):
            intersections = _count_intersections(
                shingles[offsets[start] : offsets[stop]], sizes[start:stop]
            )
            matches = (
                intersections
                / (sizes[start:stop, None] + sizes[start:stop] - intersections)
                >= threshold
            )
            roots[start:stop] = (
                start
                if matches[0, 1:].all()
                else start + find_local_roots(stop - start, *matches.nonzero())
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield batch.select(["node"]).take(non_roots).append_column(
            "target", batch["node"].take(roots[non_roots])
        )


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    order = shingles.argsort()
    frequencies = np.diff(run_bounds(shingles[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    intersections = np.zeros((len(sizes), len(sizes)))
    offset = 0
    for start in range(0, len(frequencies), _SHINGLES_PER_PRODUCT):
        counts = frequencies[start : start + _SHINGLES_PER_PRODUCT]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[rows[offset : offset + len(columns)], columns] = 1
        intersections += incidence @ incidence.T
        offset += len(columns)
    return intersections
