"""Detect near-duplicate documents using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no further cost. Two fingerprints that differ in at most
``r`` bits match on at least one of any ``r + 1`` disjoint bit blocks, so only those that share a block are compared.
Oversized buckets are split recursively on ``r + 1`` blocks of their remaining bits. This preserves every edge and
bounds the bucket size, both for a very large corpus and for a very large cluster of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    nullif,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from newsloom.llm.batches import expand_ranges, map_texts, rebatch_by_group
from newsloom.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from newsloom.llm.documents import NO_ID, ROW_KEY, join_findings, row_key
from newsloom.llm.workspace import Workspace, compact_partitions
from newsloom.session import create_small_dataframe

_SEED = 42
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits that are set in the XXH64 of more than half of its word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts, a text
    shorter than a shingle is treated as one shingle, and a text that is null or has no words gets fingerprint 0.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                np.frombuffer(b"".join(map(compute_simhash, texts.to_pylist())), "<i8")
            )

    return map_texts(text, fingerprint_slices, "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, the group's smallest id as ``component_id``, the row
    key, and whether the row is the ``first`` in its group by that key. Null texts and texts without words are linked
    like any other. Rows that share an id are grouped independently by text. A group whose ids are all null has a null
    ``component_id``, and empty input returns no rows. ``bucket_size`` affects how the work is split, not the result.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"the radius must be 0 to 63, got {radius}")
    with Workspace(documents.sparkSession, "simhash") as workspace:
        rows = workspace.result(
            documents.select(
                "doc_id", *row_key(), fingerprint("text", shingle_words).alias("node")
            )
        )
        nodes = workspace.narrow_table(
            rows.groupBy("node").agg(F.min(struct(*ROW_KEY)).alias("leader"))
        )
        buckets = _build_bounded_buckets(
            nodes.select("node"), radius, bucket_size, workspace
        )
        buckets = buckets.repartition("bucket").sortWithinPartitions("bucket", "node")
        components = connected_components(
            buckets.mapInArrow(partial(_build_bucket_edges, radius), EDGE_SCHEMA),
            workspace,
        )
        nodes = workspace.narrow_table(nodes.join(components, "node", "left"))
        leaders = (
            nodes.where("component IS NOT NULL")
            .groupBy("component")
            .agg(F.min("leader").alias("leader"))
        )
        linked_nodes = nodes.drop("leader").join(
            workspace.narrow_table(leaders), "component"
        )
        groups = workspace.result(
            compact_partitions(
                nodes.where("component IS NULL").unionByName(linked_nodes)
            )
        )
    return rows.join(groups, "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        nullif("leader.doc_key", lit(NO_ID)).alias("component_id"),
        *ROW_KEY,
        (struct(*ROW_KEY) == col("leader")).alias("first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. If it has duplicates, keep only one."""
    groups = near_duplicate_groups(documents, shingle_words, radius)
    representatives = join_findings(
        documents, groups.where("first").select(*ROW_KEY), "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        representatives.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .select("row.*")
    )


def _build_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_size: int, workspace: Workspace
) -> DataFrame:
    """Return (``bucket``, ``node``) rows such that any two nodes within the radius share at least one bucket.

    A bucket holds the nodes that match on the bits of a ``mask``. The number of masks depends only on the radius.
    """
    entries, bounded_levels = (
        nodes.withColumn("wider", lit(_extend_mask(0, radius)).cast("array<long>")),
        [],
    )
    while True:
        entries = entries.select("node", explode("wider").alias("mask"))
        entries = entries.withColumn("bucket", xxhash64("mask", expr("node & mask")))
        sizes = entries.groupBy("mask", "bucket").count()
        oversized = workspace.narrow_table(
            sizes.where(f"count > {bucket_size} AND bit_count(~mask) > {radius}")
        )
        next_masks = [
            (mask, _extend_mask(mask, radius))
            for (mask,) in oversized.select("mask").distinct().collect()
        ]
        if not next_masks:
            return reduce(
                DataFrame.union,
                (
                    level.select("bucket", "node")
                    for level in [*bounded_levels, entries]
                ),
            )
        entries = workspace.table(entries.join(oversized, ["mask", "bucket"], "left"))
        bounded_levels.append(entries.where("count IS NULL"))
        next_masks = broadcast(
            create_small_dataframe(
                nodes.sparkSession, next_masks, "mask long, wider array<long>"
            )
        )
        entries = (
            entries.where("count IS NOT NULL")
            .select("node", "mask")
            .distinct()
            .join(next_masks, "mask")
        )


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits into ``radius + 1`` blocks and return the mask ORed with each block."""
    unset_bits = np.array([bit for bit in range(64) if not mask >> bit & 1], np.int64)
    return [
        mask | int(np.bitwise_or.reduce(1 << block))
        for block in np.array_split(unset_bits, radius + 1)
    ]


def _build_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges that preserve the connectivity of each bucket's close pairs, with at most one edge per member."""
    for batch, bounds in rebatch_by_group(batches, "bucket"):
        nodes = np.asarray(batch["node"])
        roots = find_local_roots(len(nodes), *find_close_pairs(nodes, bounds, radius))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "target": nodes[roots[non_roots]]}
        )


def find_close_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs within Hamming distance ``radius`` in each bucket delimited by ``bounds``.

    Fingerprints are bit-sliced: a word of plane ``b`` holds bit ``b`` of a block of 64 fingerprints. Each probe is
    compared with a whole block at once, and its 64 distance counters are also bit-sliced, one word per binary digit.
    Counters are initialized to overflow just past the radius, and a block is pruned once all of them have overflowed.
    """
    bits = np.ascontiguousarray(_unpack_bits(fingerprints).T)
    padded = np.pad(bits, [(0, 0), (0, -len(fingerprints) % 64)])
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")

    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    probes, blocks = expand_ranges(
        starts // 64, np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    )
    active_lanes = _lane_mask_from(starts[probes] - 64 * blocks) & ~_lane_mask_from(
        ends[probes] - 64 * blocks
    )

    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    digits = [
        np.full(len(probes), _ALL_LANES * (initial_count >> digit & 1))
        for digit in range(n_digits)
    ]
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ bits[b][probes] * _ALL_LANES for b in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit and produces a single carry.
        partial_sum = diff_a ^ diff_b
        digits[0], carry = (
            digits[0] ^ partial_sum,
            diff_a & diff_b | partial_sum & digits[0],
        )
        for digit in range(1, n_digits):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        active_lanes &= ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(active_lanes)
            probes, blocks, active_lanes, *digits = (
                state[active] for state in (probes, blocks, active_lanes, *digits)
            )
    comparisons, lanes = np.nonzero(_unpack_bits(active_lanes))
    return probes[comparisons], 64 * blocks[comparisons] + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < 64, _ALL_LANES << first_lane.clip(0, 63).astype(np.uint64), 0
    )
