"""Detect duplicate passages that are not aligned with paragraphs, such as a quotation pasted into the middle of one.

Each window of ``width`` words is treated as a separate paragraph, with a single band of one MinHash over shingles of
half that width. Adjacent windows usually share a MinHash, so each such run is stored in one row as a segment. This
needs about one row per 13 windows, while identical windows still always collide. A colliding segment either matches
the earliest segment in its bucket exactly, or has its windows verified individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from newsloom.llm.batches import expand_ranges, build_keyed_batch, run_bounds
from newsloom.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from newsloom.llm.hashing import SpanHashes, mix
from newsloom.llm.paragraphs import find_later_occurrences, get_requested_spans
from newsloom.llm.words import split_on_whitespace
from newsloom.llm.workspace import Workspace

_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, first long, n_words long, content long"


class PassageSearch:
    """Two-phase passage search (candidate generation, then verification), used like ``ParagraphSearch``."""

    def __init__(self, texts: DataFrame, width: int, workspace: Workspace):
        self._width, self._work = width, workspace
        with Workspace(texts.sparkSession, "segments") as scratch:
            segments = scratch.table(
                texts.mapInArrow(
                    partial(_extract_segments, width), f"{_SPAN_SCHEMA}, bucket long"
                )
            )
            buckets = segments.groupBy("bucket").agg(
                F.min("doc_key").alias("owner"),
                min_by("content", "doc_key").alias("original"),
                (F.min("doc_key") < F.max("doc_key")).alias("shared"),
                (F.min("content") < F.max("content")).alias("varied"),
            )
            candidates = segments.join(scratch.table(buckets.where("shared")), "bucket")
            is_duplicate = expr("content = original AND doc_key > owner").alias(
                "copied"
            )
            candidates = workspace.narrow_table(
                candidates.select(*ROW_KEY, "first", "n_words", is_duplicate, "varied")
            )
        self._copied = candidates.where("copied").drop("copied", "varied")
        self.requests = candidates.where("varied AND NOT copied").drop(
            "copied", "varied"
        )

    def repeats(self, candidate_texts: DataFrame) -> DataFrame:
        """Return spans that together cover exactly the windows that also occur in a document with a smaller id."""
        windows = self._work.table(
            candidate_texts.mapInArrow(
                partial(_hash_windows, self._width), _SPAN_SCHEMA
            )
        )
        return self._copied.union(
            find_later_occurrences(windows, "content", self._work)
        )


def _extract_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shingle_words = (width + 1) // 2
    for batch, words in split_on_whitespace(batches):
        hashes = SpanHashes(words.hashes)
        row_indices, starts = expand_ranges(
            words.bounds[:-1], (np.diff(words.bounds) - width + 1).clip(0)
        )
        minhashes = _sliding_minima(
            mix(hashes.windows(shingle_words)), width - shingle_words + 1
        )[starts]
        bounds = run_bounds(row_indices, minhashes)
        row_indices = row_indices[bounds[:-1]]
        segment_starts = starts[bounds[:-1]]
        n_words = np.diff(bounds) + width - 1
        yield build_keyed_batch(
            batch,
            row_indices,
            first=segment_starts - words.bounds[row_indices],
            n_words=n_words,
            content=hashes.of(segment_starts, segment_starts + n_words).view(np.int64),
            bucket=minhashes[bounds[:-1]].view(np.int64),
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in split_on_whitespace(batches):
        span_starts, n_words = get_requested_spans(batch, words)
        _, starts = expand_ranges(span_starts, n_words - width + 1)
        row_indices = words.owners[starts]
        yield build_keyed_batch(
            batch,
            row_indices,
            first=starts - words.bounds[row_indices],
            n_words=np.full(len(starts), width),
            content=SpanHashes(words.hashes).windows(width)[starts].view(np.int64),
        )
