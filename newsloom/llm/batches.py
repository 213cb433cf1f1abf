"""Utilities for processing a partition's Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newsloom.llm.documents import ROW_KEY, utf8

# Sized so that the per-character arrays for one slice fit in the CPU cache.
SLICE_BYTES = 2**18
SLICE_ROWS = 2**12


def offsets_from_lengths(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions, with one entry per position."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - offsets_from_lengths(lengths)[:-1])[range_ids],
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in a binary array's data buffer, followed by the final end offset."""
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    return np.frombuffer(values.buffers()[1], dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_bytes``. An oversized text gets its own slice."""
    offsets, start = value_offsets(texts), 0
    while start < len(texts):
        max_stop = int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def map_texts(
    text: Column | str,
    kernel: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``kernel`` to slices of UTF-8 texts as an Arrow UDF.

    The kernel must produce one result per text. Null texts are treated as empty.
    """

    def apply_kernel(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from kernel(
            column[rows] for column in columns for rows in text_slices(column)
        )

    return arrow_udf(apply_kernel, return_type)(utf8(text))


def build_keyed_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch from ``columns``, prefixed with the row keys of the source rows at ``row_idx`` in ``batch``."""
    return pa.record_batch(
        {name: batch[name].take(row_idx) for name in ROW_KEY} | columns
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer ``key`` so that no group is split. Yield each batch with its group bounds."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = run_bounds(np.asarray(batch[key]))[:-1]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
        pending = [batch[bounds[-1] :]]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])
