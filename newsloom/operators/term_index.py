"""Map-side token lookup against a broadcast table of terms."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_TERMS_PER_SLICE = 2**15


class TermIndex:
    """A broadcast index over a table with one row per ``term``. The table must fit the broadcast budget.

    Rows are sorted by term hash, so workers can binary search them without creating a Python object per term.
    Every Python worker holds a copy, so the hashes and other columns are stored as compactly as possible.
    """

    def __init__(self, table: DataFrame):
        rows = table.toArrow()
        hashes = _hashes(rows["term"])
        sort_order = hashes.argsort()
        rows = rows.take(sort_order).combine_chunks()
        columns = {
            name: rows[name] if name == "term" else _compact(rows[name])
            for name in rows.column_names
        }
        self._shared = table.sparkSession.sparkContext.broadcast(
            (columns, hashes[sort_order])
        )

    def column(self, name: str) -> np.ndarray:
        """Return a column of the table as a NumPy array."""
        columns, hashes = self._shared.value
        return np.broadcast_to(np.asarray(columns[name]), len(hashes))

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's row position in the table, or -1 if it is not found."""
        columns, hashes = self._shared.value
        encoded = tokens.dictionary_encode(null_encoding="encode")
        token_hashes = _hashes(encoded.dictionary)
        positions = np.full(len(token_hashes), -1)
        pending = token_hashes.argsort()
        probes = hashes.searchsorted(token_hashes[pending])
        # Hashes can collide, so probe every row with a matching hash and compare its term with the token.
        while (
            len(hashes)
            and (
                hits := (probes < len(hashes))
                & (hashes[probes % len(hashes)] == token_hashes[pending])
            ).any()
        ):
            pending, probes = pending[hits], probes[hits]
            is_match = np.asarray(
                pc.equal(
                    columns["term"].take(probes), encoded.dictionary.take(pending)
                ).fill_null(False)
            )
            positions[pending[is_match]] = probes[is_match]
            pending = pending[~is_match]
            probes = probes[~is_match] + 1
        return positions[np.asarray(encoded.indices)]


def _compact(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column to NumPy, storing a constant column as one value and downcasting int64 to int32 if it fits."""
    values = np.asarray(column)
    if (values == values[:1]).all():
        return values[:1].copy()
    limits = np.iinfo(np.int32)
    if (
        values.dtype == np.int64
        and limits.min < values.min()
        and values.max() < limits.max
    ):
        return values.astype(np.int32)
    return values


def _hashes(terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    hashes = np.empty(len(terms), np.uint32)
    for start in range(0, len(terms), _TERMS_PER_SLICE):
        chunk = slice(start, start + _TERMS_PER_SLICE)
        hashes[chunk] = pd.util.hash_array(
            np.asarray(terms[chunk]), categorize=False
        ).astype(np.uint32)
    return hashes
