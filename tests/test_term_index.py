from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from newsloom.operators import term_index
from newsloom.operators.term_index import TermIndex
from newsloom.session import create_small_dataframe


def test_lookup_memory_does_not_scale_with_index_size(spark):
    index = TermIndex(
        spark.range(100_000).selectExpr("concat('word', id) AS term", "id")
    )
    ids = index.column("id")
    tracemalloc.start()
    positions = index.places(pa.array(["word7", "word99999", "unknown"]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids[positions[:2]].tolist() == [7, 99999]
    assert positions[2] == -1
    assert peak_bytes < 100_000


def test_lookup_resolves_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        term_index, "_hashes", lambda terms: np.zeros(len(terms), np.uint64)
    )
    index = TermIndex(
        create_small_dataframe(spark, [("goal",), ("",), ("café",)], "term string")
    )
    positions = index.places(pa.array(["café", "", "goal", "café", "vote", None]))
    assert index.column("term")[positions[:4]].tolist() == ["café", "", "goal", "café"]
    assert positions[4:].tolist() == [-1, -1]


@pytest.mark.parametrize(
    "ids", [(3, 3), (-5, 7), (0, 2**31 - 1), (-(2**40), 1), (1, 2**40)]
)
def test_columns_preserve_exact_values(spark, ids):
    rows = [("goal", ids[0], 0.1), ("vote", ids[1], 0.1)]
    index = TermIndex(
        create_small_dataframe(spark, rows, "term string, id long, x double")
    )
    positions = index.places(pa.array(["goal", "vote"]))
    assert index.column("id")[positions].tolist() == list(ids)
    assert index.column("x")[positions].tolist() == [0.1, 0.1]
