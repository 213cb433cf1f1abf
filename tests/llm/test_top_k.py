from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import queries, top_k
from newsloom.llm.top_k import block_winners, quantize, top_inner_products
from newsloom.session import create_small_dataframe
from tests.tables import assert_tables_equal, collect_rows, run_sql

SCHEMA = "vec_id long, vector array<long>, score string"


def reference_top_k(query_rows, corpus_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def make_vectors_df(spark, rows):
    return create_small_dataframe(
        spark, [(*row, "a clashing column") for row in rows], SCHEMA
    ).repartition(3)


@pytest.mark.parametrize("n_rows", [1, 2, 3, 4, 7, 50, 301])
def test_block_top_k_matches_brute_force_with_many_ties(n_rows):
    rng = np.random.default_rng(n_rows)
    query_vectors, block = (
        rng.integers(-2, 3, (n, 4)).astype(float) for n in (40, n_rows)
    )
    candidate_mask = rng.random((40, n_rows)) < 0.9
    min_scores = rng.choice([-np.inf, 3], 40)
    expected = []
    for query, scores in enumerate(query_vectors @ block.T):
        rows = np.flatnonzero(candidate_mask[query] & (scores >= min_scores[query]))
        expected += [
            (query, row, scores[row])
            for row in sorted(rows, key=lambda row: -scores[row])[:3]
        ]
    assert sorted(
        zip(*block_winners(query_vectors, block, candidate_mask, min_scores, 3)[0])
    ) == sorted(expected)


def test_scan_stops_early_when_no_remaining_row_can_enter_top_k():
    block = np.random.default_rng(1).integers(-9, 10, (1000, 8)).astype(float)
    block[[5, 700]] += 100
    top_matches, depth = block_winners(
        np.ones((1, 8)), block, np.ones((1, 1000), bool), np.array([-np.inf]), 2
    )
    assert top_matches[1].tolist() == [5, 700]
    assert depth <= 250


def test_full_scan_performs_few_bound_checks(monkeypatch):
    depths = []
    original_next_depth = top_k._next_depth
    monkeypatch.setattr(
        top_k,
        "_next_depth",
        lambda depth, n_rows: depths.append(depth)
        or original_next_depth(depth, n_rows),
    )
    tied_vectors = np.ones((4096, 4))
    top_matches, depth = block_winners(
        tied_vectors[:1], tied_vectors, np.ones((1, 4096), bool), np.array([-np.inf]), 2
    )
    assert (top_matches[1].tolist(), depth) == ([0, 1], 2048)
    assert len(depths) <= 5


@pytest.mark.parametrize(
    ("top", "number"), [(2**23 - 1, np.float32), (2**24, np.float64)]
)
def test_scores_use_narrowest_dtype_with_sufficient_precision(monkeypatch, top, number):
    observed_dtypes = set()

    def spy_block_winners(query_vectors, block, *args):
        observed_dtypes.add(block.dtype)
        return block_winners(query_vectors, block, *args)

    def make_tile(rows):
        return pa.Table.from_pylist(
            [
                {"vec_id": vec_id, "hash": vec_id, "vector": vector}
                for vec_id, vector in rows
            ]
        )

    monkeypatch.setattr(top_k, "block_winners", spy_block_winners)
    monkeypatch.setattr(top_k, "_BLOCK_CELLS", 6)
    query_rows = [(7, [1, 1]), (8, [-1, -1]), (9, [])]
    corpus_rows = [
        (0, [top, top - 2]),
        (1, []),
        (1, []),
        (2, [top]),
        (3, [top, top - 1]),
        (4, [top, top]),
        (7, [top, top]),
    ]
    actual = (
        top_k._search_tile(make_tile(query_rows), make_tile(corpus_rows), 2, 2, True)
        .drop_columns("query_hash")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(query_rows, corpus_rows, 2)
    ]
    assert observed_dtypes == {np.dtype(number)}


@pytest.mark.parametrize("tile_cells", [2**22, 120])
def test_search_matches_brute_force_regardless_of_tile_size(
    spark, monkeypatch, tile_cells
):
    monkeypatch.setattr(top_k, "_BLOCK_CELLS", 300)
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (200, 6)).tolist())
    )
    valid_rows += [(n, [3, 3, 3, 3, 3, 3]) for n in range(200, 300)] + [
        (300, [9, 9])
    ] * 8
    valid_rows += [
        (305, []),
        (310, [2**30 + 1, 1, 0, 0, 0, 0]),
        (311, [2**30 + 1, 2, 0, 0, 0, 0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            (None, [1] * 6),
            (315, None),
            (320, [1, None]),
            (325, [2**62] * 6),
        ],
    )
    actual_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 5, tile_cells=tile_cells
    )
    assert collect_rows(actual_df) == reference_top_k(
        [row for row in dict(valid_rows).items() if row[0] % 5 == 0], valid_rows, 5
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    rows = [(n, [n, -1]) for n in range(n_rows)]
    assert collect_rows(
        top_inner_products(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
        )
    ) == reference_top_k(rows, rows, 5)


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    embeddings_df = create_small_dataframe(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert embeddings_df.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, tiny_data):
    actual = queries.top_inner_product_search(spark, tiny_data).toArrow()
    assert_tables_equal(actual, run_sql(queries.TOP_INNER_PRODUCTS_SQL, tiny_data))
