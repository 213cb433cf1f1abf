from __future__ import annotations

import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64

from newsloom.llm import queries
from newsloom.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    edge_case_rows,
    make_documents,
    replace_words,
    reference_connected_components,
    generate_text,
)
from tests.tables import flaky, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, radius):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct_values = {value for _, value in fingerprints}
    roots = reference_connected_components(
        (a, b)
        for a in distinct_values
        for b in distinct_values
        if (a ^ b).bit_count() <= radius
    )
    root_doc_pairs = [
        (roots[value], doc_id) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_doc_pairs, reverse=True))
    return sorted(
        (
            (doc_id, value, min_id_by_root.get(roots[value]))
            for doc_id, value in fingerprints
        ),
        key=str,
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 10, 63])
def test_bit_sliced_comparison_matches_brute_force_hamming_distance(radius):
    rng = np.random.default_rng(radius)
    flip_masks = np.bitwise_or.reduce(
        (rng.random((400, 64)) < 0.04) << np.arange(64), axis=1
    )
    fingerprints = (
        rng.integers(-(2**63), 2**63, 3)[rng.integers(0, 3, 400)] ^ flip_masks
    )
    bounds = np.array([0, 1, 2, 64, 65, 128, 391, 400])
    pairs = (
        pair
        for start, end in pairwise(bounds)
        for pair in combinations(range(start, end), 2)
    )
    unsigned = fingerprints.view(np.uint64).tolist()
    expected = [
        (a, b) for a, b in pairs if (unsigned[a] ^ unsigned[b]).bit_count() <= radius
    ]
    assert sorted(zip(*find_close_pairs(fingerprints, bounds, radius))) == expected


@pytest.mark.parametrize("bucket_size", [2048, 25])
def test_groups_match_brute_force_even_when_oversized_buckets_are_split(
    spark, bucket_size
):
    near_duplicates = [
        (n, replace_words(generate_text(1, 150), n % 150, n * 7 % 149))
        for n in range(400)
    ]
    rows = [
        *near_duplicates,
        *((n, generate_text(n, n % 5).upper()) for n in range(400, 440)),
        *edge_case_rows(),
    ]
    groups = near_duplicate_groups(
        flaky(make_documents(spark, rows)), bucket_size=bucket_size
    ).collect()
    actual = sorted(
        ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups),
        key=str,
    )
    assert actual == reference_groups(rows, 3)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 500)
    documents = make_documents(
        spark,
        [(3, text), (2, text.upper()), (4, replace_words(text, 0)), *edge_case_rows()],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert deduplicated_df.exceptAll(documents).isEmpty()
    assert [doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        -5,
        2,
        901,
        904,
        905,
        906,
        907,
        908,
        908,
    ]


def test_query_matches_brute_force(spark, tiny_data):
    rows = collect_rows(
        queries.load_table(spark, tiny_data, "documents"), "doc_id", "text"
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_groups(rows, 3)
    )
    assert collect_rows(queries.simhash_groups(spark, tiny_data)) == expected
