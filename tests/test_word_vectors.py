from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode

from newsloom.operators import word_bags
from newsloom.operators.embeddings import train_word_vectors
from newsloom.operators.similarity import (
    SearchableWords,
    WordIndex,
    find_approximate_neighbours,
    neighbours_of_few,
    build_synonym_queries,
    filter_synonyms,
)
from newsloom.operators.word_bags import WordBags
from newsloom.queries import features, inputs, text
from newsloom.session import BROADCAST_BYTES_KEY, create_small_dataframe
from newsloom.sources.tables import SCHEMAS
from tests.samples import edge_case_tables
from tests.tables import collect_rows, setting


def make_clustered_vectors(n_words, spread=0.2, copies=0, n_subjects=10):
    """Generate clustered word vectors, including zero, low-norm and high-norm vectors and ``copies`` duplicates."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_subjects, 12))[rng.integers(0, n_subjects, n_words)]
    vectors = centroids + spread * rng.normal(size=(n_words, 12))
    vectors *= 1.3 / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:3] *= [[0], [0.1], [20]]
    vectors[n_words - copies :] = vectors[3]
    return {f"{'wW'[n % 2]}{n // 2}": vector for n, vector in enumerate(vectors)}


def make_word_vectors_df(spark, vectors):
    return create_small_dataframe(
        spark, list(vectors.items()), SCHEMAS["word_vectors"]
    ).repartition(3)


def reference_neighbours(vectors, k):
    unit_vectors = {
        term: vector / np.linalg.norm(vector)
        for term, vector in vectors.items()
        if vector.any()
    }
    return {
        term: sorted(
            (-(vector * other).sum(), word)
            for word, other in unit_vectors.items()
            if word != term
        )[:k]
        for term, vector in unit_vectors.items()
    }


def reference_synonyms(vectors, k):
    return {
        term: [
            word
            for neg_cosine, word in neighbours
            if -neg_cosine * np.linalg.norm(vectors[term]) > 1
        ]
        for term, neighbours in reference_neighbours(vectors, k).items()
    }


@pytest.mark.parametrize(
    ("cell_size", "tile_side"), [(1000, 1000), (1000, 40), (15, 20)]
)
def test_synonyms_are_exact_regardless_of_cell_and_tile_size(
    spark, cell_size, tile_side
):
    vectors = make_clustered_vectors(240, copies=80)
    words = SearchableWords.of(make_word_vectors_df(spark, vectors))
    index = WordIndex.build(words, cell_size, tile_side)
    expected = sorted(
        (term, word)
        for term, synonyms in reference_synonyms(vectors, 18).items()
        for word in synonyms
    )
    neighbours_df = index.neighbours(build_synonym_queries(index.words, 1.0), k=18)
    actual_df = words.named(
        filter_synonyms(neighbours_df, 1.0), term="word_no", synonym="neighbour_no"
    )
    assert collect_rows(actual_df, "term", "synonym") == expected


def test_exact_search_prunes_most_pairs_on_large_clustered_vocabulary(spark):
    vectors = make_clustered_vectors(40_000, n_subjects=30)
    index = WordIndex.build(SearchableWords.of(make_word_vectors_df(spark, vectors)))
    queries = index.words.where("word_no % 400 = 0")
    candidate_counts = [
        index.sizes[cells].sum()
        for (cells,) in index.routed(queries, 1000).select("cells").collect()
    ]
    assert np.mean(candidate_counts) < 0.1 * len(vectors)

    unit_vectors = np.array(
        [
            vector / np.linalg.norm(vector)
            for _, vector in sorted(vectors.items())
            if vector.any()
        ]
    )
    nearest = {
        n: np.argsort(-unit_vectors @ unit_vectors[n])[1:1001]
        for n in range(0, len(unit_vectors), 400)
    }
    expected = [
        (n, rank, neighbour)
        for n, ids in nearest.items()
        for rank, neighbour in enumerate(ids, start=1)
    ]
    for actual_df in (
        index.neighbours(queries, 1000),
        neighbours_of_few(index.words, queries.toArrow(), 1000),
    ):
        assert (
            collect_rows(actual_df, "word_no", "neighbour_rank", "neighbour_no")
            == expected
        )


@pytest.mark.parametrize("spread", [0.2, 50.0])
def test_approximate_neighbours_have_high_recall_with_or_without_clusters(
    spark, spread
):
    vectors = make_clustered_vectors(700, spread)
    exact = {
        (term, word): -neg_cosine
        for term, nearest in reference_neighbours(vectors, 10).items()
        for neg_cosine, word in nearest
    }
    actual = find_approximate_neighbours(
        make_word_vectors_df(spark, vectors)
    ).toPandas()
    hits = {
        pair: cosine
        for pair, cosine in zip(zip(actual.term, actual.neighbour), actual.cosine)
        if pair in exact
    }
    assert len(hits) >= 0.9 * len(exact)
    assert hits == pytest.approx({pair: exact[pair] for pair in hits})
    ranked = actual.sort_values(
        ["term", "cosine", "neighbour"], ascending=[True, False, True]
    )
    assert (ranked.groupby("term").cumcount() + 1 == ranked.neighbour_rank).all()


def test_search_is_exact_on_small_table_with_zero_duplicate_and_opposite_vectors(
    spark, awkward_data
):
    vectors = {
        term: np.array(vector) for term, vector in edge_case_tables()["word_vectors"]
    }
    expected = [
        (term, rank, word)
        for term, neighbours in sorted(reference_neighbours(vectors, 10).items())
        for rank, (_, word) in enumerate(neighbours, start=1)
    ]
    actual_df = features.word_synonyms_approx(spark, awkward_data)
    assert collect_rows(actual_df, "term", "neighbour_rank", "neighbour") == expected


def test_clustered_words_need_few_probes(spark):
    index = WordIndex.build(
        SearchableWords.of(make_word_vectors_df(spark, make_clustered_vectors(600))),
        cell_size=30,
    )
    assert index.probes_for_recall(10, 0.96) <= len(index.centres) / 3


@pytest.mark.parametrize(
    ("max_bags", "min_size"), [(1, 29), (12, 15), (40, 15), (2, 500)]
)
def test_bags_match_sequential_reference_implementation(
    spark, monkeypatch, max_bags, min_size
):
    monkeypatch.setattr(word_bags, "TILE_SIDE", 20)
    vectors = make_clustered_vectors(240)
    bag_by_term, n_bags = {}, 0
    for seed, synonyms in sorted(reference_synonyms(vectors, 30).items()):
        synonyms_after_seed = [word for word in synonyms if word > seed]
        if len(synonyms_after_seed) >= min_size and n_bags < max_bags:
            bag_by_term |= dict.fromkeys([seed, *synonyms_after_seed], (n_bags, seed))
            n_bags += 1
    bags = WordBags.fit(
        make_word_vectors_df(spark, vectors), max_bags, min_size, n_neighbours=30
    )
    assert bags.size == n_bags
    assert collect_rows(bags.table) == sorted(
        (term, *bag) for term, bag in bag_by_term.items()
    )


def test_bag_search_stops_paging_once_max_bags_is_reached(spark, monkeypatch):
    def neighbours_spy(words, page, k):
        pages.append(page["word_no"].to_pylist())
        return neighbours_of_few(words, page, k)

    pages = []
    monkeypatch.setattr(word_bags, "TILE_SIDE", 10)
    monkeypatch.setattr(word_bags, "neighbours_of_few", neighbours_spy)
    vectors = {
        f"w{n:03d}": 2 * np.eye(100)[30 if 30 <= n < 34 else n] for n in range(100)
    }
    bags = WordBags.fit(make_word_vectors_df(spark, vectors), max_bags=1, min_size=3)
    assert collect_rows(bags.table) == [(f"w0{n}", 0, "w030") for n in range(30, 34)]
    assert [n for page in pages for n in page] == list(range(35))


def test_word_vectors_are_independent_of_broadcast_budget_and_partitioning(spark):
    rng = random.Random(1)
    sentences = [
        [f"{topic}{n}" for n in rng.choices(range(12), weights=range(12, 0, -1), k=20)]
        for topic in "abcd" * 150
    ]
    sentences += [[], ["too", "rare"], *[["hermit"]] * 5]
    corpus = create_small_dataframe(
        spark, [(tokens,) for tokens in sentences], "tokens array<string>"
    )
    baseline_rows = collect_rows(train_word_vectors(corpus, dimensions=10))
    with setting(spark, BROADCAST_BYTES_KEY, 1), setting(
        spark, "spark.sql.shuffle.partitions", 3
    ):
        low_budget_rows = collect_rows(
            train_word_vectors(corpus.repartition(7), dimensions=10)
        )
    np.testing.assert_allclose(
        [row[2] for row in low_budget_rows],
        [row[2] for row in baseline_rows],
        atol=1e-5,
    )

    counts = Counter(token for tokens in sentences for token in tokens)
    assert [(term, count) for term, count, _ in baseline_rows] == sorted(
        item for item in counts.items() if item[1] >= 5
    )
    vectors = {term: np.array(vector) for term, _, vector in baseline_rows}
    assert all(
        vector.shape == (10,) and vector.any() and np.isfinite(vector).all()
        for vector in vectors.values()
    )
    del vectors["hermit"]
    assert all(
        term[0] == neighbour[0]
        for term, ((_, neighbour),) in reference_neighbours(vectors, 1).items()
    )


def test_nearest_neighbour_shares_majority_category_more_often_than_chance(
    spark, medium_data
):
    tokens_df = inputs.archive_corpus(spark, medium_data).select(
        "category", explode("tokens").alias("term")
    )
    joined_df = features.word_embeddings(spark, medium_data).join(
        tokens_df.groupBy("term", "category").count(), "term"
    )
    majority_pdf = joined_df.where(
        "2 * count > term_count AND category IS NOT NULL"
    ).toPandas()
    unit_vectors = np.stack(majority_pdf.vector).astype(np.float32)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    categories = majority_pdf.category.to_numpy()
    query_indices = np.arange(0, len(unit_vectors), 5)
    cosines = unit_vectors[query_indices] @ unit_vectors.T
    cosines[np.arange(len(query_indices)), query_indices] = -1
    chance_rate = (majority_pdf.category.value_counts(normalize=True) ** 2).sum()
    assert (
        categories[cosines.argmax(axis=1)] == categories[query_indices]
    ).mean() >= 1.3 * chance_rate


def test_trains_vector_for_single_word_vocabulary(spark):
    corpus = create_small_dataframe(spark, [(["only"] * 6,)], "tokens array<string>")
    ((term, count, vector),) = collect_rows(train_word_vectors(corpus))
    assert (term, count, len(vector), any(vector)) == ("only", 6, 100, True)


def test_archive_embeddings_cover_frequent_terms_and_exclude_stopwords(
    spark, awkward_data
):
    filtered_rows = collect_rows(
        text.remove_corpus_stopwords(spark, awkward_data), "tokens"
    )
    counts = Counter(token for (tokens,) in filtered_rows for token in tokens.split())
    actual_df = features.word_embeddings(spark, awkward_data)
    assert collect_rows(actual_df, "term", "term_count") == sorted(
        item for item in counts.items() if item[1] >= 5
    )
