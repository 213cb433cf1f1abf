from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import IDF
from pyspark.sql.functions import raise_error

from newsloom.operators.corpus import tokenize
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.sketches import (
    find_heavy_hitters,
    estimate_vocabulary_sizes,
    approximate_high_df_terms,
)
from newsloom.operators.stopwords import corpus_stop_terms, remove_terms
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.vectors import INDICES_COL, VALUES_COL
from newsloom.operators.vocabulary import Vocabulary
from newsloom.operators.wordclouds import top_terms
from newsloom.plans.vocabulary_history import VocabularyHistory
from newsloom.queries import text, wordclouds
from newsloom.session import create_small_dataframe
from tests.tables import collect_rows


@pytest.fixture
def corpus(four_articles):
    return tokenize(four_articles)


@pytest.fixture
def skewed_documents(monkeypatch):
    """Return Zipf-distributed documents with far more distinct terms than a sketch tracks, plus an empty category."""
    monkeypatch.setattr("newsloom.operators.sketches._SKETCHES_PER_MERGE", 2)
    samples = np.random.default_rng(1).zipf(1.15, (300, 500))
    documents = [
        ("ab"[n % 3 == 0], [f"w{word}" for word in words])
        for n, words in enumerate(samples)
    ]
    return [*documents, ("silent", [])]


def test_term_ids_follow_ascending_document_frequency(corpus):
    vocabulary = Vocabulary.fit(corpus)
    terms = [term for _, term in collect_rows(vocabulary.terms, "term_id", "term")]
    assert terms == ["film", "star", "vote", "and", "goal", "late", "match", "the"]
    assert collect_rows(vocabulary.most_widespread(0.25), "term") == [
        ("match",),
        ("the",),
    ]
    with pytest.raises(ValueError, match="ratio"):
        vocabulary.most_widespread(3)


def test_top_terms_excludes_terms_present_in_every_document(corpus):
    def get_football_top_terms(ratio):
        top_terms_df = top_terms(CorpusProfile.fit(corpus), 2, ratio)
        return collect_rows(
            top_terms_df.where("category = 'Football'"),
            "term_rank",
            "term",
            "term_count",
        )

    assert get_football_top_terms(0.25) == [(1, "goal", 3), (2, "and", 1)]
    assert get_football_top_terms(0) == [(1, "goal", 3), (2, "match", 2)]


def test_tfidf_vectors_match_spark_ml_idf(corpus, any_budget):
    vocabulary = Vocabulary.fit(corpus)
    counts_df = Vectorizer.counts(vocabulary).apply(corpus).to_ml()
    expected_df = (
        IDF(inputCol="features", outputCol="weights", minDocFreq=2)
        .fit(counts_df)
        .transform(counts_df)
    )
    actual = dict(
        collect_rows(
            Vectorizer.tfidf(vocabulary, min_df=2).apply(corpus).to_ml(),
            "article_id",
            "features",
        )
    )
    for article_id, weights in collect_rows(expected_df, "article_id", "weights"):
        np.testing.assert_allclose(actual[article_id].toArray(), weights.toArray())


def test_duplicate_documents_without_key_are_not_merged(spark, corpus, any_budget):
    vocabulary = Vocabulary.fit(corpus)
    docs_df = create_small_dataframe(
        spark, [(["the", "film", "new", "film"],)] * 2 + [([],)], "tokens array<string>"
    )
    vectors = Vectorizer.counts(vocabulary).apply(docs_df)
    assert collect_rows(vectors.rows, INDICES_COL, VALUES_COL) == [
        ([], []),
        *[([0, 7], [2, 1])] * 2,
    ]
    assert collect_rows(remove_terms(docs_df, corpus_stop_terms(vocabulary, 1.0))) == [
        ([], 0),
        *[(["new"], 3)] * 2,
    ]


def test_batch_merge_is_idempotent_after_failed_attempt(spark, corpus, tmp_path):
    history = VocabularyHistory(spark, str(tmp_path))
    original_ids = collect_rows(history.start(corpus).terms, "term", "term_id")
    batch_df = create_small_dataframe(
        spark,
        [(["goal", "zebra", "apple"],), (["apple"],), ([],)],
        "tokens array<string>",
    )
    with pytest.raises(PySparkException):
        history.merge(batch_df.where(raise_error("lost").isNull()), "monday")
    (tmp_path / "_draft-version-000001-monday-0").mkdir()

    history.merge(batch_df, "monday")
    merged = history.merge(batch_df, "monday")
    assert merged.n_docs == 7
    assert collect_rows(merged.terms.where("is_new"), "term", "term_id", "df") == [
        ("apple", 9, 2),
        ("zebra", 8, 1),
    ]
    assert (
        collect_rows(merged.terms.where("not is_new"), "term", "term_id")
        == original_ids
    )

    next_version = history.merge(batch_df, "tuesday")
    assert collect_rows(
        next_version.terms.where("term = 'apple'"), "term_id", "df", "is_new"
    ) == [(9, 4, False)]
    assert history.merge(batch_df, "monday").n_docs == 10


def test_merge_term_statistics_is_idempotent(spark, awkward_data, tmp_path):
    first_result = collect_rows(
        text.merge_term_statistics(spark, awkward_data, str(tmp_path))
    )
    assert (
        collect_rows(text.merge_term_statistics(spark, awkward_data, str(tmp_path)))
        == first_result
    )


def test_vocabulary_sizes_are_within_tolerance_and_other_counts_are_exact(
    spark, skewed_documents
):
    corpus = create_small_dataframe(
        spark, skewed_documents, "category string, tokens array<string>"
    ).repartition(4)
    estimates = collect_rows(estimate_vocabulary_sizes(corpus))
    assert [category for category, *_ in estimates] == [None, "a", "b", "silent"]
    for category, n_docs, n_tokens, n_terms in estimates:
        documents = [
            tokens
            for doc_category, tokens in skewed_documents
            if category in (doc_category, None)
        ]
        assert (n_docs, n_tokens) == (len(documents), sum(map(len, documents)))
        assert n_terms == pytest.approx(len(set().union(*documents)), rel=0.02)


def test_sketches_are_exact_on_small_edge_case_dataset(spark, awkward_data):
    terms = collect_rows(
        wordclouds.category_term_counts(spark, awkward_data), "category", "term"
    )
    expected = {
        None: len({term for _, term in terms}),
        "Wordless": 0,
        **Counter(category for category, _ in terms),
    }
    assert (
        dict(
            collect_rows(
                text.vocabulary_size_approx(spark, awkward_data), "category", "n_terms"
            )
        )
        == expected
    )
    exact_stopwords = set(collect_rows(text.corpus_stopwords(spark, awkward_data)))
    assert exact_stopwords < set(
        collect_rows(text.corpus_stopwords_approx(spark, awkward_data))
    )


def assert_heavy_hitters(actual_rows, exact_counts):
    estimates = {
        (category, term): (count, n_tokens)
        for category, term, count, n_tokens in actual_rows
    }
    assert len(estimates) == len(actual_rows)
    assert all(term in exact_counts[category] for category, term in estimates)
    for category, term_counts in exact_counts.items():
        total = term_counts.total()
        for term, count in term_counts.items():
            if (category, term) in estimates:
                assert count >= 0.003 * total
                assert estimates[category, term] == (
                    pytest.approx(count, abs=0.001 * total),
                    total,
                )
            else:
                assert count < 0.005 * total


def test_heavy_hitters_are_within_error_bounds(spark, skewed_documents):
    counts = defaultdict(Counter)
    for category, tokens in skewed_documents:
        counts[category].update(tokens)
    corpus = create_small_dataframe(
        spark, skewed_documents, "category string, tokens array<string>"
    ).repartition(4)
    assert_heavy_hitters(collect_rows(find_heavy_hitters(corpus)), counts)


def test_heavy_hitters_exclude_listed_stopwords(spark, awkward_data):
    counts = defaultdict(Counter)
    for category, term, count in collect_rows(
        wordclouds.category_term_counts(spark, awkward_data)
    ):
        if term not in ("the", "and"):
            counts[category][term] = count
    assert_heavy_hitters(
        collect_rows(wordclouds.top_terms_approx(spark, awkward_data)), counts
    )


@pytest.mark.parametrize("n_terms", [1, 33, 100, 30_000])
def test_approximate_stopword_cutoff_is_near_top_three_percent(spark, n_terms):
    frequencies = sorted(
        np.random.default_rng(n_terms).zipf(1.5, n_terms).tolist(), reverse=True
    )
    terms = create_small_dataframe(
        spark,
        [(str(n), freq) for n, freq in enumerate(frequencies)],
        "term string, df long",
    )
    selected = sorted(
        (freq for _, freq in approximate_high_df_terms(terms.repartition(3)).collect()),
        reverse=True,
    )
    assert selected == [freq for freq in frequencies if freq >= selected[-1]]
    assert (
        frequencies[math.ceil(0.035 * n_terms) - 1]
        <= selected[-1]
        <= frequencies[math.ceil(0.025 * n_terms) - 1]
    )
