"""Check the physical plans used for large inputs, including those executed before a checkpoint or persisted stage."""

from __future__ import annotations

import re

import pytest

from newsloom.operators import stopwords
from newsloom.operators.corpus import tokenize
from newsloom.operators.embeddings import train_word_vectors
from newsloom.operators.vocabulary import Vocabulary
from newsloom.queries.catalog import named_queries
from newsloom.session import create_small_dataframe
from newsloom.sources.store import Store
from tests.tables import collect_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is checkpointed or written as Parquet."""
    captured_plans, df = [], spark.range(0)

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_executed_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(df), "checkpoint", lambda checkpointed_df: checkpointed_df)
    capture_plans(type(df.write), "parquet", lambda writer: writer._df)
    return captured_plans


@pytest.mark.parametrize(
    ("name", "n_passes"),
    [("tfidf", 2), ("term_frequencies", 2), ("remove_corpus_stopwords", 2)],
)
def test_plans_avoid_repeated_tokenization_and_cross_joins(
    spark, awkward_data, tight_budget, plans, name, n_passes
):
    plans.append(get_executed_plan(named_queries()[name](spark, awkward_data)))
    tokenization_counts = [plan.count("regexp_extract_all") for plan in plans]
    assert max(tokenization_counts) == 1
    assert sum(tokenization_counts) <= n_passes
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_long_stopword_list_within_broadcast_budget_avoids_shuffle(
    four_articles, monkeypatch
):
    corpus = tokenize(four_articles)
    stop_terms = stopwords.corpus_stop_terms(Vocabulary.fit(corpus), 0.5)
    inlined_rows = collect_rows(stopwords.remove_terms(corpus, stop_terms))
    monkeypatch.setattr(stopwords, "_INLINE_LIST_BYTES", 0)
    filtered_df = stopwords.remove_terms(corpus, stop_terms)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert collect_rows(filtered_df) == inlined_rows


def test_stream_classifier_tokenizes_archive_once(spark, awkward_data, plans):
    named_queries()["stream_classify_articles"](spark, awkward_data)
    assert (
        sum(
            plan.count("regexp_extract_all")
            for plan in plans
            if "published_at" not in plan
        )
        == 1
    )


def test_word_vectors_count_tokens_in_one_pass_with_duplicates_and_nulls(spark, plans):
    rows = [
        (1, ["oak", "elm"] * 2),
        (1, ["oak", "elm"] * 2),
        (None, ["oak", None, "elm", "ash"]),
        (2, []),
        (3, None),
    ]
    word_vectors = train_word_vectors(
        create_small_dataframe(spark, rows, "line_id long, tokens array<string>"),
        dimensions=4,
    )
    assert collect_rows(word_vectors, "term", "term_count") == [("elm", 5), ("oak", 5)]
    assert sum(plan.count("Generate posexplode") for plan in plans) == 1


@pytest.mark.parametrize(
    ("ratio", "ids"), [(0, []), (0.2, [5, 6]), (0.8, range(8)), (1, range(10))]
)
def test_stop_term_scan_pushes_down_term_id_filter(spark, tmp_path, ratio, ids):
    terms_df = create_small_dataframe(
        spark,
        [(f"term{n}", n, 1) for n in range(10)],
        "term string, term_id long, df long",
    )
    vocabulary = Store(spark, str(tmp_path)).keep(
        "vocabulary", Vocabulary(terms_df, 10, 1, 600, n_merged=3)
    )
    frequent_terms_df = vocabulary.most_widespread(ratio)
    assert collect_rows(frequent_terms_df, "term_id") == [(n,) for n in ids]
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(term_id",
        get_executed_plan(frequent_terms_df),
    )
