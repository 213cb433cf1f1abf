"""Check the built-in queries against their reference SQL and on empty tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from newsloom.queries.catalog import named_queries
from tests.tables import assert_tables_equal, run_sql, setting

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
BROADCAST_QUERIES = [
    "decode_labels",
    "encode_fixed_labels",
    "remove_listed_stopwords",
    "remove_corpus_stopwords",
    "tfidf",
    "hashed_tfidf_unseen",
    "word_bag_features",
    "wordcloud_top_terms",
    "nearest_centroid",
    "cluster_wordclouds",
    "svm_multiclass_train",
    "naive_bayes_predict",
]


@pytest.fixture(scope="module")
def runs(spark, request):
    """Return futures for the selected queries, keyed by data fixture and query name.

    The queries run concurrently because each one leaves most cores idle.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (data, name): pool.submit(run_query, name, request.getfixturevalue(data))
            for data, name in dict.fromkeys(
                (case["data"], case["name"]) for case in cases
            )
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_matches_sql(runs, request, data, name):
    _, actual = runs[data, name].result()
    assert_tables_equal(
        actual, run_sql(SQL_STATEMENTS[name], request.getfixturevalue(data))
    )


@pytest.mark.parametrize("name", BROADCAST_QUERIES)
def test_matches_sql_with_small_broadcast_budget(
    spark, awkward_data, tight_budget, name
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_tables_equal(
            QUERIES[name](spark, awkward_data).toArrow(),
            run_sql(SQL_STATEMENTS[name], awkward_data),
        )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
@pytest.mark.parametrize("data", ["empty_data"])
def test_handles_empty_input(runs, data, name):
    _, actual = runs[data, name].result()
    grand_total_row = {"category": None, "n_docs": 0, "n_tokens": 0, "n_terms": 0}
    assert actual.to_pylist() == (
        [grand_total_row] if name == "vocabulary_size_approx" else []
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward_data"])
def test_plan_has_no_cross_join_global_window_or_row_wise_udf(runs, capsys, data, name):
    result_df, _ = runs[data, name].result()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
