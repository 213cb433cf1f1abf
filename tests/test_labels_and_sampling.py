from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from newsloom.errors import InvalidInputError
from newsloom.operators.labels import (
    MAX_INLINE_CATEGORIES,
    Labels,
    check_class_count,
    class_count,
    one_vs_rest,
)
from newsloom.operators.sampling import (
    assign_fold,
    is_held_out,
    sample_with_replacement,
    sample_count,
)
from newsloom.operators.svm import train_svm
from newsloom.queries import labelling
from newsloom.session import BROADCAST_BYTES_KEY
from newsloom.sources.store import Store
from tests.tables import collect_rows, setting, make_vectors


def test_labels_match_spark_string_indexer(four_articles):
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(four_articles)
    assert (
        Labels.fit(four_articles).names()
        == indexer.labels
        == ["Football", "Film", "Politics"]
    )


def test_labels_support_high_cardinality_and_only_memory_limits_class_count(spark):
    n_categories = MAX_INLINE_CATEGORIES + 5
    labels = Labels.fit(
        spark.range(n_categories).select(format_string("%06d", "id").alias("category"))
    )
    assert (
        labels.size
        == labels.table.where(col("label") == col("category").cast("long")).count()
        == n_categories
    )
    assert len(labels.names()) == n_categories
    with pytest.raises(ValueError, match="at most"):
        check_class_count(spark, 10**7)
    with setting(spark, BROADCAST_BYTES_KEY, 2**30):
        assert check_class_count(spark, 10**7) == 10**7


def test_one_vs_rest_and_svm_support_10001_classes(spark):
    vectors = make_vectors(spark, np.eye(2), [0, 10_000])
    targets = one_vs_rest(vectors.rows, class_count(vectors.rows))
    assert tuple(targets.agg(F.count("*"), F.sum("target")).first()) == (20_002, 2.0)
    assert collect_rows(
        train_svm(vectors, range(10_001), steps=1).predict(vectors), "prediction"
    ) == [(0,), (10_000,)]


def test_reports_unknown_categories(spark, awkward_data, tmp_path):
    labelling.encode_labels(spark, awkward_data, str(tmp_path))
    assert collect_rows(Store(spark, str(tmp_path)).load("unknown_categories")) == [
        ("Unlisted", 1)
    ]


@pytest.mark.parametrize(
    "query", [labelling.encode_labels, labelling.encode_fixed_labels]
)
def test_strict_encoding_rejects_unknown_category(spark, awkward_data, query):
    with pytest.raises(InvalidInputError, match="not in the label dictionary"):
        query(spark, awkward_data, strict=True)


def test_strict_encoding_accepts_null_category(four_articles):
    partly_labelled = four_articles.replace("Film", None, "category")
    encoded = Labels.fit(partly_labelled).encode(partly_labelled, strict=True)
    assert collect_rows(encoded, "article_id", "label") == [
        (1, 0),
        (2, 0),
        (3, None),
        (4, 1),
    ]


@pytest.mark.parametrize("mean", [0.0, 0.1, 2.5])
def test_sample_counts_are_poisson_distributed(spark, mean):
    n_rows = 100_000
    observed = dict(
        spark.range(n_rows).groupBy(sample_count("id", mean)).count().collect()
    )
    for count in range(6):
        expected = n_rows * math.exp(-mean) * mean**count / math.factorial(count)
        assert abs(observed.get(count, 0) - expected) <= 5 * math.sqrt(expected) + 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return collect_rows(sample_with_replacement(df, "id", 0.5, seed))

    df = spark.range(500)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )


def test_splits_and_folds_are_independent(spark):
    group_counts = (
        spark.range(50_000)
        .groupBy(is_held_out("id"), assign_fold("id", 2))
        .count()
        .collect()
    )
    assert len(group_counts) == 4
    for held_out, _, count in group_counts:
        assert count / 50_000 == pytest.approx(0.15 if held_out else 0.35, abs=0.01)
