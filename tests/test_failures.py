"""Fault tolerance: results must not depend on which task attempts succeed or on executor-local state."""

from __future__ import annotations

from newsloom.operators import kmeans
from newsloom.operators.svm import train_svm
from newsloom.plans.training_set import TrainingSet
from newsloom.queries import inputs
from tests.tables import assert_tables_equal, flaky


def test_task_retries_do_not_change_predictions(spark, awkward_data, any_budget):
    def train_and_predict(wrap_input):
        training_set = TrainingSet.of(
            wrap_input(inputs.archive_corpus(spark, awkward_data))
        )
        model = train_svm(
            training_set.count_vectors(), range(training_set.labels.size), steps=1
        )
        incoming_vectors = training_set.vectorizer.apply(
            wrap_input(inputs.load_incoming_corpus(spark, awkward_data))
        )
        return (
            model.predict(incoming_vectors)
            .select("article_id", "prediction", "margin")
            .toArrow()
        )

    assert_tables_equal(train_and_predict(flaky), train_and_predict(lambda df: df))


def test_training_does_not_leak_cached_rdds(spark, awkward_data, tight_budget):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    clusters = kmeans.run(
        inputs.load_training_set(spark, awkward_data).count_vectors(), steps=2
    )
    assert get_cached_rdd_ids() <= initial_rdd_ids
    assert clusters.count() > 0
