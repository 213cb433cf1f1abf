"""Jobs that train a multiclass SVM on labelled articles and predict article categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, size

from newsloom.operators.embeddings import train_word_vectors
from newsloom.operators.labels import Labels
from newsloom.operators.roc import curves_from_scores
from newsloom.operators.sampling import is_held_out
from newsloom.operators.svm import SvmModel, train_svm
from newsloom.operators.vectors import VALUES_COL, Vectors
from newsloom.operators.word_bags import WordBags
from newsloom.plans.preparation import stage_corpus, stage_term_counts
from newsloom.plans.training_set import TrainingSet
from newsloom.session import checkpoint, run_concurrently
from newsloom.sources.articles import filter_labelled
from newsloom.sources.files import publishing
from newsloom.sources.reports import write_predicted_categories
from newsloom.sources.store import Store, fingerprint


def classify_unlabelled(
    labelled: Vectors,
    unlabelled: Vectors,
    labels: Labels,
    output_dir: str,
    steps: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Train on 70% of the labelled articles, then write the held-out ``roc`` curves and the ``predicted_categories``.

    Returns the predictions for the labelled articles, with a ``held_out`` flag, and those for the unlabelled articles.
    """
    store = Store(labelled.rows.sparkSession, output_dir)
    labelled, model = _split_and_train(labelled, labels, steps)

    def predict_and_write() -> DataFrame:
        predictions = checkpoint(labels.decode(model.predict(unlabelled)))
        write_predicted_categories(predictions, store.path("predicted_categories"))
        return predictions

    new_predictions, _ = run_concurrently(
        store.spark,
        predict_and_write,
        lambda: _save_roc(labelled, model, labels, store),
    )
    return labels.decode(model.predict(labelled)), new_predictions


def classify_with_word_bags(
    lines: DataFrame, output_dir: str, steps: int = 3
) -> DataFrame:
    """Fit ``word_vectors`` and ``word_bags`` on the labelled lines, then train and evaluate an SVM on bag counts.

    Also writes the held-out ``roc`` curves and the ``rejected`` lines. Returns each labelled line's prediction and
    the number of its tokens covered by the bags. An interrupted run can be resumed with the same ``output_dir``.
    """
    store = Store(lines.sparkSession, output_dir)
    store.claim({"lines": fingerprint(lines), "steps": steps})
    corpus = filter_labelled(stage_corpus(lines, store))
    word_vectors, labels = run_concurrently(
        store.spark,
        lambda: store.stage("word_vectors", lambda: train_word_vectors(corpus)),
        lambda: Labels.fit(corpus),
    )
    bags = store.stage("word_bags", lambda: WordBags.fit(word_vectors))
    with_counts = labels.encode(corpus).withColumn(
        "n_tokens", size("tokens").cast("long")
    )
    vectors, model = _split_and_train(
        bags.vectors(with_counts, "line_id"), labels, steps
    )
    if not store.has("roc"):
        _save_roc(vectors, model, labels, store)
    n_bag_tokens = aggregate(
        VALUES_COL, lit(0.0), lambda total, count: total + count
    ).cast("long")
    predictions = labels.decode(
        model.predict(vectors.with_column("n_bag_tokens", n_bag_tokens))
    )
    return predictions.withColumn("n_bags", lit(bags.size).cast("long"))


def classify_from_raw_lines(
    lines: DataFrame, output_dir: str, steps: int = 3
) -> DataFrame:
    """Train on the labelled lines and write the ``predicted_categories`` of the unlabelled ones.

    Every stage is persisted, so rerunning the job with the same ``output_dir`` skips the completed stages.
    """
    store = Store(lines.sparkSession, output_dir)
    store.claim({"lines": fingerprint(lines), "steps": steps})
    corpus = stage_corpus(lines, store)
    training = TrainingSet.staged(corpus, "line_id", store)
    labelled, unlabelled = stage_term_counts(corpus, training, store)
    model = store.stage(
        "model", lambda: train_svm(labelled, range(training.labels.size), steps)
    )
    predictions = store.stage(
        "predictions", lambda: training.labels.decode(model.predict(unlabelled))
    )
    if not store.has("predicted_categories"):
        with publishing(
            store.spark, store.path("predicted_categories")
        ) as staging_path:
            write_predicted_categories(predictions, staging_path)
    return predictions


def _split_and_train(
    vectors: Vectors, labels: Labels, steps: int
) -> tuple[Vectors, SvmModel]:
    vectors = vectors.with_column("held_out", is_held_out("article_id")).checkpoint()
    return vectors, train_svm(vectors.where("not held_out"), range(labels.size), steps)


def _save_roc(vectors: Vectors, model: SvmModel, labels: Labels, store: Store) -> None:
    margins = model.margins(vectors.where("held_out"))
    scores = margins.select(
        lit("svm").alias("model"), "class_no", "label", col("margin").alias("score")
    )
    store.save(
        "roc",
        labels.decode(curves_from_scores(checkpoint(scores)), "class_no", "category"),
    )
