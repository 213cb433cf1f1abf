"""Classifier training and scoring queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_json, when

from newsloom.functions.numbers import round_half_up
from newsloom.operators import estimators
from newsloom.operators.bayes import BayesModel, build_bayes_table
from newsloom.operators.features import renumber_by_frequency
from newsloom.operators.labels import Labels, class_count
from newsloom.operators.metrics import with_held_out_rmse
from newsloom.operators.ordering import top_k_per_group
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.sampling import assign_fold, is_held_out
from newsloom.operators.svm import SvmModel, train_svm
from newsloom.operators.text_classifier import TextClassifier, cross_validate, words
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.vectors import Vectors
from newsloom.operators.vocabulary import Vocabulary
from newsloom.queries import inputs, sql
from newsloom.sources.articles import filter_labelled
from newsloom.sources.points import parse_points, points_to_vectors
from newsloom.sources.tables import read_table

# Above this width, most of a file's feature ids may be unused, so they are reindexed before training.
_MAX_RAW_WIDTH = 2**16

_TERM_SVM = f"{sql.TRAINING}, {sql.TERM_VECTORS}, {sql.svm()}"
_TERM_WEIGHTS = f"""{_TERM_SVM},
term_weights AS (
    SELECT category, term, class_no, coalesce(weight, 0) AS weight
    FROM (SELECT category, label AS class_no, term FROM classes, vocabulary)
    LEFT JOIN weights USING (term, class_no))"""
FEED_PREDICTIONS = f"""{_TERM_SVM}, {sql.FEED},
{sql.margins("scores", "feed", "(SELECT doc, term, tf AS x FROM feed_tf)")}, {sql.argmax_class("winners", "scores")}"""


def svm_binary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a binary SVM for 100 steps on the sparse-format text file and score its points."""
    points, rejected = parse_points(
        inputs.load_lines(spark, data_dir, "point_lines", spread_out=True),
        labels=(0.0, 1.0),
    )
    inputs.get_output_store(spark, output, "svm_binary").save("rejected", rejected)
    vectors = points_to_vectors(points.withColumn("label", col("label").cast("long")))
    if vectors.width > _MAX_RAW_WIDTH:
        vectors = renumber_by_frequency(vectors).checkpoint()
    scored = train_svm(vectors, classes=[1], steps=100).predict(vectors)
    return scored.select(
        "line_id",
        "label",
        "margin",
        (col("margin") > 0).cast("long").alias("prediction"),
    )


def svm_multiclass_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-vs-rest SVM on term counts and return the weight of each (category, term) pair."""
    training = inputs.load_training_set(spark, data_dir)
    model = train_svm(training.count_vectors(), range(training.labels.size))
    weights = model.feature_weights(training.vocabulary.terms, "term_id")
    return training.labels.decode(weights, "class_no", "category").select(
        "category", "term", "class_no", "weight"
    )


SVM_MULTICLASS_TRAIN_SQL = f"WITH {_TERM_WEIGHTS} FROM term_weights"


def svm_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per category by SVM weight."""
    order_by = [round_half_up(col("weight"), 9).desc(), "term"]
    top_terms = top_k_per_group(
        svm_multiclass_train(spark, data_dir), ["class_no"], order_by, 20, "term_rank"
    )
    return top_terms.select("category", "term_rank", "term", "weight")


SVM_TOP_TERMS_SQL = f"""WITH {_TERM_WEIGHTS}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(weight, 9) + 0 DESC, term) AS term_rank,
       term, weight
FROM term_weights QUALIFY term_rank <= 20"""


def svm_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw SVM margin for each incoming row and category."""
    labels, model, feed = _prepare_svm_scoring(spark, data_dir, Vectorizer.counts)
    return labels.decode(model.margins(feed), "class_no", "category").select(
        "article_id", "category", "margin"
    )


SVM_CLASS_SCORES_SQL = f"""WITH {FEED_PREDICTIONS}
SELECT article_id, category, margin FROM scores JOIN feed USING (doc) JOIN classes ON label = class_no"""


def svm_multiclass_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming row's category by the largest SVM margin on term counts."""
    labels, model, feed = _prepare_svm_scoring(spark, data_dir, Vectorizer.counts)
    return labels.decode(model.predict(feed)).select(
        "article_id", "predicted_category", "margin"
    )


SVM_MULTICLASS_PREDICT_SQL = f"""WITH {FEED_PREDICTIONS}
SELECT article_id, predicted_category, margin FROM winners JOIN feed USING (doc)"""


def svm_tfidf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming row's category by the largest SVM margin on TF-IDF weights."""
    labels, model, feed = _prepare_svm_scoring(spark, data_dir, Vectorizer.tfidf)
    return labels.decode(model.predict(feed)).select(
        "article_id", "predicted_category", "margin"
    )


_WEIGHTED = (
    "SELECT doc, term, tf * idf AS x FROM {} JOIN vocabulary USING (term) WHERE df >= 3"
)
SVM_TFIDF_PREDICT_SQL = f"""WITH {sql.TRAINING}, {sql.FEED},
examples AS (SELECT doc, label FROM corpus JOIN classes USING (category)),
entries AS MATERIALIZED ({_WEIGHTED.format("corpus_tf")}), feed_entries AS ({_WEIGHTED.format("feed_tf")}),
{sql.svm()}, {sql.margins("scores", "feed", "feed_entries")}, {sql.argmax_class("winners", "scores")}
SELECT article_id, predicted_category, margin FROM winners JOIN feed USING (doc)"""


def svm_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an SVM for 20 steps, each on a new 10% mini-batch of the training split, and score all points."""
    classes = range(class_count(read_table(spark, data_dir, "labelled_points")))
    return _predict_points(
        spark,
        data_dir,
        lambda points: train_svm(
            points, classes, 20, batch_fraction=0.1, hinge_slack=0.0
        ),
    )


def naive_bayes_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on term counts and return the model as a table."""
    return build_bayes_table(CorpusProfile.fit(inputs.archive_corpus(spark, data_dir)))


NAIVE_BAYES_TRAIN_SQL = f"""WITH {sql.TRAINING}, {sql.CATEGORY_TERMS},
smoothed AS (
    SELECT *, sum(term_count) OVER (PARTITION BY category) + (SELECT count(*) FROM vocabulary) AS total
    FROM category_terms)
SELECT category, term, ln((n_docs + 1) / (SELECT sum(n_docs + 1) FROM classes)) AS log_prior,
       ln((term_count + 1) / total) AS log_probability, ln(1 / total) AS log_probability_absent
FROM smoothed JOIN classes USING (category)"""


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming row's category with multinomial naive Bayes."""
    profile = CorpusProfile.fit(inputs.archive_corpus(spark, data_dir))
    vocabulary = profile.vocabulary
    labels = profile.labels
    terms = vocabulary.lookup.attach(profile.terms, "term_id")
    model = BayesModel.from_term_counts(terms, "term_id", vocabulary.size, labels)
    feed = Vectorizer.counts(vocabulary).apply(
        inputs.load_incoming_corpus(spark, data_dir)
    )
    return labels.decode(model.predict(feed)).select(
        "article_id", "predicted_category", "score"
    )


NAIVE_BAYES_PREDICT_SQL = f"""WITH {sql.TRAINING}, {sql.CATEGORY_TERMS}, {sql.FEED},
{sql.naive_bayes("winners", "(SELECT term, term_id AS feature FROM vocabulary)", "(SELECT count(*) FROM vocabulary)")}
SELECT article_id, predicted_category, score FROM winners JOIN feed USING (doc)"""


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest (three trees, depth 4) on a 70% split and score all points."""
    return _predict_points(spark, data_dir, estimators.fit_forest)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree of depth 5 on a 70% split and score all points."""
    return _predict_points(spark, data_dir, estimators.fit_tree)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train multinomial logistic regression on a 70% split and score all points."""
    return _predict_points(spark, data_dir, estimators.fit_logistic)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares to the numeric label on a 70% split and return predictions with the held-out RMSE."""
    points = _split_points(spark, data_dir)
    predictions = estimators.LeastSquares.fit(points.where("not held_out")).predict(
        points
    )
    return with_held_out_rmse(predictions).select(
        "point_id", "label", "held_out", "prediction", "rmse"
    )


def text_classifier_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the archive's hashed tokens and score every delivered article without refitting."""
    labels, model, delivered = _prepare_text_classifier_scoring(spark, data_dir)
    return labels.decode(model.predict(delivered)).select(
        "line_id", "category", "predicted_category"
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, text classifier prediction and features for the first ten labelled delivered articles."""
    labels, model, delivered = _prepare_text_classifier_scoring(spark, data_dir)
    preview = labels.decode(
        model.preview(labels.encode(filter_labelled(delivered)), "line_id", 10)
    )
    return preview.withColumn("features", to_json("features")).select(
        "line_id", "category", "label", "prediction", "predicted_category", "features"
    )


def cross_validate_hash_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three hash widths for the text classifier by two-fold cross-validation and flag the best."""
    labels, corpus = _load_labelled_words(spark, data_dir)
    cv_result = cross_validate(
        corpus.withColumn("fold", assign_fold("article_id", 2)), n_folds=2
    )
    mean_f1 = coalesce(
        *(when(col("width") == width, f1) for width, f1 in cv_result.mean_f1.items())
    )
    return labels.decode(cv_result.predictions).select(
        col("width").cast("long"),
        "article_id",
        "category",
        "fold",
        "predicted_category",
        mean_f1.cast("double").alias("mean_f1"),
        (col("width") == cv_result.best_width).alias("is_best"),
    )


def _prepare_svm_scoring(
    spark: SparkSession,
    data_dir: str,
    vectorizer_of: Callable[[Vocabulary], Vectorizer],
) -> tuple[Labels, SvmModel, Vectors]:
    training = inputs.load_training_set(spark, data_dir)
    vectorizer = vectorizer_of(training.vocabulary)
    model = train_svm(
        vectorizer.apply(training.corpus, training.key), range(training.labels.size)
    )
    return (
        training.labels,
        model,
        vectorizer.apply(inputs.load_incoming_corpus(spark, data_dir)),
    )


def _split_points(spark: SparkSession, data_dir: str) -> Vectors:
    return inputs.labelled_points(spark, data_dir).with_column(
        "held_out", is_held_out("point_id")
    )


def _predict_points(spark: SparkSession, data_dir: str, fit: Callable) -> DataFrame:
    points = _split_points(spark, data_dir)
    return (
        fit(points.where("not held_out"))
        .predict(points)
        .select("point_id", "label", "held_out", "prediction")
    )


def _load_labelled_words(
    spark: SparkSession, data_dir: str
) -> tuple[Labels, DataFrame]:
    labels = Labels.fit(read_table(spark, data_dir, "articles"))
    articles = labels.encode(
        filter_labelled(inputs.articles(spark, data_dir)).drop("title")
    )
    return labels, words(
        articles, read_table(spark, data_dir, "stop_words"), "article_id"
    )


def _prepare_text_classifier_scoring(
    spark: SparkSession, data_dir: str
) -> tuple[Labels, TextClassifier, DataFrame]:
    labels, corpus = _load_labelled_words(spark, data_dir)
    delivered = inputs.load_delivered_articles(spark, data_dir).select(
        "line_id", "category", "text"
    )
    stop_words = read_table(spark, data_dir, "stop_words")
    return labels, TextClassifier.fit(corpus), words(delivered, stop_words, "line_id")
