"""Streaming queries that process all available input in a data directory in micro-batches, then stop."""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from newsloom.operators.kmeans import Centroids
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.svm import train_svm
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.wordclouds import top_terms
from newsloom.plans.training_set import TrainingSet
from newsloom.queries import inputs, sql
from newsloom.queries.classification import FEED_PREDICTIONS
from newsloom.queries.clustering import NEAREST_CATEGORIES
from newsloom.session import run_concurrently
from newsloom.sources.store import Store, fingerprint
from newsloom.sources.tables import read_table
from newsloom.streaming import ingest, monitoring, scoring, wordclouds
from newsloom.streaming.backfill import run_available_now, read_table_as_stream


def stream_ingest_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse streamed article lines into labelled, unlabelled and rejected tables, and return their union."""
    store = inputs.get_output_store(spark, output, "stream_ingest")
    run_available_now(
        ingest.ingest_articles(
            read_table_as_stream(data_dir, "article_lines", store), store.folder
        )
    )
    tables = ingest.read_ingested_tables(spark, store.folder)._asdict()
    lines = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (table.withColumn("kind", lit(kind)) for kind, table in tables.items()),
    )
    tokens = array_join("tokens", " ").alias("tokens")
    return lines.select(
        "line_id", "file_name", "kind", "article_id", "category", tokens
    )


STREAM_INGEST_ARTICLES_SQL = f"""WITH {sql.PARSED_ARTICLES}, {sql.corpus("parsed", "line_id")}
SELECT line_id, file_name,
       CASE WHEN doc IS NULL THEN 'rejected' WHEN category IS NULL THEN 'unlabelled' ELSE 'labelled' END AS kind,
       article_id, category, if(doc IS NULL, NULL, coalesce(array_to_string(corpus.tokens, ' '), '')) AS tokens
FROM article_lines LEFT JOIN corpus USING (line_id)"""


def stream_wordclouds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update term counts per category and return the resulting word cloud terms."""
    store = inputs.get_output_store(spark, output, "stream_wordclouds")
    run_available_now(
        wordclouds.count_terms(
            read_table_as_stream(data_dir, "articles", store), store.folder
        )
    )
    return top_terms(wordclouds.read_current_profile(spark, store.folder))


STREAM_WORDCLOUDS_SQL = f"WITH {sql.TRAINING}, {sql.clouds(0.02, 100)} FROM clouds"


def stream_classify_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify incoming articles with an SVM trained on the archive and saved before the stream starts."""
    store = _model_store(spark, data_dir, output, "stream_classify")
    # A resumed run with a saved vocabulary reads the archive's tokens at most once, so skip materializing them.
    load_corpus = (
        inputs.archive_corpus
        if store.has("vocabulary")
        else inputs.saved_training_corpus
    )
    training_set, feed = run_concurrently(
        spark,
        lambda: TrainingSet.staged(load_corpus(spark, data_dir), "article_id", store),
        lambda: read_table_as_stream(data_dir, "incoming_articles", store),
    )
    model = store.stage(
        "model",
        lambda: train_svm(
            training_set.count_vectors(), range(training_set.labels.size)
        ),
    )
    run_available_now(
        scoring.classify_articles(
            feed, model, training_set.vectorizer, training_set.labels, store.folder
        )
    )
    return scoring.read_classified_articles(spark, store.folder)


STREAM_CLASSIFY_ARTICLES_SQL = f"""WITH {FEED_PREDICTIONS}
SELECT article_id, make_timestamp(epoch_us(published_at)) AS published_at, predicted_category, margin
FROM winners JOIN feed USING (doc)"""


def stream_daily_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming articles by day and nearest category centroid, updating past days for late-arriving data."""
    store = _model_store(spark, data_dir, output, "stream_daily_clusters")
    get_profile = cache(
        lambda: CorpusProfile.fit(inputs.archive_corpus(spark, data_dir))
    )
    centroids = store.stage("centroids", lambda: Centroids.of_categories(get_profile()))
    vocabulary, labels, feed = run_concurrently(
        spark,
        lambda: store.stage("vocabulary", lambda: get_profile().vocabulary),
        lambda: store.stage("labels", lambda: get_profile().labels),
        lambda: read_table_as_stream(data_dir, "incoming_articles", store),
    )
    run_available_now(
        scoring.count_daily_clusters(
            feed, centroids, Vectorizer.counts(vocabulary), labels, store.folder
        )
    )
    return scoring.read_daily_clusters(spark, store.folder)


STREAM_DAILY_CLUSTERS_SQL = f"""WITH {NEAREST_CATEGORIES}
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, category, count(*) AS n_docs,
       avg(sq_distance) AS mean_sq_distance
FROM nearest GROUP BY ALL"""


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's daily accuracy and weighted F1 from the scoring log, including late-arriving data."""
    store = inputs.get_output_store(spark, output, "stream_daily_metrics")
    run_available_now(
        monitoring.monitor_models(
            read_table_as_stream(data_dir, "predictions", store), store.folder
        )
    )
    return monitoring.daily_measures(spark, store.folder)


_DAILY_LOG = "(SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS scored_day FROM predictions)"
STREAM_DAILY_METRICS_SQL = f"""WITH {sql.classification_metrics(_DAILY_LOG, "model, scored_day")}
SELECT model, scored_day, n_rows, accuracy, weighted_f1 FROM measures"""


def _model_store(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> Store:
    """Return an output store bound to the archive's fingerprint, to avoid reusing a model trained on other data."""
    store = inputs.get_output_store(spark, output, name)
    store.claim({"archive": fingerprint(read_table(spark, data_dir, "articles"))})
    return store
