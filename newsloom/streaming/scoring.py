"""Score a stream of articles with a pretrained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from newsloom.functions.numbers import utc_day
from newsloom.operators.corpus import tokenize
from newsloom.operators.kmeans import Centroids
from newsloom.operators.labels import Labels
from newsloom.operators.svm import SvmModel
from newsloom.operators.vectorizer import Vectorizer
from newsloom.streaming.batch_table import AppendTable, TotalsTable, for_each_batch


def classify_articles(
    articles: DataFrame,
    model: SvmModel,
    vectorizer: Vectorizer,
    labels: Labels,
    output_dir: str,
) -> DataStreamWriter:
    """Append each incoming article's predicted category and margin to the predictions table."""
    predictions = _predictions_table(articles.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        predictions.add(
            batch_id, labels.decode(model.predict(vectorizer.apply(tokenize(batch))))
        )

    return for_each_batch(articles, output_dir, process_batch)


def read_classified_articles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions committed so far by ``classify_articles``."""
    return _predictions_table(spark, output_dir).read()


def count_daily_clusters(
    articles: DataFrame,
    centroids: Centroids,
    vectorizer: Vectorizer,
    labels: Labels,
    output_dir: str,
) -> DataStreamWriter:
    """Count incoming articles by UTC publication date and nearest category centroid."""
    totals = _daily_totals_table(articles.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        assignments = centroids.assign(vectorizer.apply(tokenize(batch)))
        daily_totals = assignments.groupBy(
            utc_day("published_at").alias("published_day"), "cluster"
        ).agg(
            count("*").alias("n_docs"), F.sum("sq_distance").alias("total_sq_distance")
        )
        totals.add(batch_id, labels.decode(daily_totals, "cluster", "category"))

    return for_each_batch(articles, output_dir, process_batch)


def read_daily_clusters(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``n_docs`` and ``mean_sq_distance`` per day and category from the ``count_daily_clusters`` output."""
    mean = (col("total_sq_distance") / col("n_docs")).alias("mean_sq_distance")
    return (
        _daily_totals_table(spark, output_dir)
        .read()
        .select("published_day", "category", "n_docs", mean)
    )


def _predictions_table(spark: SparkSession, output_dir: str) -> AppendTable:
    schema = "article_id long, published_at timestamp, predicted_category string, margin double"
    return AppendTable(spark, f"{output_dir}/predictions", schema)


def _daily_totals_table(spark: SparkSession, output_dir: str) -> TotalsTable:
    schema = (
        "published_day date, category string, n_docs long, total_sq_distance double"
    )
    return TotalsTable(
        spark, f"{output_dir}/daily_counts", schema, ("published_day", "category")
    )
