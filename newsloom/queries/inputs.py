"""Loaders that prepare the tables in a data directory as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.corpus import tokenize, tokenize_and_checkpoint
from newsloom.operators.labels import Labels
from newsloom.operators.vectors import Vectors
from newsloom.plans.training_set import TrainingSet
from newsloom.session import new_shared_path
from newsloom.sources import files
from newsloom.sources.articles import filter_labelled, parse_articles
from newsloom.sources.lines import read_text_lines
from newsloom.sources.predictions import read_prediction_lines
from newsloom.sources.store import Store
from newsloom.sources.tables import read_table, repartition_small_source, table_path

POINT_WIDTH = 100
EMBEDDING_WIDTH = 64


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived articles, repartitioning small inputs for parallel text processing."""
    return repartition_small_source(
        read_table(spark, data_dir, "articles"), "article_id"
    )


def archive_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and tokenize all archived articles, both labelled and unlabelled."""
    return tokenize(articles(spark, data_dir))


def saved_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the labelled archived articles and checkpoint the result for reuse in later passes."""
    return tokenize_and_checkpoint(filter_labelled(articles(spark, data_dir)))


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the labelled archived articles and fit their label index and vocabulary."""
    return TrainingSet.of(archive_corpus(spark, data_dir))


def load_lines(
    spark: SparkSession, data_dir: str, name: str, spread_out: bool = False
) -> DataFrame:
    """Load raw lines from the table ``name``, falling back to text files in the subdirectory of that name."""
    if files.exists(spark, f"{data_dir}/{name}") and not files.exists(
        spark, table_path(data_dir, name)
    ):
        read_lines = (
            read_prediction_lines if name == "prediction_lines" else read_text_lines
        )
        return read_lines(spark, f"{data_dir}/{name}")
    table = read_table(spark, data_dir, name)
    return repartition_small_source(table, "line_id") if spread_out else table


def article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of the delivered article files, repartitioning small tables for parallel text processing."""
    return load_lines(spark, data_dir, "article_lines", spread_out=True)


def load_delivered_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files and return the valid articles, keyed by ``line_id``."""
    return parse_articles(article_lines(spark, data_dir)).rows


def load_incoming_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and tokenize the incoming feed. It contains duplicate article ids, so it has no unique key."""
    return tokenize(
        repartition_small_source(read_table(spark, data_dir, "incoming_articles"))
    )


def labelled_points(spark: SparkSession, data_dir: str) -> Vectors:
    """Load the count vectors with a non-null label."""
    points = repartition_small_source(
        read_table(spark, data_dir, "labelled_points"), "point_id"
    )
    return Vectors(points, "point_id", POINT_WIDTH).where("label is not null")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the precomputed word vectors."""
    return repartition_small_source(read_table(spark, data_dir, "word_vectors"), "term")


def load_official_labels(spark: SparkSession, data_dir: str) -> Labels:
    """Load the official category-to-label mapping."""
    return Labels.listed(read_table(spark, data_dir, "category_list"))


def get_output_store(spark: SparkSession, output: str | None, query_name: str) -> Store:
    """Return a store at ``output``, defaulting to a new shared directory named after the query."""
    return Store(spark, output or new_shared_path(spark, query_name))
