"""Queries for category counts, label encoding, sampling and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from newsloom.operators.labels import (
    Labels,
    class_count,
    count_categories,
    index_categories,
    one_vs_rest,
    unknown_categories,
)
from newsloom.operators.sampling import is_held_out, sample_with_replacement
from newsloom.queries import inputs, sql
from newsloom.session import checkpoint, run_concurrently
from newsloom.sources.articles import filter_labelled, parse_articles
from newsloom.sources.reports import write_category_list, write_category_table
from newsloom.sources.tables import read_table


def category_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count articles per category and write the counts in table and list formats."""
    store = inputs.get_output_store(spark, output, "category_counts")
    counts = checkpoint(count_categories(read_table(spark, data_dir, "articles")))
    run_concurrently(
        spark,
        lambda: write_category_table(counts, store.path("category_table")),
        lambda: write_category_list(counts, store.path("categories")),
    )
    return counts


CATEGORY_COUNTS_SQL = (
    f"WITH {sql.classes('articles')} SELECT category, n_docs FROM classes"
)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a label index to each archive category in descending order of frequency."""
    counts = count_categories(read_table(spark, data_dir, "articles"))
    return index_categories(counts).rows.select("category", "label", "n_docs")


LABEL_INDEX_SQL = f"WITH {sql.classes('articles')} FROM classes"


def encode_labels(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Encode delivered articles' categories with the archive's label index and report unknown categories."""
    labels = Labels.fit(read_table(spark, data_dir, "articles"))
    delivered_articles = checkpoint(
        _load_labelled_lines(spark, data_dir).select("line_id", "category")
    )
    encoded = labels.encode(delivered_articles, strict=strict)
    inputs.get_output_store(spark, output, "encode_labels").save(
        "unknown_categories", unknown_categories(encoded)
    )
    return encoded


ENCODE_LABELS_SQL = f"""WITH {sql.PARSED_ARTICLES}, {sql.classes("articles")}
SELECT line_id, category, label FROM {sql.LABELLED_LINES} LEFT JOIN classes USING (category)"""


def encode_fixed_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode trimmed archive categories with the official label list, flagging missing and unknown values."""
    articles = read_table(spark, data_dir, "articles").select("article_id", "category")
    status = (
        when(col("category").isNull(), "missing")
        .when(col("label").isNull(), "unknown")
        .otherwise("ok")
    )
    encoded = inputs.load_official_labels(spark, data_dir).encode(
        articles, trim=True, strict=strict
    )
    return encoded.withColumn("status", status)


ENCODE_FIXED_LABELS_SQL = r"""
SELECT article_id, articles.category, label,
       CASE WHEN articles.category IS NULL THEN 'missing' WHEN label IS NULL THEN 'unknown' ELSE 'ok' END AS status
FROM articles LEFT JOIN category_list
ON category_list.category = regexp_replace(articles.category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the true and predicted labels in the scoring log to their official category names."""
    labels = inputs.load_official_labels(spark, data_dir)
    decoded = labels.decode(
        labels.decode(read_table(spark, data_dir, "predictions"), "label", "category")
    )
    return decoded.select("example_id", "model", "category", "predicted_category")


DECODE_LABELS_SQL = """
SELECT example_id, model, actual.category, guess.category AS predicted_category FROM predictions
LEFT JOIN category_list actual ON actual.label = predictions.label
LEFT JOIN category_list guess ON guess.label = predictions.prediction"""


def one_vs_rest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each point's label into one binary target per class."""
    points = (
        read_table(spark, data_dir, "labelled_points")
        .select("point_id", "label")
        .dropna()
    )
    return one_vs_rest(points, class_count(points)).drop("label")


ONE_VS_REST_LABELS_SQL = """
SELECT point_id, class_no, (label = class_no)::DOUBLE AS target
FROM labelled_points, (SELECT unnest(range(max(label) + 1)) AS class_no FROM labelled_points)
WHERE label IS NOT NULL"""


def sample_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample of the archive, with replacement."""
    sample = sample_with_replacement(
        read_table(spark, data_dir, "articles"), "article_id", 0.1
    )
    return sample.select("article_id", "copy_no", "title", "category")


SAMPLE_CORPUS_SQL = f"""
SELECT article_id, unnest(generate_series(1, n_copies)) AS copy_no, title, category
FROM (SELECT *, {sql.sample_count("article_id", 0.1)} AS n_copies FROM articles)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered articles 70/30 by ID so that duplicates cannot leak between train and test."""
    split_col = when(is_held_out("article_id"), "test").otherwise("train").alias("side")
    return _load_labelled_lines(spark, data_dir).select(
        "line_id", "article_id", "category", split_col
    )


TRAIN_TEST_SPLIT_SQL = f"""WITH {sql.PARSED_ARTICLES}
SELECT line_id, article_id, category, if({sql.uniform_draw("article_id", "split")} < 0.3, 'test', 'train') AS side
FROM {sql.LABELLED_LINES}"""


def _load_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(
        parse_articles(inputs.load_lines(spark, data_dir, "article_lines")).rows
    )
