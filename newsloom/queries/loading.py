"""Queries for loading, validating and exporting raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.operators.vectors import Vectors
from newsloom.queries import inputs, sql
from newsloom.session import run_concurrently
from newsloom.sources.articles import parse_articles
from newsloom.sources.points import parse_points, points_to_vectors
from newsloom.sources.predictions import (
    parse_predictions,
    read_prediction_files,
    write_prediction_files,
)
from newsloom.sources.tables import read_table

ARTICLE_VIEW = "delivered_articles"


def read_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save valid article lines as a typed table and register it as the ``delivered_articles`` temp view."""
    parsed = parse_articles(inputs.load_lines(spark, data_dir, "article_lines"))
    articles = inputs.get_output_store(spark, output, "read_articles").keep(
        "articles", parsed.rows
    )
    articles.createOrReplaceTempView(ARTICLE_VIEW)
    return articles


READ_ARTICLES_SQL = f"WITH {sql.PARSED_ARTICLES} FROM parsed"


def articles_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the parsed articles as a temp view and aggregate them by category with Spark SQL."""
    parse_articles(
        inputs.load_lines(spark, data_dir, "article_lines")
    ).rows.createOrReplaceTempView(ARTICLE_VIEW)
    return spark.sql(f"""
        SELECT category, count(*) AS n_lines, count(DISTINCT article_id) AS n_articles,
               sum(length(text)) AS n_characters
        FROM {ARTICLE_VIEW} GROUP BY category""")


ARTICLES_VIEW_SQL = f"""WITH {sql.PARSED_ARTICLES}
SELECT category, count(*) AS n_lines, count(DISTINCT article_id) AS n_articles,
       sum(length(text))::BIGINT AS n_characters
FROM parsed GROUP BY category"""


def validate_articles(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed article lines with a rejection reason. If ``strict``, raise when any are found."""
    parsed = parse_articles(inputs.load_lines(spark, data_dir, "article_lines"))
    quarantined = inputs.get_output_store(spark, output, "validate_articles").keep(
        "rejected", parsed.rejected
    )
    if strict:
        parsed._replace(rejected=quarantined).strict()
    return quarantined


VALIDATE_ARTICLES_SQL = f"""WITH {sql.PARSED_ARTICLES}
SELECT line_id, file_name, len(fields) AS n_fields, reason, line FROM inspected WHERE reason IS NOT NULL"""


def feature_tables_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the points and their label mapping, read both back, and return one row per feature entry."""
    store = inputs.get_output_store(spark, output, "feature_tables")
    points = Vectors(
        read_table(spark, data_dir, "labelled_points"), "point_id", inputs.POINT_WIDTH
    )
    saved_points, labels = run_concurrently(
        spark,
        lambda: store.keep("points", points),
        lambda: store.keep("labels", inputs.load_official_labels(spark, data_dir)),
    )
    decoded = saved_points.transform(lambda df: labels.decode(df, "label", "category"))
    return decoded.entries(keep_empty=True).select(
        "point_id",
        "feature_id",
        "feature_value",
        "label",
        "category",
        lit(saved_points.width).cast("long").alias("width"),
    )


FEATURE_TABLES_ROUNDTRIP_SQL = """
SELECT point_id, unnest(if(len(feature_indices) = 0, [-1], feature_indices))::BIGINT AS feature_id,
       unnest(if(len(feature_values) = 0, [0::DOUBLE], feature_values)) AS feature_value,
       label, category, 100::BIGINT AS width
FROM labelled_points LEFT JOIN category_list USING (label)"""


def read_sparse_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse "label index:value" lines into one row per feature entry and quarantine invalid lines."""
    points, rejected = parse_points(
        inputs.load_lines(spark, data_dir, "point_lines", spread_out=True)
    )
    inputs.get_output_store(spark, output, "read_sparse_points").save(
        "rejected", rejected
    )
    vectors = points_to_vectors(points)
    width = lit(vectors.width).cast("long").alias("width")
    return vectors.entries(keep_empty=True).select(
        "line_id", "feature_id", "feature_value", "label", width
    )


READ_SPARSE_POINTS_SQL = f"""WITH
well_formed AS (
    SELECT line_id, regexp_extract_all(line, '[^ ]+') AS items, TRY_CAST(items[1] AS DOUBLE) AS label,
           [TRY_CAST(split_part(item, ':', 1) AS BIGINT) FOR item IN items[2:]] AS indices,
           [TRY_CAST(split_part(item, ':', 2) AS DOUBLE) FOR item IN items[2:]] AS numbers
    FROM point_lines WHERE regexp_full_match(line, ' *{sql.NUMBER_PATTERN}( +[0-9]{{1,9}}:{sql.NUMBER_PATTERN})* *')),
points AS (
    FROM well_formed
    WHERE isfinite(label) AND len([x FOR x IN numbers IF NOT isfinite(x)]) = 0
      AND NOT list_contains(indices, 0) AND indices = list_sort(list_distinct(indices)))
SELECT line_id, unnest(if(len(indices) = 0, [0], indices)) - 1 AS feature_id,
       unnest(if(len(numbers) = 0, [0::DOUBLE], numbers)) AS feature_value, label,
       (SELECT coalesce(max(list_max(indices)), 0) FROM points) AS width
FROM points"""


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each model's label and prediction pairs as tab-separated files, and read them back."""
    path = inputs.get_output_store(spark, output, "write_predictions").folder
    write_prediction_files(read_table(spark, data_dir, "predictions"), path)
    return read_prediction_files(spark, path)


WRITE_PREDICTIONS_SQL = """
SELECT model, label, prediction FROM predictions WHERE isfinite(label) AND isfinite(prediction)"""


def read_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the prediction files and quarantine invalid lines. If ``strict``, raise when any are found."""
    parsed = parse_predictions(inputs.load_lines(spark, data_dir, "prediction_lines"))
    inputs.get_output_store(spark, output, "read_predictions").save(
        "rejected", parsed.rejected
    )
    return parsed.strict() if strict else parsed.rows


READ_PREDICTIONS_SQL = f"WITH {sql.PARSED_PREDICTIONS} FROM pairs"
