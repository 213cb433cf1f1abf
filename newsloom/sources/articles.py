"""Parse tab-separated article files: id, title, text and an optional category. Fields are not quoted or escaped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, size, when

from newsloom.functions.arrays import evaluate_once
from newsloom.functions.text import tab_fields
from newsloom.operators.sampling import repeat_rows, sample_count
from newsloom.sources.lines import ParsedLines

ID_PATTERN = r"\A[0-9]{1,18}\z"


def validate_article_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields``, a rejection ``reason`` for invalid lines and the parsed article fields for valid ones.

    Trailing tabs are ignored, so a line with an empty category is unlabelled. Supports streaming DataFrames.
    """
    fields = col("fields")
    n_fields = size("fields").cast("long")
    reason = when(~n_fields.isin(3, 4), "field_count").when(
        ~get(fields, 0).rlike(ID_PATTERN), "bad_id"
    )
    validated = lines.withColumn(
        "fields", evaluate_once(tab_fields("line"))
    ).withColumn("reason", reason)
    valid_fields = when(col("reason").isNull(), fields)
    return validated.select(
        *lines.columns,
        n_fields.alias("n_fields"),
        "reason",
        get(valid_fields, 0).try_cast("long").alias("article_id"),
        get(valid_fields, 1).alias("title"),
        get(valid_fields, 2).alias("text"),
        get(valid_fields, 3).alias("category"),
    )


def parse_articles(lines: DataFrame) -> ParsedLines:
    """Parse lines into valid articles, keyed by ``line_id``, and rejected lines."""
    validated = validate_article_lines(lines)
    return ParsedLines(
        validated.where(col("reason").isNull()).select(
            "line_id", "article_id", "title", "text", "category"
        ),
        validated.where(col("reason").isNotNull()).select(
            "line_id", "file_name", "n_fields", "reason", "line"
        ),
    )


def sample_labelled_lines(
    lines: DataFrame, fraction: float, seed: int = 1
) -> DataFrame:
    """Deterministically sample labelled lines with replacement, passing all other lines through.

    Line ids are preserved so rejected lines can be traced to the input. Extra copies of line 7 get ids -702, -703, etc.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the sample must be a share of the lines, got {fraction}")
    n_copies = when(
        col("category").isNotNull(), sample_count("line_id", fraction, seed)
    ).otherwise(1)
    sampled = repeat_rows(validate_article_lines(lines), n_copies)
    line_id = expr("if(copy_no = 1, line_id, -100 * line_id - copy_no)")
    return sampled.withColumn("line_id", line_id).select(*lines.columns)


def filter_labelled(articles: DataFrame) -> DataFrame:
    """Return rows with a non-null category."""
    return articles.where(col("category").isNotNull())


def filter_unlabelled(articles: DataFrame) -> DataFrame:
    """Return rows with a null category, dropping the ``category`` column."""
    return articles.where(col("category").isNull()).drop("category")
