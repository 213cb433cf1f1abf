"""Parse, validate and tokenize a stream of article lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from newsloom.functions.text import word_tokens
from newsloom.sources.articles import validate_article_lines

_SCHEMA = (
    "line_id long, file_name string, article_id long, category string, tokens array<string>, "
    "reason string, line string, kind string"
)


class IngestedTables(NamedTuple):
    """Ingestion output tables. Each input line appears in exactly one of them."""

    labelled: DataFrame
    unlabelled: DataFrame
    rejected: DataFrame


def ingest_articles(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Route each line to the labelled, unlabelled or rejected table. Rejected lines are stored unchanged.

    The tables are partitions of one file sink, so each line is parsed once and a batch commits to all three atomically.
    """
    is_valid = col("reason").isNull()
    kind = (
        when(~is_valid, "rejected")
        .when(col("category").isNull(), "unlabelled")
        .otherwise("labelled")
    )
    parsed = validate_article_lines(lines).select(
        "line_id",
        "file_name",
        "article_id",
        "category",
        when(is_valid, word_tokens("title", "text")).alias("tokens"),
        "reason",
        when(~is_valid, col("line")).alias("line"),
        kind.alias("kind"),
    )
    writer = parsed.writeStream.format("parquet").partitionBy("kind")
    return writer.options(
        path=f"{output_dir}/articles", checkpointLocation=f"{output_dir}/progress"
    )


def read_ingested_tables(spark: SparkSession, output_dir: str) -> IngestedTables:
    """Read the rows committed so far by ``ingest_articles``."""
    df = spark.read.schema(_SCHEMA).parquet(f"{output_dir}/articles")

    def select_partition(kind: str, *columns: str) -> DataFrame:
        return df.where(col("kind") == kind).select("line_id", "file_name", *columns)

    return IngestedTables(
        select_partition("labelled", "article_id", "category", "tokens"),
        select_partition("unlabelled", "article_id", "tokens"),
        select_partition("rejected", "reason", "line"),
    )
