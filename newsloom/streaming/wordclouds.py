"""Maintain term counts for word clouds from a stream of labelled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom.operators.corpus import tokenize
from newsloom.operators.profile import CorpusProfile, count_terms_by_group
from newsloom.sources.articles import filter_labelled
from newsloom.streaming.batch_table import TotalsTable, for_each_batch


def count_terms(articles: DataFrame, output_dir: str) -> DataStreamWriter:
    """Incrementally update term and document counts per category."""
    counts = _term_counts_table(articles.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts.add(batch_id, count_terms_by_group(tokenize(filter_labelled(batch))))

    return for_each_batch(articles, output_dir, process_batch)


def read_current_profile(spark: SparkSession, output_dir: str) -> CorpusProfile:
    """Build the current corpus profile from stored counts, so word clouds need no rescan of the articles."""
    return CorpusProfile.from_counts(_term_counts_table(spark, output_dir).read())


def _term_counts_table(spark: SparkSession, output_dir: str) -> TotalsTable:
    schema = "category string, term string, term_count long, df long"
    return TotalsTable(spark, f"{output_dir}/counts", schema, ("category", "term"))
