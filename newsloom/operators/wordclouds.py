"""Word clouds: the most frequent informative terms of each group of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide

from newsloom.operators.ordering import top_k_per_group
from newsloom.operators.profile import CorpusProfile

MIN_WEIGHT = 10.0
MAX_WEIGHT = 100.0


def top_terms(
    profile: CorpusProfile, n_words: int = 100, stopword_ratio: float = 0.02
) -> DataFrame:
    """Return each group's top terms, excluding the top ``stopword_ratio`` of the vocabulary by document frequency."""
    informative = profile.terms.join(
        profile.vocabulary.uninformative(stopword_ratio), "term", "left_anti"
    )
    return rank_terms(profile.with_group_sizes(informative), profile.group, n_words)


def rank_terms(counts: DataFrame, group_col: str, n_words: int) -> DataFrame:
    """Return each group's top ``n_words`` terms by ``term_count``, with a one-based ``term_rank``.

    Ties are broken by code point.
    """
    ranked = top_k_per_group(
        counts, [group_col], [desc("term_count"), "term"], n_words, "term_rank"
    )
    return ranked.select(group_col, "term_rank", "term", "term_count", "n_docs")


def with_display_weights(clouds: DataFrame, group_col: str = "category") -> DataFrame:
    """Min-max scale each group's ``top_terms`` counts to a ``weight`` from 10 to 100, or 100 if all are equal."""
    window = Window.partitionBy(group_col)
    min_count = F.min("term_count").over(window)
    max_count = F.max("term_count").over(window)
    scaled_count = coalesce(
        try_divide(col("term_count") - min_count, max_count - min_count), lit(1.0)
    )
    return clouds.withColumn(
        "weight", scaled_count * (MAX_WEIGHT - MIN_WEIGHT) + MIN_WEIGHT
    )
