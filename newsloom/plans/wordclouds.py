"""Pipeline that builds word cloud data from raw article files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.operators.corpus import tokenize
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.wordclouds import top_terms
from newsloom.session import run_concurrently
from newsloom.sources.articles import parse_articles
from newsloom.sources.reports import (
    read_wordclouds,
    write_category_list,
    write_wordclouds,
)
from newsloom.sources.store import Store


def build_wordclouds(
    lines: DataFrame, output: str, n_words: int = 100, stopword_ratio: float = 0.5
) -> DataFrame:
    """Write ``wordclouds`` as JSON, the ``categories`` list and the ``rejected`` lines; return the word clouds."""
    store = Store(lines.sparkSession, output)
    articles, rejected = parse_articles(lines)
    profile = CorpusProfile.fit(tokenize(articles))
    run_concurrently(
        store.spark,
        lambda: write_wordclouds(
            top_terms(profile, n_words, stopword_ratio),
            profile.groups,
            store.path("wordclouds"),
        ),
        lambda: write_category_list(profile.groups, store.path("categories")),
        lambda: store.save("rejected", rejected),
    )
    return read_wordclouds(store.spark, store.path("wordclouds"))
