"""Queries for term counts and word clouds by category or language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from newsloom.operators.corpus import explode_tokens, tokenize
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.sketches import find_heavy_hitters
from newsloom.operators.stopwords import listed_stop_terms, remove_terms
from newsloom.operators.vocabulary import Vocabulary
from newsloom.operators.wordclouds import top_terms, with_display_weights
from newsloom.queries import inputs, sql
from newsloom.sources.articles import filter_labelled
from newsloom.sources.tables import read_table, repartition_small_source


def category_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per category."""
    tokens = explode_tokens(filter_labelled(inputs.archive_corpus(spark, data_dir)))
    return tokens.groupBy("category", "term").agg(count("*").alias("term_count"))


CATEGORY_TERM_COUNTS_SQL = (
    f"WITH {sql.TRAINING}, {sql.CATEGORY_TERMS} FROM category_terms"
)


def informative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select candidate word cloud terms by dropping the top 2% by document frequency."""
    vocabulary = Vocabulary.fit(filter_labelled(inputs.archive_corpus(spark, data_dir)))
    return vocabulary.informative(0.02).select(
        "term", "df", vocabulary.idf().alias("idf")
    )


INFORMATIVE_TERMS_SQL = f"WITH {sql.TRAINING}, {sql.clouds(0.02, 100)} SELECT term, df, idf FROM informative"


def wordcloud_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's 100 most frequent informative terms."""
    return top_terms(CorpusProfile.fit(inputs.archive_corpus(spark, data_dir)))


WORDCLOUD_TOP_TERMS_SQL = f"WITH {sql.TRAINING}, {sql.clouds(0.02, 100)} FROM clouds"


def wordcloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the counts of each category's top terms to display weights from 10 to 100."""
    weighted_terms = with_display_weights(wordcloud_top_terms(spark, data_dir))
    return weighted_terms.select("category", "term", "term_count", "weight")


WORDCLOUD_WEIGHTS_SQL = f"""WITH {sql.TRAINING}, {sql.clouds(0.02, 100)}
SELECT category, term, term_count, if(most = least, 100, (term_count - least) / (most - least) * 90 + 10) AS weight
FROM clouds JOIN (SELECT category, min(term_count) AS least, max(term_count) AS most FROM clouds GROUP BY ALL)
USING (category)"""


def wordcloud_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 most frequent informative terms per language in ``documents``, which has no titles."""
    corpus = tokenize(
        repartition_small_source(read_table(spark, data_dir, "documents"), "doc_id"),
        ["text"],
    )
    return top_terms(CorpusProfile.fit(corpus, "lang"), n_words=10)


_DOCUMENTS = sql.corpus(
    "(FROM documents WHERE lang IS NOT NULL)", "doc_id", text="text"
)
WORDCLOUD_BY_LANGUAGE_SQL = (
    f"WITH {_DOCUMENTS}, {sql.VOCABULARY}, {sql.clouds(0.02, 10, 'lang')} FROM clouds"
)


def top_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's heavy hitters (0.5% of tokens) in a single pass, after removing listed stop words."""
    stop_terms = listed_stop_terms(read_table(spark, data_dir, "stop_words"))
    return find_heavy_hitters(
        remove_terms(
            filter_labelled(inputs.archive_corpus(spark, data_dir)),
            stop_terms,
            "article_id",
        )
    )
