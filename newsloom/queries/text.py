"""Queries for tokenization, stop word removal and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from newsloom.functions.numbers import inverse_document_frequency, utc_day
from newsloom.functions.text import whitespace_tokens
from newsloom.operators.corpus import dimensions, explode_tokens, tokenize
from newsloom.operators.sketches import (
    estimate_vocabulary_sizes,
    approximate_high_df_terms,
)
from newsloom.operators.stopwords import (
    corpus_stop_terms,
    listed_stop_terms,
    remove_terms,
)
from newsloom.operators.vocabulary import (
    Vocabulary,
    compute_coverage,
    document_frequencies,
)
from newsloom.plans.vocabulary_history import VocabularyHistory
from newsloom.queries import inputs, sql
from newsloom.session import run_concurrently
from newsloom.sources.articles import filter_labelled
from newsloom.sources.store import fingerprint
from newsloom.sources.tables import read_table

_PIECES = r"""
pieces AS (
    SELECT article_id, regexp_replace(coalesce(lower(text), ''), '[ \t\n\x0b\f\r]+$', '') AS trimmed,
           if(trimmed = '', [], regexp_split_to_array(trimmed, '[ \t\n\x0b\f\r]')) AS tokens
    FROM articles)"""

_WITHOUT_STOP_TERMS = """
SELECT article_id, coalesce(array_to_string(kept, ' '), '') AS tokens, len(kept) AS n_kept,
       n_tokens - len(kept) AS n_removed
FROM (SELECT article_id, len(tokens) AS n_tokens, [t FOR t IN tokens IF NOT list_contains(stop, t)] AS kept
      FROM {corpus}, (SELECT coalesce(list(term), []) AS stop FROM stop_terms))"""


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article's title and body, preserving token order."""
    return inputs.archive_corpus(spark, data_dir).select(
        "article_id",
        "category",
        array_join("tokens", " ").alias("tokens"),
        size("tokens").cast("long").alias("n_tokens"),
    )


TOKENIZE_CORPUS_SQL = f"""WITH {sql.ARCHIVE}
SELECT article_id, category, coalesce(array_to_string(corpus.tokens, ' '), '') AS tokens,
       len(corpus.tokens) AS n_tokens
FROM corpus"""


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article's body on whitespace into lowercase tokens, preserving punctuation."""
    tokens = explode_tokens(_whitespace_corpus(spark, data_dir))
    return tokens.select(
        "article_id", col("token_no").cast("long"), col("term").alias("token")
    )


TOKENIZE_WHITESPACE_SQL = f"""WITH {_PIECES}
SELECT article_id, unnest(range(len(tokens))) AS token_no, unnest(tokens) AS token FROM pieces"""


def remove_listed_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the manually curated stop words from the whitespace-tokenized article bodies."""
    stop_terms = listed_stop_terms(read_table(spark, data_dir, "stop_words"))
    return _removal_report(
        remove_terms(_whitespace_corpus(spark, data_dir), stop_terms, "article_id")
    )


REMOVE_LISTED_STOPWORDS_SQL = f"""WITH {_PIECES}, stop_terms AS (SELECT lower(word) AS term FROM stop_words)
{_WITHOUT_STOP_TERMS.format(corpus="pieces")}"""


def corpus_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's document, token, term and class counts for sizing a training run."""
    return dimensions(inputs.archive_corpus(spark, data_dir))


CORPUS_DIMENSIONS_SQL = f"""WITH {sql.ARCHIVE}
SELECT count(*) AS n_docs, count(*) FILTER (len(tokens) = 0) AS n_empty_docs,
       coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens, (SELECT count(*) FROM vocabulary) AS n_terms,
       count(DISTINCT category) AS n_classes
FROM corpus"""


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and inverse document frequency."""
    n_docs = read_table(spark, data_dir, "articles").count()
    frequencies = document_frequencies(inputs.archive_corpus(spark, data_dir))
    return frequencies.withColumn("idf", inverse_document_frequency(col("df"), n_docs))


TERM_IDF_SQL = f"WITH {sql.ARCHIVE} SELECT term, df, idf FROM vocabulary"


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous feature IDs to terms in ascending order of document frequency."""
    return Vocabulary.fit(inputs.archive_corpus(spark, data_dir)).terms


RANKED_VOCABULARY_SQL = f"WITH {sql.ARCHIVE} SELECT term, term_id, df FROM vocabulary"


def corpus_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archive's top 3% of terms by document frequency as stop words."""
    return (
        Vocabulary.fit(inputs.archive_corpus(spark, data_dir))
        .most_widespread(0.03)
        .select("term", "df")
    )


_WIDESPREAD = (
    "SELECT term, df FROM vocabulary WHERE term_id >= size - floor(size * 0.03)"
)
CORPUS_STOPWORDS_SQL = f"WITH {sql.ARCHIVE} {_WIDESPREAD}"


def corpus_stopwords_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select roughly the top 3% of terms by document frequency as stop words, without ranking the vocabulary."""
    return approximate_high_df_terms(
        document_frequencies(inputs.archive_corpus(spark, data_dir)), 0.03
    )


def remove_corpus_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the archive's top 3% of terms by document frequency from every article."""
    corpus = inputs.archive_corpus(spark, data_dir).select("article_id", "tokens")
    return _removal_report(
        remove_terms(
            corpus, corpus_stop_terms(Vocabulary.fit(corpus), 0.03), "article_id"
        )
    )


REMOVE_CORPUS_STOPWORDS_SQL = f"""WITH {sql.ARCHIVE}, stop_terms AS ({_WIDESPREAD})
{_WITHOUT_STOP_TERMS.format(corpus="corpus")}"""


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per category, plus an overall row with a null category."""
    return estimate_vocabulary_sizes(
        filter_labelled(inputs.archive_corpus(spark, data_dir))
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily out-of-vocabulary counts, to show when the training vocabulary needs refitting."""
    known_terms = document_frequencies(
        filter_labelled(inputs.archive_corpus(spark, data_dir))
    )
    feed = inputs.load_incoming_corpus(spark, data_dir).withColumn(
        "published_day", utc_day("published_at")
    )
    return compute_coverage(feed, known_terms, "published_day")


VOCABULARY_COVERAGE_SQL = f"""WITH {sql.TRAINING}, {sql.FEED}
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, count(DISTINCT doc) AS n_docs,
       coalesce(sum(tf), 0)::BIGINT AS n_tokens,
       coalesce(sum(tf) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown_tokens,
       count(DISTINCT term) FILTER (term_id IS NULL) AS n_unknown_terms
FROM feed LEFT JOIN feed_tf USING (doc) LEFT JOIN vocabulary USING (term) GROUP BY ALL"""


def merge_term_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge term statistics from the delivered files into the stored vocabulary, preserving existing feature IDs."""
    history = VocabularyHistory(
        spark, inputs.get_output_store(spark, output, "vocabulary").folder
    )
    _, delivery_id = run_concurrently(
        spark,
        lambda: history.start(inputs.archive_corpus(spark, data_dir)),
        lambda: fingerprint(
            inputs.load_lines(spark, data_dir, "article_lines").select(
                "file_name", "line"
            )
        ),
    )
    merged = history.merge(
        tokenize(inputs.load_delivered_articles(spark, data_dir)), delivery_id
    )
    return merged.terms.select(
        "term", "term_id", "df", merged.idf().alias("idf"), "is_new"
    )


MERGE_TERM_STATISTICS_SQL = f"""WITH {sql.ARCHIVE}, {sql.PARSED_ARTICLES}, {sql.corpus("parsed", "line_id", "delivery")},
merged AS (
    SELECT term, term_id AS old_id, coalesce(df, 0) + coalesce(added, 0) AS df, term_id IS NULL AS is_new
    FROM vocabulary FULL JOIN (SELECT term, count(*) AS added FROM delivery_tf GROUP BY ALL) USING (term))
SELECT term,
       coalesce(old_id, count(old_id) OVER () + row_number() OVER (PARTITION BY is_new ORDER BY df, term) - 1)
           AS term_id,
       df, ln(((SELECT count(*) FROM corpus) + (SELECT count(*) FROM parsed) + 1) / (df + 1)) AS idf, is_new
FROM merged"""


def _whitespace_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.articles(spark, data_dir).select(
        "article_id", whitespace_tokens("text").alias("tokens")
    )


def _removal_report(corpus: DataFrame) -> DataFrame:
    n_kept = size("tokens").cast("long").alias("n_kept")
    return corpus.select(
        "article_id", array_join("tokens", " ").alias("tokens"), n_kept, "n_removed"
    )
