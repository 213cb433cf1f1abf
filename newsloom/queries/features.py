"""Feature vectors: term counts, hashed counts, TF-IDF, word vectors and word bags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.operators import features
from newsloom.operators.embeddings import train_word_vectors
from newsloom.operators.similarity import find_approximate_neighbours, find_synonyms
from newsloom.operators.stopwords import corpus_stop_terms, remove_terms
from newsloom.operators.text_classifier import CANDIDATE_WIDTHS
from newsloom.operators.vocabulary import Vocabulary, document_frequencies
from newsloom.operators.word_bags import WordBags
from newsloom.queries import inputs, sql


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled article's term counts by feature id, with its encoded label."""
    training = inputs.load_training_set(spark, data_dir)
    return features.term_weights(training.corpus, training.vocabulary).select(
        "article_id", "term_id", "tf", "label"
    )


TERM_FREQUENCIES_SQL = f"""WITH {sql.TRAINING}
SELECT article_id, term_id, tf, label
FROM corpus_tf JOIN vocabulary USING (term) JOIN corpus USING (doc) JOIN classes USING (category)"""


def vectorize_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each incoming row's terms using the training vocabulary. Rows with no known terms get ``term_id`` -1."""
    vectors = inputs.load_training_set(spark, data_dir).vectorizer.apply(
        inputs.load_incoming_corpus(spark, data_dir)
    )
    counts = _counts(vectors.entries(keep_empty=True), "term_id")
    return counts.withColumn("width", lit(vectors.width).cast("long"))


VECTORIZE_UNSEEN_SQL = f"""WITH {sql.TRAINING}, {sql.FEED}
SELECT article_id, coalesce(term_id, -1) AS term_id, coalesce(tf, 0) AS tf,
       (SELECT count(*) FROM vocabulary) AS width
FROM feed LEFT JOIN (FROM feed_tf JOIN vocabulary USING (term)) USING (doc)"""


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's tokens in 1,000 hash buckets, without a vocabulary."""
    vectors = features.hashed_vectors(
        inputs.archive_corpus(spark, data_dir), "article_id", 1000
    )
    return _counts(vectors.entries(), "bucket")


HASHED_TF_SQL = f"""WITH {sql.ARCHIVE}
SELECT doc AS article_id, {sql.hash_bucket(1000)} AS bucket, sum(tf)::BIGINT AS tf FROM corpus_tf GROUP BY ALL"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each article's term counts by inverse document frequency."""
    weights = features.self_fitted_term_weights(
        inputs.archive_corpus(spark, data_dir).drop("category")
    )
    return weights.select("article_id", "term", "tf", "weight")


TFIDF_SQL = f"""WITH {sql.ARCHIVE}
SELECT doc AS article_id, term, tf, if(df < 3, 0, tf * idf) AS weight FROM corpus_tf JOIN vocabulary USING (term)"""


def hashed_tfidf_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the feed over 100,000 hash buckets, using IDF weights fitted on the archive."""
    feed = features.hashed_vectors(
        inputs.load_incoming_corpus(spark, data_dir), None, 100_000
    )
    archive = features.hashed_vectors(
        inputs.archive_corpus(spark, data_dir), "article_id", 100_000
    )
    return _counts(features.frozen_idf_entries(feed, archive), "bucket", "weight")


HASHED_TFIDF_UNSEEN_SQL = f"""WITH {sql.ARCHIVE}, {sql.FEED},
frequencies AS (SELECT {sql.hash_bucket(100_000)} AS bucket, count(DISTINCT doc) AS df FROM corpus_tf GROUP BY ALL),
counts AS (SELECT doc, {sql.hash_bucket(100_000)} AS bucket, sum(tf)::BIGINT AS tf FROM feed_tf GROUP BY ALL)
SELECT article_id, bucket, tf, if(df >= 3, tf * ln(((SELECT count(*) FROM corpus) + 1) / (df + 1)), 0) AS weight
FROM counts JOIN feed USING (doc) LEFT JOIN frequencies USING (bucket)"""


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term collision statistics for each candidate hash width."""
    return features.hash_collisions(
        document_frequencies(inputs.archive_corpus(spark, data_dir)), CANDIDATE_WIDTHS
    )


HASH_COLLISIONS_SQL = f"""WITH {sql.ARCHIVE},
widths AS (SELECT unnest([100, 1000, 100000])::BIGINT AS width),
buckets AS (SELECT width, {sql.hash_bucket("width")} AS bucket, count(*) AS n FROM vocabulary, widths GROUP BY ALL)
SELECT width, coalesce(sum(n), 0)::BIGINT AS n_terms, count(n) AS n_used_buckets,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_colliding_terms, coalesce(max(n), 0) AS max_bucket_terms
FROM widths LEFT JOIN buckets USING (width) GROUP BY width"""


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings for frequent words after removing stop words derived from the archive."""
    corpus = inputs.archive_corpus(spark, data_dir).select("article_id", "tokens")
    return train_word_vectors(
        remove_terms(
            corpus, corpus_stop_terms(Vocabulary.fit(corpus), 0.03), "article_id"
        )
    )


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's synonyms by exact nearest-neighbour search over the precomputed word vectors."""
    return find_synonyms(inputs.word_vectors(spark, data_dir))


WORD_SYNONYMS_SQL = f"WITH {sql.SYNONYMS} FROM synonyms"


def word_synonyms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to ten approximate nearest neighbours per word, comparing only a small set of candidates."""
    return find_approximate_neighbours(inputs.word_vectors(spark, data_dir), k=10)


def word_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar words into at most 100 bags that serve as compact features."""
    return WordBags.fit(inputs.word_vectors(spark, data_dir)).table


WORD_BAGS_SQL = f"WITH {sql.WORD_BAGS} FROM bags"


def word_bag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's tokens per word bag. Articles with no matching tokens get ``bag_id`` -1."""
    bags = WordBags.fit(inputs.word_vectors(spark, data_dir))
    vectors = bags.vectors(
        inputs.archive_corpus(spark, data_dir).drop("category"), "article_id"
    )
    return _counts(vectors.entries(keep_empty=True), "bag_id")


WORD_BAG_FEATURES_SQL = f"""WITH {sql.ARCHIVE}, {sql.WORD_BAGS}
SELECT article_id, coalesce(bag_id, -1) AS bag_id, coalesce(sum(tf), 0)::BIGINT AS tf
FROM corpus LEFT JOIN (FROM corpus_tf JOIN bags USING (term)) USING (doc) GROUP BY ALL"""


def _counts(entries: DataFrame, feature: str, *extra_cols: str) -> DataFrame:
    tf = col("feature_value").cast("long").alias("tf")
    return entries.select(
        "article_id", col("feature_id").alias(feature), tf, *extra_cols
    )
