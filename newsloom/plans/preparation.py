"""Feature pipeline that turns raw article files into stored inputs for the training and clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.operators.corpus import tokenize
from newsloom.operators.embeddings import train_word_vectors
from newsloom.operators.features import hashed_vectors
from newsloom.operators.stopwords import corpus_stop_terms, remove_terms
from newsloom.operators.vectors import Vectors
from newsloom.operators.word_bags import WordBags
from newsloom.plans.training_set import TrainingSet
from newsloom.session import run_concurrently
from newsloom.sources.articles import filter_labelled, parse_articles, filter_unlabelled
from newsloom.sources.store import Store, fingerprint


def prepare_features(
    lines: DataFrame, output: str, hash_width: int = 1000, stopword_ratio: float = 0.03
) -> Store:
    """Compute and store all feature sets for the article ``lines``. An interrupted run can be resumed.

    Store entries: ``rejected``, ``corpus``, ``labels``, ``vocabulary``, ``word_vectors`` and ``word_bags``;
    ``train_tf``, ``train_hashed`` and ``train_bags`` vectors for labelled lines; and ``test_tf`` for unlabelled lines.
    """
    store = Store(lines.sparkSession, output)
    store.claim(
        {
            "lines": fingerprint(lines),
            "hash_width": hash_width,
            "stopword_ratio": stopword_ratio,
        }
    )
    corpus = stage_corpus(lines, store)
    training = TrainingSet.staged(corpus, "line_id", store)
    run_concurrently(
        store.spark,
        lambda: _stage_word_bags(corpus, training, store, stopword_ratio),
        lambda: stage_term_counts(corpus, training, store),
        lambda: store.stage(
            "train_hashed",
            lambda: hashed_vectors(training.corpus, "line_id", hash_width),
        ),
    )
    return store


def stage_corpus(lines: DataFrame, store: Store) -> DataFrame:
    """Stage invalid lines as ``rejected`` and tokenized articles as ``corpus``, so later stages skip parsing."""
    articles, rejected = parse_articles(lines)
    corpus, _ = run_concurrently(
        store.spark,
        lambda: store.stage("corpus", lambda: tokenize(articles)),
        lambda: store.stage("rejected", lambda: rejected),
    )
    return corpus


def stage_term_counts(
    corpus: DataFrame, training: TrainingSet, store: Store
) -> list[Vectors]:
    """Stage term-count vectors as ``train_tf`` for labelled lines and ``test_tf`` for unlabelled lines."""
    # Run sequentially: concurrent stages would each build a vectorizer, fetching and broadcasting the vocabulary twice.
    return [
        store.stage("train_tf", training.count_vectors),
        store.stage(
            "test_tf",
            lambda: training.vectorizer.apply(filter_unlabelled(corpus), "line_id"),
        ),
    ]


def _stage_word_bags(
    corpus: DataFrame, training: TrainingSet, store: Store, stopword_ratio: float
) -> None:
    def fit_word_vectors() -> DataFrame:
        stop_terms = corpus_stop_terms(training.vocabulary, stopword_ratio)
        return train_word_vectors(
            remove_terms(
                filter_labelled(corpus).select("line_id", "tokens"),
                stop_terms,
                "line_id",
            )
        )

    word_vectors = store.stage("word_vectors", fit_word_vectors)
    bags = store.stage("word_bags", lambda: WordBags.fit(word_vectors))
    store.stage("train_bags", lambda: bags.vectors(training.corpus, "line_id"))
