"""Training set preparation, shared by all jobs that train on labelled articles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from newsloom.operators.labels import Labels
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.vectors import Vectors
from newsloom.operators.vocabulary import Vocabulary
from newsloom.session import run_concurrently
from newsloom.sources.articles import filter_labelled
from newsloom.sources.store import Store


@dataclass(frozen=True)
class TrainingSet:
    """A ``corpus`` with an encoded ``label`` column, plus the label index and vocabulary fitted on it."""

    corpus: DataFrame
    key: str
    labels: Labels
    vocabulary: Vocabulary

    @classmethod
    def of(cls, corpus: DataFrame, key: str = "article_id") -> TrainingSet:
        """Build a training set from the labelled documents, indexing their categories and terms."""
        corpus = filter_labelled(corpus)
        labels, vocabulary = run_concurrently(
            corpus.sparkSession,
            lambda: Labels.fit(corpus),
            lambda: Vocabulary.fit(corpus),
        )
        return cls(labels.encode(corpus), key, labels, vocabulary)

    @classmethod
    def staged(cls, corpus: DataFrame, key: str, store: Store) -> TrainingSet:
        """Like ``of``, but persist ``labels`` and ``vocabulary`` in ``store`` and reuse them if they exist."""
        corpus = filter_labelled(corpus)
        labels, vocabulary = run_concurrently(
            store.spark,
            lambda: store.stage("labels", lambda: Labels.fit(corpus)),
            lambda: store.stage("vocabulary", lambda: Vocabulary.fit(corpus)),
        )
        return cls(labels.encode(corpus), key, labels, vocabulary)

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """A count vectorizer over the training vocabulary, applicable to any corpus."""
        return Vectorizer.counts(self.vocabulary)

    def count_vectors(self) -> Vectors:
        """Return the raw term-count vectors of the training documents."""
        return self.vectorizer.apply(self.corpus, self.key)
