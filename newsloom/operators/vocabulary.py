"""Corpus vocabulary: document frequencies, dense term ids and derived statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from newsloom.functions.numbers import inverse_document_frequency
from newsloom.operators.corpus import is_document_start, explode_tokens
from newsloom.operators.lookup import Lookup
from newsloom.operators.ordering import NumberedRows, number_rows
from newsloom.session import checkpoint, run_concurrently

# Features that appear in fewer documents than this get an inverse document frequency of 0.
MIN_DF = 3


def document_frequencies(corpus: DataFrame) -> DataFrame:
    """Return one row per ``term`` with ``df``, the number of documents that contain it."""
    terms = corpus.select(explode(array_distinct("tokens")).alias("term"))
    return terms.groupBy("term").agg(count("*").alias("df"))


@dataclass(frozen=True)
class Vocabulary:
    """A corpus's ``terms``, with ``term``, ``term_id`` and ``df``. Ids run from 0 (the rarest term) to ``size - 1``.

    The last ``n_merged`` ids were appended by incremental merges and do not follow that order.
    """

    terms: DataFrame
    size: int
    n_docs: int
    n_bytes: int
    n_merged: int = 0

    @classmethod
    def fit(cls, corpus: DataFrame) -> Vocabulary:
        """Assign ids to the corpus's terms by ascending document frequency, breaking ties by code point."""
        terms, n_docs = run_concurrently(
            corpus.sparkSession,
            lambda: _assign_term_ids(document_frequencies(corpus)),
            corpus.count,
        )
        return cls(terms.rows, terms.n_rows, n_docs, terms.n_bytes)

    @classmethod
    def from_frequencies(cls, frequencies: DataFrame, n_docs: int) -> Vocabulary:
        """Build a vocabulary from a ``term``, ``df`` table computed over ``n_docs`` documents."""
        terms = _assign_term_ids(frequencies)
        return cls(terms.rows, terms.n_rows, n_docs, terms.n_bytes)

    @property
    def lookup(self) -> Lookup:
        """The vocabulary as a lookup table keyed by ``term``."""
        return Lookup(self.terms, "term", self.n_bytes, self.popularity)

    @property
    def popularity(self) -> Column:
        """A term's zero-based rank by descending document frequency, with merged terms ranked last."""
        term_id = col("term_id")
        n_ranked = self.size - self.n_merged
        return when(term_id < n_ranked, n_ranked - 1 - term_id).otherwise(term_id)

    def idf(self, min_df: int = 0) -> Column:
        """Return the inverse document frequency as an expression over the ``df`` column."""
        return inverse_document_frequency(col("df"), self.n_docs, min_df)

    def most_widespread(self, ratio: float) -> DataFrame:
        """Return the top ``floor(size * ratio)`` terms by ``popularity`` rank."""
        is_high_frequency = self._is_widespread(ratio)
        # Unlike the popularity filter, an id bound can be pushed down to skip rarer terms in a stored vocabulary.
        min_term_id = self.size - self.n_merged - math.floor(self.size * ratio)
        return self.terms.where(is_high_frequency & (col("term_id") >= min_term_id))

    def informative(self, ratio: float) -> DataFrame:
        """Return all terms except the top ``ratio`` by ``popularity`` rank and those that appear in every document."""
        return self.terms.where(~self._is_widespread(ratio) & (col("df") < self.n_docs))

    def uninformative(self, ratio: float) -> DataFrame:
        """Return the terms that ``informative`` excludes."""
        return self.terms.where(self._is_widespread(ratio) | (col("df") == self.n_docs))

    def _is_widespread(self, ratio: float) -> Column:
        if not 0 <= ratio <= 1:
            raise ValueError(f"the ratio must lie between 0 and 1, got {ratio}")
        return self.popularity < math.floor(self.size * ratio)

    def merged_with(self, new_corpus: DataFrame) -> Vocabulary:
        """Merge in another corpus's counts, preserving existing ids. New terms get ids starting at ``size``.

        The result's ``terms`` include an ``is_new`` flag.
        """
        counts = checkpoint(document_frequencies(new_corpus))
        new_terms = _assign_term_ids(counts.join(self.terms, "term", "left_anti"))
        existing_terms = self.terms.join(
            counts.withColumnRenamed("df", "added_df"), "term", "left"
        ).select(
            "term", "term_id", (col("df") + coalesce("added_df", lit(0))).alias("df")
        )
        terms = existing_terms.unionByName(
            new_terms.rows.withColumn("term_id", col("term_id") + self.size)
        )
        return Vocabulary(
            terms.withColumn("is_new", col("term_id") >= self.size),
            self.size + new_terms.n_rows,
            self.n_docs + new_corpus.count(),
            self.n_bytes + new_terms.n_bytes,
            self.n_merged + new_terms.n_rows,
        )


def _assign_term_ids(frequencies: DataFrame) -> NumberedRows:
    terms = number_rows(frequencies, ["df", "term"], "term_id")
    return terms._replace(rows=terms.rows.select("term", "term_id", "df"))


def compute_coverage(
    corpus: DataFrame, known_terms: DataFrame, group_col: str
) -> DataFrame:
    """Count documents, tokens, and out-of-vocabulary tokens and terms per group. ``known_terms`` must be distinct.

    Tokens are pre-aggregated by group and term, so a frequent word contributes only one row per group to the join.
    """
    counts = (
        explode_tokens(corpus.select(group_col, "tokens"), keep_empty=True)
        .groupBy(group_col, "term")
        .agg(
            count("term").alias("n_tokens"),
            count_if(is_document_start()).alias("n_docs"),
        )
        .join(known_terms.select("term", lit(True).alias("known")), "term", "left")
    )
    is_unknown = col("known").isNull() & col("term").isNotNull()
    return counts.groupBy(group_col).agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(when(is_unknown, col("n_tokens")).otherwise(0)).alias("n_unknown_tokens"),
        count_if(is_unknown).alias("n_unknown_terms"),
    )
