"""Term counts per document group, computed in one corpus pass for word clouds, centroids and naive Bayes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    when,
)

from newsloom.operators.labels import Labels
from newsloom.operators.lookup import Lookup, estimate_row_bytes
from newsloom.operators.vocabulary import Vocabulary
from newsloom.session import checkpoint_with_metrics


def count_terms_by_group(corpus: DataFrame, group_col: str = "category") -> DataFrame:
    """Compute the occurrence count (``term_count``) and document frequency (``df``) per group and ``term``.

    Each group also has a totals row with a null term, holding its token and document counts. The result
    is additive: summing the counts of two corpora gives the counts of their union.
    """
    # Concatenate each document's tokens, its distinct terms, and one null for the totals row.
    entries = concat("tokens", array_distinct("tokens"), array(lit(None)))
    documents = corpus.select(
        group_col, size("tokens").alias("n_tokens"), entries.alias("listing")
    )
    exploded = documents.select(
        group_col, "n_tokens", posexplode_outer("listing").alias("position", "term")
    )
    is_token = col("position") < col("n_tokens")
    occurrences = when(col("term").isNull(), col("n_tokens")).otherwise(
        is_token.cast("int")
    )
    return exploded.groupBy(group_col, "term").agg(
        F.sum(occurrences).alias("term_count"), count_if(~is_token).alias("df")
    )


@dataclass(frozen=True)
class CorpusProfile:
    """The checkpointed output of ``count_terms_by_group`` for a corpus whose ``group`` column has no nulls."""

    counts: DataFrame
    group: str
    n_docs: int
    n_groups: int
    group_bytes: int

    @classmethod
    def fit(cls, corpus: DataFrame, group_col: str = "category") -> CorpusProfile:
        """Build a profile from the documents whose group is not null."""
        return cls.from_counts(
            count_terms_by_group(corpus.where(col(group_col).isNotNull()), group_col),
            group_col,
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, group_col: str = "category"
    ) -> CorpusProfile:
        """Build a profile from the output of ``count_terms_by_group``."""
        is_total = col("term").isNull()
        checkpointed_df, metrics = checkpoint_with_metrics(
            counts,
            n_docs=F.sum(when(is_total, col("df"))),
            n_groups=count(when(is_total, 1)),
            group_bytes=F.sum(when(is_total, estimate_row_bytes(counts))),
        )
        return cls(checkpointed_df, group_col, **metrics)

    @property
    def terms(self) -> DataFrame:
        """The counts per group and term, excluding the totals rows."""
        return self.counts.where(col("term").isNotNull())

    @property
    def groups(self) -> DataFrame:
        """One row per group, with ``n_docs`` and ``n_tokens``."""
        totals = self.counts.where(col("term").isNull())
        return totals.select(
            self.group, col("df").alias("n_docs"), col("term_count").alias("n_tokens")
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The combined vocabulary of all groups."""
        return Vocabulary.from_frequencies(
            self.terms.groupBy("term").agg(F.sum("df").alias("df")), self.n_docs
        )

    @cached_property
    def labels(self) -> Labels:
        """The label dictionary. Requires a profile grouped by ``category``."""
        return Labels.from_counts(self.groups.select("category", "n_docs"))

    def with_group_sizes(self, input_df: DataFrame) -> DataFrame:
        """Join each group's ``n_docs`` and ``n_tokens`` onto ``input_df``."""
        return Lookup(self.groups, self.group, self.group_bytes).attach(
            input_df, "n_docs", "n_tokens"
        )

    def mean_counts(self) -> DataFrame:
        """Return the mean count per document, ``mean_tf``, for each group and each term that occurs in it."""
        return self.with_group_sizes(self.terms).withColumn(
            "mean_tf", col("term_count") / col("n_docs")
        )
