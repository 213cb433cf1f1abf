"""Dictionary-based vectorization of tokenized documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    struct,
)

from newsloom.operators.blocks import (
    SparseRows,
    limit_batch_size,
    parent_row_indices,
    group_into_lists,
    sum_sparse_entries,
)
from newsloom.operators.corpus import passthrough_columns
from newsloom.operators.lookup import Lookup
from newsloom.operators.term_index import TermIndex
from newsloom.operators.vectors import INDICES_COL, VALUES_COL, Vectors
from newsloom.operators.vocabulary import MIN_DF, Vocabulary
from newsloom.session import extend_schema


@dataclass(frozen=True)
class Vectorizer:
    """Builds document vectors by adding each token's dictionary ``value`` at its ``index``.

    Out-of-vocabulary tokens are dropped, so a document may become the zero vector. The broadcast part of the
    dictionary, ``head``, is applied map-side, because exploding, joining and regrouping every token costs several
    times as much. Unmatched tokens are joined to ``rest`` only if the dictionary exceeds the broadcast budget.
    """

    head: TermIndex
    rest: DataFrame | None
    width: int

    @classmethod
    def of(
        cls, dictionary: Lookup, index_col: str, width: int, value: Column | float = 1.0
    ) -> Vectorizer:
        """Create a vectorizer from a dictionary's ``index_col``. Values of terms that share an index are summed."""
        columns = "term", col(index_col).alias("index"), lit(value).alias("value")
        term_index = TermIndex(dictionary.head.select(*columns))
        return cls(
            term_index,
            None if dictionary.fits_budget else dictionary.table.select(*columns),
            width,
        )

    @classmethod
    def counts(cls, vocabulary: Vocabulary) -> Vectorizer:
        """Create a count vectorizer indexed by term id."""
        return cls.of(vocabulary.lookup, "term_id", vocabulary.size)

    @classmethod
    def tfidf(cls, vocabulary: Vocabulary, min_df: int = MIN_DF) -> Vectorizer:
        """Create a TF-IDF vectorizer from the vocabulary's document frequencies. Vectors are not normalized."""
        return cls.of(
            vocabulary.lookup, "term_id", vocabulary.size, vocabulary.idf(min_df)
        )

    def apply(self, corpus: DataFrame, key: str | None = None) -> Vectors:
        """Vectorize a corpus. Without a unique ``key`` column, a ``row_key`` is added if a join is needed."""
        vectorized = self._apply_head(corpus)
        if self.rest is None:
            return Vectors(vectorized.drop("leftover"), key, self.width)
        return self._apply_rest(
            Vectors(vectorized, key, self.width).keyed().checkpoint()
        )

    def _apply_head(self, corpus: DataFrame) -> DataFrame:
        term_index = self.head
        passthrough_cols = passthrough_columns(corpus)
        columns_ddl = f"{INDICES_COL} array<long>, {VALUES_COL} array<double>, leftover array<string>"
        schema = extend_schema(corpus.drop("tokens").schema, columns_ddl)
        output_cols = schema.names

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indices = term_index.column("index")
            values = term_index.column("value")
            for batch in limit_batch_size(batches, "tokens"):
                tokens = batch["tokens"].flatten()
                row_ids = parent_row_indices(batch["tokens"])
                positions = term_index.places(tokens)
                found = positions >= 0
                vectors = sum_sparse_entries(
                    row_ids[found],
                    indices[positions[found]],
                    values[positions[found]],
                    len(batch),
                )
                unmatched = group_into_lists(
                    tokens.filter(~found), row_ids[~found], len(batch)
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_cols).columns, *vectors, unmatched],
                    names=output_cols,
                )

        return corpus.mapInArrow(vectorize_batches, schema)

    def _apply_rest(self, partial: Vectors) -> Vectors:
        unmatched = partial.rows.select(partial.key, explode("leftover").alias("term"))
        entries = collect_list(struct("index", "value")).alias("more")
        joined_entries = (
            unmatched.join(self.rest, "term").groupBy(partial.key).agg(entries)
        )
        merged_cols = {
            INDICES_COL: concat(INDICES_COL, coalesce("more.index", array())),
            VALUES_COL: concat(VALUES_COL, coalesce("more.value", array())),
        }
        merged = (
            partial.rows.join(joined_entries, partial.key, "left")
            .withColumns(merged_cols)
            .drop("leftover", "more")
        )

        def sort_and_sum_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(SparseRows, limit_batch_size(batches, INDICES_COL)):
                vectors = sum_sparse_entries(
                    block.owners, block.indices, block.values, block.n_rows
                )
                columns = dict(zip(block.batch.column_names, block.batch.columns))
                yield pa.record_batch(
                    columns | dict(zip((INDICES_COL, VALUES_COL), vectors))
                )

        return Vectors(
            merged.mapInArrow(sort_and_sum_entries, merged.schema),
            partial.key,
            self.width,
        )
