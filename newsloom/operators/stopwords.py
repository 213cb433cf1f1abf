"""Stop word removal for token sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    explode,
    size,
)

from newsloom.functions.text import unicode_lower
from newsloom.operators.blocks import (
    limit_batch_size,
    parent_row_indices,
    group_into_lists,
)
from newsloom.operators.corpus import passthrough_columns
from newsloom.operators.lookup import Lookup
from newsloom.operators.ordering import with_row_key
from newsloom.operators.term_index import TermIndex
from newsloom.operators.vocabulary import Vocabulary
from newsloom.session import checkpoint

# Stop lists up to this size are inlined in the query plan.
_INLINE_LIST_BYTES = 256 * 1024


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a ``word`` column."""
    return spark.createDataFrame(
        pa.table({"word": StopWordsRemover.loadDefaultStopWords("english")})
    )


def listed_stop_terms(stop_words: DataFrame) -> Lookup:
    """Build a lookup of the distinct, lowercased ``word`` values in a manually maintained stop list."""
    return Lookup.measured(
        stop_words.select(unicode_lower("word").alias("term")).dropna().distinct(),
        "term",
    )


def corpus_stop_terms(vocabulary: Vocabulary, ratio: float = 0.03) -> Lookup:
    """Build a lookup of the top ``ratio`` fraction of vocabulary terms by document frequency."""
    return Lookup.measured(
        vocabulary.most_widespread(ratio), "term", vocabulary.popularity
    )


def remove_terms(
    corpus: DataFrame, stop_terms: Lookup, key: str | None = None
) -> DataFrame:
    """Remove stop terms from ``tokens``, preserving order and duplicates, and count removals in ``n_removed``.

    Stop terms that fit the broadcast budget are filtered out within each row. Only if the list exceeds the budget are
    each document's remaining distinct terms joined against it. Pass the corpus's unique ``key`` column to avoid
    generating a surrogate key.
    """
    counted_df = corpus.withColumn("n_removed", size("tokens").cast("long"))
    if stop_terms.fits_budget and stop_terms.n_bytes <= _INLINE_LIST_BYTES:
        terms = stop_terms.table.select("term").toArrow()["term"].to_pylist()
        remover = StopWordsRemover(
            inputCol="tokens", outputCol="kept", stopWords=terms, caseSensitive=True
        )
        filtered_df = remover.transform(counted_df).withColumn("tokens", col("kept"))
    else:
        filtered_df = _remove_broadcast_terms(
            counted_df, TermIndex(stop_terms.head.select("term"))
        )
    if not stop_terms.fits_budget:
        filtered_df, key = (
            (checkpoint(filtered_df), key)
            if key
            else (with_row_key(filtered_df), "row_key")
        )
        remaining_terms_df = filtered_df.select(
            key, explode(array_distinct("tokens")).alias("term")
        )
        matches_by_doc = remaining_terms_df.join(
            stop_terms.table, "term", "left_semi"
        ).groupBy(key)
        filtered_df = filtered_df.join(
            matches_by_doc.agg(collect_list("term").alias("stop_terms")), key, "left"
        )
        filtered_tokens = F.filter(
            "tokens",
            lambda token: ~array_contains("stop_terms", token).eqNullSafe(True),
        )
        filtered_df = filtered_df.withColumn("tokens", filtered_tokens)
    return filtered_df.select(
        *passthrough_columns(corpus),
        "tokens",
        (col("n_removed") - size("tokens")).alias("n_removed"),
    )


def _remove_broadcast_terms(corpus: DataFrame, head: TermIndex) -> DataFrame:
    tokens_col_index = corpus.columns.index("tokens")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "tokens"):
            tokens = batch["tokens"].flatten()
            keep_mask = head.places(tokens) < 0
            filtered_tokens = group_into_lists(
                tokens.filter(keep_mask),
                parent_row_indices(batch["tokens"])[keep_mask],
                len(batch),
            )
            yield batch.set_column(tokens_col_index, "tokens", filtered_tokens)

    return corpus.mapInArrow(filter_batches, corpus.schema.toNullable())
