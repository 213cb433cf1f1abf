"""Feature hashing and long-format TF-IDF weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.functions.arrays import item_counts
from newsloom.functions.numbers import inverse_document_frequency
from newsloom.functions.text import term_hash
from newsloom.operators.blocks import (
    limit_batch_size,
    parent_row_indices,
    sum_sparse_entries,
)
from newsloom.operators.corpus import passthrough_columns, term_counts
from newsloom.operators.lookup import Lookup, estimate_row_bytes
from newsloom.operators.ordering import number_rows
from newsloom.operators.vectors import INDICES_COL, VALUES_COL, Vectors
from newsloom.operators.vocabulary import MIN_DF, Vocabulary, document_frequencies
from newsloom.session import checkpoint_with_metrics, run_concurrently, extend_schema

_FREQUENCY_ROW_BYTES = 48


def hashed_vectors(corpus: DataFrame, key: str | None, width: int) -> Vectors:
    """Count tokens in ``width`` hash buckets, matching ``term_bucket``. Counts of colliding terms are summed.

    Needs no vocabulary and no shuffle. Each distinct term is hashed once per batch.
    """
    passthrough_cols = passthrough_columns(corpus)
    schema = extend_schema(
        corpus.drop("tokens").schema,
        f"{INDICES_COL} array<long>, {VALUES_COL} array<double>",
    )
    output_cols = schema.names

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "tokens"):
            tokens = batch["tokens"].flatten().dictionary_encode()
            buckets = (_term_hashes(tokens.dictionary) % width)[
                np.asarray(tokens.indices)
            ]
            vectors = sum_sparse_entries(
                parent_row_indices(batch["tokens"]),
                buckets,
                np.ones(len(buckets)),
                len(batch),
            )
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *vectors], names=output_cols
            )

    return Vectors(corpus.mapInArrow(hash_batches, schema), key, width)


def _term_hashes(terms: pa.Array) -> np.ndarray:
    """Compute each term's ``term_hash`` as the sum of its code points times descending powers of 31."""
    lengths = np.asarray(pc.utf8_length(terms))
    code_points = np.frombuffer(
        "".join(terms.to_pylist()).encode("utf-32-le"), np.uint32
    )
    ends = np.cumsum(lengths)
    exponents = (np.repeat(ends, lengths) - 1 - np.arange(len(code_points))).astype(
        np.uint32
    )
    prefix_sums = np.concatenate(
        [[0], np.cumsum(code_points * np.uint32(31) ** exponents, dtype=np.int64)]
    )
    return (
        (prefix_sums[ends] - prefix_sums[ends - lengths])
        .astype(np.int32)
        .astype(np.int64)
    )


def bucketed_vectors(
    corpus: DataFrame,
    key: str | None,
    width: int,
    bucket_fn: Callable[[Column, int], Column],
) -> Vectors:
    """Like ``hashed_vectors``, but assign buckets with a custom ``bucket_fn(token, width)`` expression."""
    buckets = transform("tokens", lambda token: bucket_fn(token, width))
    return _build_vectors(corpus, key, width, item_counts(buckets, "index", "value"))


def _build_vectors(
    corpus: DataFrame, key: str | None, width: int, entries: Column
) -> Vectors:
    rows = corpus.withColumn("tokens", entries).select(
        *passthrough_columns(corpus),
        col("tokens.index").alias(INDICES_COL),
        col("tokens.value").cast("array<double>").alias(VALUES_COL),
    )
    return Vectors(rows, key, width)


def term_weights(
    corpus: DataFrame, vocabulary: Vocabulary, min_df: int = MIN_DF
) -> DataFrame:
    """Return one row per document and ``term``, with its ``term_id``, count ``tf`` and TF-IDF ``weight``."""
    counts = vocabulary.lookup.attach(term_counts(corpus), "term_id", "df")
    return counts.withColumn("weight", col("tf") * vocabulary.idf(min_df)).drop("df")


def self_fitted_term_weights(corpus: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Like ``term_weights``, but fit IDF on the corpus itself and omit term ids to avoid sorting the vocabulary."""
    doc_freqs = document_frequencies(corpus)
    (terms, metrics), n_docs = run_concurrently(
        corpus.sparkSession,
        lambda: checkpoint_with_metrics(
            doc_freqs, n_bytes=F.sum(estimate_row_bytes(doc_freqs)), df=F.sum("df")
        ),
        corpus.count,
    )
    # At most this many terms can have an equal or higher document frequency, so it can stand in for the rank.
    rank_bound = lit(metrics["df"]) / col("df")
    counts = Lookup(terms, "term", metrics["n_bytes"], rank_bound).attach(
        term_counts(corpus), "df"
    )
    return counts.withColumn(
        "weight", col("tf") * inverse_document_frequency(col("df"), n_docs, min_df)
    ).drop("df")


def frozen_idf_entries(
    vectors: Vectors, reference: Vectors, min_df: int = MIN_DF
) -> DataFrame:
    """Return the ``entries`` of count vectors with a TF-IDF ``weight``, fitting IDF on ``reference`` only."""
    doc_freqs = reference.entries().groupBy("feature_id").agg(count("*").alias("df"))
    entries = Lookup(
        doc_freqs, "feature_id", reference.width * _FREQUENCY_ROW_BYTES
    ).attach(vectors.entries(), "df")
    idf = inverse_document_frequency(col("df"), reference.rows.count(), min_df)
    return entries.withColumn("weight", col("feature_value") * idf).drop("df")


def renumber_by_frequency(vectors: Vectors) -> Vectors:
    """Drop unused feature ids and reindex the rest by ascending document frequency, like a vocabulary.

    Models broadcast the weights of the highest ids, so this suits vectors whose ids are scattered widely.
    """
    vectors = vectors.keyed()
    entries = vectors.entries(keep_empty=True)
    doc_freqs = vectors.entries().groupBy("feature_id").agg(count("*").alias("df"))
    id_map = number_rows(doc_freqs, ["df", "feature_id"], "index")
    lookup = Lookup(
        id_map.rows, "feature_id", id_map.n_bytes, id_map.n_rows - 1 - col("index")
    )
    entry = when(
        col("index").isNotNull(), struct("index", col("feature_value").alias("value"))
    )
    rows = (
        lookup.attach(entries, "index")
        .groupBy(*vectors.carried)
        .agg(collect_list(entry).alias("tokens"))
    )
    return _build_vectors(rows, vectors.key, id_map.n_rows, sort_array("tokens"))


def hash_collisions(terms: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return bucket usage and collision statistics per hash ``width`` for a table of distinct terms."""
    width_col = explode(lit(list(widths)).cast("array<long>")).alias("width")
    hashes = terms.select(term_hash(col("term")).alias("hash")).select(
        "hash", width_col
    )
    buckets = (
        hashes.groupBy("width", pmod("hash", "width"))
        .agg(count("*").alias("n"))
        .select("width", "n")
    )
    default_rows = terms.sparkSession.range(1, numPartitions=1).select(
        width_col, lit(0).alias("n")
    )
    bucket_size = col("n")
    return (
        buckets.unionByName(default_rows)
        .groupBy("width")
        .agg(
            F.sum(bucket_size).alias("n_terms"),
            count_if(bucket_size > 0).alias("n_used_buckets"),
            F.sum(when(bucket_size > 1, bucket_size).otherwise(0)).alias(
                "n_colliding_terms"
            ),
            F.max(bucket_size).alias("max_bucket_terms"),
        )
    )
