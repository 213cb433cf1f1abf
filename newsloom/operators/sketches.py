"""Approximate corpus statistics with stated error bounds, for fast profiling of a large corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from newsloom.operators.corpus import is_document_start, explode_tokens
from newsloom.session import checkpoint

_SKETCHES_PER_MERGE = 1000


def estimate_vocabulary_sizes(
    corpus: DataFrame, group_col: str = "category", precision_bits: int = 15
) -> DataFrame:
    """Return exact ``n_docs`` and ``n_tokens`` and approximate ``n_terms``, per group and overall (null group).

    Only HyperLogLog sketches are shuffled. Their standard error is about ``2 ** (-precision_bits / 2)``.
    """
    partial_sketches = (
        explode_tokens(corpus.select(group_col, "tokens"), keep_empty=True)
        .groupBy(group_col, _merge_salt())
        .agg(
            count_if(is_document_start()).alias("n_docs"),
            count("term").alias("n_tokens"),
            hll_sketch_agg("term", precision_bits).alias("sketch"),
        )
        .drop("share")
        .withColumn(group_col, explode(array(group_col, lit(None))))
    )
    zero_totals = corpus.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L n_docs", "0L n_tokens"
    )
    return (
        partial_sketches.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("n_terms"),
        )
    )


def approximate_high_df_terms(
    frequencies: DataFrame, ratio: float = 0.03, accuracy: int = 10_000
) -> DataFrame:
    """Return roughly the top ``ratio`` of a ``term``, ``df`` table, using an approximate quantile to avoid a sort.

    The cutoff is off by at most ``1 / accuracy`` of the terms. Terms with equal ``df`` are kept or dropped together.
    """
    frequencies = checkpoint(frequencies)
    cutoff = frequencies.agg(percentile_approx("df", 1 - ratio, accuracy)).first()[0]
    return frequencies.where(col("df") >= lit(cutoff))


def find_heavy_hitters(
    corpus: DataFrame,
    group_col: str = "category",
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of a group's ``n_tokens``, using frequent-items sketches.

    ``term_count`` is off by at most ``error`` of the group's tokens. There are no false negatives, and no term
    with a share below ``min_share - 2 * error`` is reported.
    """
    if not 0 < error < min_share / 2:
        raise ValueError(
            "the error must be positive and less than half the minimum share"
        )
    max_reported = math.ceil(1 / (min_share - 2 * error))
    # A sketch that tracks m items has a count error of at most 3.5 / m of its input size.
    capacity = max(math.ceil(3.5 / error), max_reported)
    sketches = (
        explode_tokens(corpus.select(group_col, "tokens"))
        .groupBy(group_col, _merge_salt())
        .agg(
            count("*").alias("n_tokens"),
            expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {max_reported})")
    terms = sketches.select(
        group_col, inline(top_k).alias("term", "term_count"), "n_tokens"
    )
    return terms.where(col("term_count") >= (min_share - error) * col("n_tokens"))


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so that no single task merges all of a group's partial sketches."""
    return floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("share")
