"""Tokenized documents.

A corpus is a DataFrame with one row per document and a ``tokens`` array. Its other columns are passed
through the operators unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline_outer,
    lit,
    posexplode_outer,
    split,
    when,
)

from newsloom.functions.arrays import item_counts
from newsloom.functions.text import WORD_PATTERN, word_tokens
from newsloom.session import checkpoint


def tokenize(
    documents: DataFrame,
    columns: Sequence[str] = ("title", "text"),
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Replace the text ``columns`` with a ``tokens`` array of their words."""
    return documents.withColumn("tokens", word_tokens(*columns, pattern=pattern)).drop(
        *columns
    )


def tokenize_and_checkpoint(
    documents: DataFrame, columns: Sequence[str] = ("title", "text")
) -> DataFrame:
    """Tokenize and checkpoint a corpus for reuse, since tokenization costs more than most downstream passes.

    Tokens are checkpointed as one string per document, which needs less than half the storage of an array.
    """
    checkpointed = checkpoint(
        tokenize(documents, columns).withColumn("tokens", concat_ws(" ", "tokens"))
    )
    return checkpointed.withColumn(
        "tokens", when(col("tokens") != "", split("tokens", " ")).otherwise(array())
    )


def passthrough_columns(corpus: DataFrame) -> list[str]:
    """Return all column names except ``tokens``."""
    return [name for name in corpus.columns if name != "tokens"]


def explode_tokens(corpus: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per token, with its zero-based position ``token_no`` and its ``term``.

    With ``keep_empty``, a document without tokens produces one row in which both columns are null.
    """
    # With an inner explode, Spark would add a filter on the array size and therefore tokenize twice.
    exploded = corpus.select(
        *passthrough_columns(corpus),
        posexplode_outer("tokens").alias("token_no", "term"),
    )
    return exploded if keep_empty else exploded.where(col("term").isNotNull())


def is_document_start() -> Column:
    """Return a predicate that matches exactly one row per document of ``explode_tokens`` with ``keep_empty=True``."""
    return coalesce(col("token_no"), lit(0)) == 0


def term_counts(corpus: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``, with its term frequency ``tf``. Requires no shuffle."""
    counts = corpus.withColumn("tokens", item_counts("tokens", "term", "tf"))
    return counts.select(*passthrough_columns(corpus), inline_outer("tokens")).where(
        col("term").isNotNull()
    )


def dimensions(corpus: DataFrame, group_col: str = "category") -> DataFrame:
    """Return a single row with counts of documents, empty documents, tokens, distinct terms and distinct groups."""
    term_stats = (
        explode_tokens(corpus.select("tokens"), keep_empty=True)
        .groupBy("term")
        .agg(count("*").alias("n_rows"), count_if(is_document_start()).alias("n_docs"))
    )
    groups = corpus.select(group_col).distinct()

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return term_stats.unionByName(groups, allowMissingColumns=True).agg(
        sum_if("n_docs", lit(True)).alias("n_docs"),
        sum_if("n_docs", col("term").isNull()).alias("n_empty_docs"),
        sum_if("n_rows", col("term").isNotNull()).alias("n_tokens"),
        count("term").alias("n_terms"),
        count(group_col).alias("n_classes"),
    )
