"""Label encoding between category names and class indices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence

from newsloom.errors import require_empty
from newsloom.functions.text import trim_controls
from newsloom.operators.lookup import Lookup, estimate_row_bytes
from newsloom.operators.ordering import NumberedRows, number_rows
from newsloom.session import (
    BROADCAST_BYTES_KEY,
    DEFAULT_BROADCAST_BYTES,
    get_broadcast_budget,
)

# A label dictionary with up to this many categories is inlined in the query plan.
MAX_INLINE_CATEGORIES = 10_000
_BYTES_PER_CLASS = 64


def class_capacity(spark: SparkSession) -> int:
    """Return the class limit, at a name and a few numbers each: about a million, more with a larger broadcast budget."""
    return max(get_broadcast_budget(spark), DEFAULT_BROADCAST_BYTES) // _BYTES_PER_CLASS


def check_class_count(spark: SparkSession, n_classes: int) -> int:
    """Return ``n_classes``, or raise ``ValueError`` if it exceeds ``class_capacity``."""
    if n_classes > class_capacity(spark):
        raise ValueError(
            f"a model can have at most {class_capacity(spark)} classes; raise {BROADCAST_BYTES_KEY}"
        )
    return n_classes


def count_categories(documents: DataFrame) -> DataFrame:
    """Return ``n_docs`` per non-null ``category``."""
    return (
        documents.where(col("category").isNotNull())
        .groupBy("category")
        .agg(count("*").alias("n_docs"))
    )


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort category counts into class order: by falling count, ties by code point."""
    return counts.orderBy(desc("n_docs"), "category")


def index_categories(counts: DataFrame) -> NumberedRows:
    """Give any number of category counts their ``label`` in class order."""
    return number_rows(counts, [desc("n_docs"), "category"], "label")


def class_count(df: DataFrame) -> int:
    """Return the number of classes from 0 to the largest ``label``, including unused ones."""
    max_label = df.agg(F.max("label")).first()[0]
    return 0 if max_label is None else max_label + 1


def distinct_labels(df: DataFrame) -> np.ndarray:
    """Return the distinct values of ``label`` in ascending order."""
    labels = df.select("label").distinct().take(class_capacity(df.sparkSession) + 1)
    check_class_count(df.sparkSession, len(labels))
    return np.array(sorted(label for (label,) in labels), dtype=np.int64)


@dataclass(frozen=True)
class Labels:
    """A label dictionary. ``table`` maps each ``category`` to a ``label`` below ``size``."""

    table: DataFrame
    size: int
    n_bytes: int

    @classmethod
    def fit(cls, documents: DataFrame) -> Labels:
        """Index the documents' categories from 0 by descending count, breaking ties by code point."""
        return cls.from_counts(count_categories(documents))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Labels:
        """Index the categories of a ``category``, ``n_docs`` table, keeping the counts in the dictionary.

        A small dictionary is inlined in the query plan, which makes every later join with it cheap.
        """
        top_counts = (
            sort_by_count_desc(counts).limit(MAX_INLINE_CATEGORIES + 1).toArrow()
        )
        if top_counts.num_rows > MAX_INLINE_CATEGORIES:
            return cls(*index_categories(counts))
        table = top_counts.append_column(
            "label", pa.array(range(top_counts.num_rows), pa.int64())
        )
        return cls(
            counts.sparkSession.createDataFrame(table), table.num_rows, table.nbytes
        )

    @classmethod
    def listed(cls, table: DataFrame) -> Labels:
        """Build a label dictionary from an existing ``category``, ``label`` table."""
        max_label, n_bytes = table.agg(
            F.max("label"), F.sum(estimate_row_bytes(table))
        ).first()
        return cls(table, 0 if max_label is None else max_label + 1, n_bytes or 0)

    def names(self) -> list[str]:
        """Return the category names in class order."""
        check_class_count(self.table.sparkSession, self.size)
        return [
            name for _, name in sorted(self.table.select("label", "category").collect())
        ]

    def class_sizes(self) -> np.ndarray:
        """Return the document count of each class of a fitted dictionary, in class order."""
        check_class_count(self.table.sparkSession, self.size)
        return np.array(
            [n for _, n in sorted(self.table.select("label", "n_docs").collect())],
            dtype=float,
        )

    def encode(
        self, df: DataFrame, trim: bool = False, strict: bool = False
    ) -> DataFrame:
        """Add the ``label`` of each row's ``category``. Unknown categories map to null, or raise if ``strict``."""
        lookup = Lookup(
            self.table.withColumnRenamed("category", "name"),
            "name",
            self.n_bytes,
            col("label"),
        )
        keyed_df = df.withColumn(
            "name", trim_controls("category") if trim else col("category")
        )
        encoded_df = lookup.attach(keyed_df, "label").select(*df.columns, "label")
        if strict:
            require_empty(
                unknown_categories(encoded_df),
                "some categories are not in the label dictionary",
            )
        return encoded_df

    def decode(
        self,
        df: DataFrame,
        label_col: str = "prediction",
        output_col: str = "predicted_category",
    ) -> DataFrame:
        """Add the category of ``label_col`` as ``output_col``. Labels match numerically; unknown ones map to null."""
        mapping = self.table.select(
            col("label").cast(df.schema[label_col].dataType).alias(label_col),
            "category",
        )
        lookup = Lookup(mapping, label_col, self.n_bytes, col(label_col))
        return lookup.attach(df, col("category").alias(output_col)).select(
            *df.columns, output_col
        )


def unknown_categories(encoded_df: DataFrame) -> DataFrame:
    """Return the categories that ``Labels.encode`` could not resolve, with their row counts."""
    return count_categories(encoded_df.where(col("label").isNull()))


def replicate_per_class(
    df: DataFrame, n_classes: int, output_col: str = "class_no"
) -> DataFrame:
    """Repeat every row once for each class index."""
    class_indices = F.slice(sequence(lit(0).cast("long"), lit(n_classes)), 1, n_classes)
    return df.withColumn(output_col, explode(class_indices))


def one_vs_rest(df: DataFrame, n_classes: int) -> DataFrame:
    """Return one row per input row and ``class_no``, with ``target`` 1.0 for the row's own class, else 0.0."""
    is_positive = col("label") == col("class_no")
    return replicate_per_class(df, n_classes).withColumn(
        "target", is_positive.cast("double")
    )
