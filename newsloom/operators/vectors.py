"""Sparse feature vectors, one row per document or point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    inline_outer,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from newsloom.operators.ordering import with_row_key
from newsloom.session import checkpoint

INDICES_COL = "feature_indices"
VALUES_COL = "feature_values"


@dataclass(frozen=True)
class Vectors:
    """A table of sparse vectors, all of dimension ``width``.

    Each row has ascending ``feature_indices``, their ``feature_values`` and any passthrough columns, such as a
    ``label``. ``key`` names a unique column if there is one. ``n_partitions`` is set once the rows are materialized.
    """

    rows: DataFrame
    key: str | None
    width: int
    n_partitions: int | None = field(default=None, compare=False)

    @classmethod
    def from_dense(cls, df: DataFrame, key: str, column: str, width: int) -> Vectors:
        """Create vectors from an array ``column`` with exactly ``width`` values per row."""
        columns = {
            INDICES_COL: sequence(lit(0), lit(width - 1)),
            VALUES_COL: col(column).cast("array<double>"),
        }
        return cls(df.withColumns(columns).drop(column), key, width)

    @classmethod
    def from_entries(
        cls, entries: DataFrame, index_col: str, value_col: str, width: int
    ) -> Vectors:
        """Create a single-entry vector from each row. Rows with a null ``index_col`` are dropped."""
        columns = {
            INDICES_COL: F.array(index_col),
            VALUES_COL: F.array(col(value_col).cast("double")),
        }
        return cls(entries.dropna(subset=index_col).withColumns(columns), None, width)

    @property
    def carried(self) -> list[str]:
        """The passthrough column names: all columns except the vector indices and values."""
        return [
            name for name in self.rows.columns if name not in (INDICES_COL, VALUES_COL)
        ]

    @property
    def carried_schema(self) -> StructType:
        """The schema of the passthrough columns."""
        return StructType([self.rows.schema[name] for name in self.carried])

    def where(self, condition: Column | str) -> Vectors:
        """Filter the rows by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> Vectors:
        """Add or replace a passthrough column."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Vectors:
        """Apply a DataFrame transformation, which must preserve the key and vector columns."""
        return Vectors(func(self.rows), self.key, self.width)

    def checkpoint(self) -> Vectors:
        """Materialize the rows once, so that iterative algorithms do not recompute them."""
        return (
            self
            if self.n_partitions is not None
            else self.transform(checkpoint).as_saved()
        )

    def as_saved(self) -> Vectors:
        """Mark the rows as read directly from files, so that checkpointing is skipped."""
        return replace(self, n_partitions=self.rows.rdd.getNumPartitions())

    def keyed(self) -> Vectors:
        """Return the vectors, adding a surrogate ``row_key`` if they have no key."""
        if self.key is not None:
            return self
        return Vectors(
            with_row_key(self.rows, "row_key"), "row_key", self.width
        ).as_saved()

    def entries(self, keep_empty: bool = False) -> DataFrame:
        """Explode the vectors into one row per stored ``feature_id`` and ``feature_value``.

        With ``keep_empty``, an empty vector produces one row with id -1 and value 0.
        """
        explode = inline_outer if keep_empty else inline
        return self.rows.select(
            *self.carried, explode(arrays_zip(INDICES_COL, VALUES_COL))
        ).select(
            *self.carried,
            coalesce(INDICES_COL, lit(-1)).cast("long").alias("feature_id"),
            coalesce(VALUES_COL, lit(0.0)).alias("feature_value"),
        )

    def to_ml(self) -> DataFrame:
        """Return the rows with their vectors converted to a ``features`` column for ``pyspark.ml``."""
        passthrough_cols, width = self.carried, self.width
        vector_type = to_arrow_type(VectorUDT.sqlType())

        def convert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sparse_tags = pa.array(np.zeros(batch.num_rows, np.int8))
                sizes = pa.array(np.full(batch.num_rows, width, np.int32))
                arrays = [sparse_tags, sizes, batch[INDICES_COL], batch[VALUES_COL]]
                arrays = [
                    array.cast(struct_field.type)
                    for array, struct_field in zip(arrays, vector_type)
                ]
                features = pa.StructArray.from_arrays(arrays, type=vector_type)
                yield batch.select(passthrough_cols).append_column("features", features)

        schema = self.carried_schema.add(
            "features", VectorUDT(), metadata={"ml_attr": {"num_attrs": width}}
        )
        return self.rows.mapInArrow(convert_batches, schema)
