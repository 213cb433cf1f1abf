"""Joins between a large, skewed fact table and a lookup table of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from newsloom.session import get_broadcast_budget, checkpoint

_ROW_OVERHEAD_BYTES = 32
_MAX_HEAD_ROW_BYTES = 192


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row of scalar columns in a broadcast hash table."""
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return sum(
        string_sizes, lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of a whole table in bytes. Runs one aggregation."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with one row per join ``key``.

    ``popularity`` optionally ranks the rows from 0, starting with the most frequently looked-up key.
    """

    table: DataFrame
    key: str
    n_bytes: int
    popularity: Column | None = None

    @classmethod
    def measured(
        cls, table: DataFrame, key: str, popularity: Column | None = None
    ) -> Lookup:
        """Create a lookup by estimating the size of ``table``."""
        return cls(table, key, estimate_table_bytes(table), popularity)

    @property
    def fits_budget(self) -> bool:
        """Whether the whole table fits within the broadcast budget."""
        return self.n_bytes <= get_broadcast_budget(self.table.sparkSession)

    @property
    def head(self) -> DataFrame:
        """The rows to broadcast: the whole table if it fits, else as many hot keys as are guaranteed to fit."""
        if self.fits_budget:
            return self.table
        if self.popularity is None:
            return self.table.limit(0)
        is_hot_key = (
            self.popularity
            < get_broadcast_budget(self.table.sparkSession) // _MAX_HEAD_ROW_BYTES
        )
        return self.table.where(
            is_hot_key & (estimate_row_bytes(self.table) <= _MAX_HEAD_ROW_BYTES)
        )

    def attach(self, facts: DataFrame, *columns: Column | str) -> DataFrame:
        """Left join ``columns`` of the lookup table onto ``facts``; they are null for unmatched keys.

        Broadcasting ``head`` joins the hot keys without a shuffle, so only the remaining facts are shuffled.
        In that case the facts are checkpointed, so that the two branches do not compute them twice.
        Without a popularity rank, adaptive query execution splits the skewed partitions of a shuffle join.
        """
        head = broadcast(self.head.select(self.key, *columns))
        if self.fits_budget:
            return facts.join(head, self.key, "left")
        if self.popularity is None:
            return facts.join(self.table.select(self.key, *columns), self.key, "left")
        facts = checkpoint(facts)
        tail_df = facts.join(head, self.key, "left_anti").join(
            self.table.select(self.key, *columns), self.key, "left"
        )
        return facts.join(head, self.key).unionByName(tail_df)
