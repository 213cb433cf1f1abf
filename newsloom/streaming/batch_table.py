"""Plain Parquet tables that streaming jobs update with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from newsloom.session import create_small_dataframe
from newsloom.sources import files

# PySpark initializes its callback server on the first foreachBatch call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def for_each_batch(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints under ``output_dir``."""
    with _CALLBACK_SETUP_LOCK:
        return stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{output_dir}/progress"
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per micro-batch, named by batch id.

    Writes are atomic and idempotent: a batch replayed after a failure is skipped if its directory already exists.
    """

    spark: SparkSession
    folder: str
    schema: str

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it has already been committed."""
        self._write_once("batch", batch_id, df)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._scan(
            [self._path("batch", batch_id) for batch_id in self._ids("batch")]
        )

    def _path(self, prefix: str, batch_id: int) -> str:
        return f"{self.folder}/{prefix}-{batch_id:09d}"

    def _ids(self, prefix: str) -> list[int]:
        names = files.list_dir(self.spark, self.folder)
        return [
            int(name.removeprefix(f"{prefix}-"))
            for name in names
            if name.startswith(f"{prefix}-")
        ]

    def _write_once(self, prefix: str, batch_id: int, df: DataFrame) -> None:
        if not files.exists(self.spark, self._path(prefix, batch_id)):
            with files.publishing(
                self.spark, self._path(prefix, batch_id)
            ) as staging_path:
                df.to(StructType.fromDDL(self.schema)).write.parquet(staging_path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class TotalsTable(AppendTable):
    """Running totals grouped by ``keys``. Each batch writes only its partial sums, which are merged on read.

    Totals are compacted into a snapshot every ``snapshot_every`` batches, so a read scans at most that many
    directories. Cleaning up directories older than the latest snapshot is left to the table owner.
    """

    keys: tuple[str, ...]
    snapshot_every: int = 16

    def add(self, batch_id: int, df: DataFrame) -> None:
        super().add(batch_id, df)
        if len(self._live_paths()) > self.snapshot_every:
            self._write_once("snapshot", batch_id, self.read())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return one row per key, optionally filtered by a null-safe semi join on all columns of ``matching``."""
        df = self._scan(self._live_paths())
        if matching is not None:
            conditions = [
                col(f"stored.{name}").eqNullSafe(col(f"wanted.{name}"))
                for name in matching.columns
            ]
            df = df.alias("stored").join(
                matching.alias("wanted"), conditions, "left_semi"
            )
        return self._merge(df, [name for name in df.columns if name not in self.keys])

    def changes(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([self._path("batch", batch_id)])

    def _merge(self, df: DataFrame, value_cols: list[str]) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    def _live_paths(self) -> list[str]:
        latest_snapshot = self._ids("snapshot")[-1:]
        newer_batches = [
            batch_id
            for batch_id in self._ids("batch")
            if batch_id > max(latest_snapshot, default=-1)
        ]
        return [
            *(self._path("snapshot", i) for i in latest_snapshot),
            *(self._path("batch", i) for i in newer_batches),
        ]


class UpsertTable(TotalsTable):
    """A ``TotalsTable`` variant that keeps the row with the highest ``batch_id`` per key instead of summing."""

    def _merge(self, df: DataFrame, value_cols: list[str]) -> DataFrame:
        latest = df.groupBy(*self.keys).agg(
            max_by(struct(*value_cols), "batch_id").alias("latest")
        )
        return latest.select(*self.keys, "latest.*")
