"""Backfill a new streaming job's tables by running it over existing data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from newsloom.sources import files
from newsloom.sources.store import Store
from newsloom.sources.tables import (
    get_source_size_bytes,
    read_table,
    table_path,
    estimate_parallelism,
)


def read_table_as_stream(
    data_dir: str, name: str, store: Store, n_batches: int = 3, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream a stored table in about ``n_batches`` micro-batches, or more if they would exceed ``batch_bytes``.

    A directory is always read in place, so later runs pick up new files. File streams advance one whole file at a
    time, so a single-file table is first split into multiple files in ``store``. Later runs reuse that copy and
    fail if the source file has changed.
    """
    df = read_table(store.spark, data_dir, name)
    path = table_path(data_dir, name)
    n_bytes = get_source_size_bytes(df)
    version = files.get_file_version(store.spark, path)
    n_batches = max(n_batches, math.ceil(n_bytes / batch_bytes))
    store.claim({"table": path, "file_version": version}, "source")
    reader = store.spark.readStream.schema(df.schema)
    if version is None:
        return reader.option("maxBytesPerTrigger", n_bytes // n_batches + 1).parquet(
            path
        )
    files_per_batch = estimate_parallelism(df, 1 / n_batches)
    store.stage("source", lambda: df.repartition(n_batches * files_per_batch))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        store.path("source")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
