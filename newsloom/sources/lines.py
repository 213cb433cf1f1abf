"""Read raw text into a DataFrame of lines, the input to all parsers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    lpad,
    regexp_replace,
    replace,
    url_decode,
)

from newsloom.errors import require_empty
from newsloom.operators.lookup import Lookup
from newsloom.operators.ordering import with_row_key
from newsloom.sources import files
from newsloom.sources.tables import repartition_small_source


class ParsedLines(NamedTuple):
    """Parser output: typed ``rows`` for valid lines, and the raw ``rejected`` lines, each with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame

    def strict(self) -> DataFrame:
        """Return the parsed rows, raising an error if any line was rejected."""
        require_empty(self.rejected, "some lines are invalid")
        return self.rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a Parquet table if ``path`` ends in ``.parquet``, otherwise from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return repartition_small_source(spark.read.parquet(path), "line_id")
    return read_text_lines(spark, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob into ``line_id``, ``file_name`` and ``line`` columns.

    ``file_name`` is relative to the base directory, which distinguishes same-named files in different subdirectories.
    ``line_id`` is a 0-based index across all files in path order, regardless of how Spark splits them. The text is
    not shuffled. Only one line count per split is collected to the driver, comparable in size to the file listing.
    """
    text = spark.read.text(path, recursiveFileLookup=True)
    # A second scan might split the files differently, e.g. after the number of executors changes.
    lines = with_row_key(
        text.select("_metadata.file_block_start", *_file_and_line_columns(spark, path))
    )
    lines = lines.withColumn(
        "split", concat_ws("\0", "file_name", lpad("file_block_start", 20, "0"))
    )
    splits = lines.groupBy("split").agg(
        count("*").alias("n_lines"), F.max("row_key").alias("last_key")
    )
    splits = splits.toArrow().sort_by("split")
    last_line_ids = np.cumsum(splits["n_lines"]) - 1
    offsets = pa.table(
        {"split": splits["split"], "shift": last_line_ids - splits["last_key"]}
    )
    with_offsets = Lookup(
        spark.createDataFrame(offsets), "split", offsets.nbytes
    ).attach(lines, "shift")
    return with_offsets.select(
        (col("row_key") + col("shift")).alias("line_id"), "file_name", "line"
    )


def stream_text_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from text files arriving in a directory. ``line_id`` is null because streams are unordered."""
    text = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir
    )
    return text.select(
        lit(None).cast("long").alias("line_id"),
        *_file_and_line_columns(spark, input_dir),
    )


def _file_and_line_columns(spark: SparkSession, path: str) -> tuple[Column, Column]:
    depth = files.get_base_dir(spark, path).count("/")
    rel_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    # Spark percent-encodes paths but leaves "+" literal, so escape it before decoding.
    return url_decode(replace(rel_path, lit("+"), lit("%2B"))).alias("file_name"), col(
        "value"
    ).alias("line")
