"""Intermediate tables, materialized as Parquet in shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import new_shared_path, get_shuffle_partitions

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager for the intermediate tables of one operator run.

    Within the context, Spark cleans up a job's shuffle files as soon as its table is written. On exit, the temporary
    folder is deleted along with the tables created by ``table``. Tables created by ``result`` are retained.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._folder = new_shared_path(spark, f"{name}-work")

    def __enter__(self) -> Workspace:
        self._released_before = self._spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, self._released_before)
        folder = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        folder.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        ).delete(folder, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a temporary table that is deleted when the context exits."""
        return _write_and_reload(df, f"{self._folder}/{uuid.uuid4().hex}")

    def narrow_table(self, df: DataFrame) -> DataFrame:
        """Materialize a temporary table in a small number of files; see ``compact_partitions``."""
        return self.table(compact_partitions(df))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a table that is retained after the context exits."""
        return _write_and_reload(df, new_shared_path(self._spark, self._name))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition narrow rows to one partition per core, since partitioning tuned for text would produce tiny files.

    As with any shuffle, the input must be deterministic: a retried task must produce the same rows.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the shuffle partition count, increased if a task's share of ``total_size`` exceeds ``max_per_task``."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / max_per_task))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
