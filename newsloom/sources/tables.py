"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

SCHEMAS = {
    "articles": "article_id long, title string, text string, category string",
    "article_lines": "line_id long, file_name string, exported_at timestamp, line string",
    "incoming_articles": "article_id long, title string, text string, published_at timestamp",
    "documents": "doc_id long, text string, lang string",
    "labelled_points": "point_id long, label long, feature_indices array<int>, feature_values array<double>",
    "point_lines": "line_id long, line string",
    "embeddings": "vec_id long, embedding array<double>, label long",
    "predictions": "example_id long, model string, label double, prediction double, scored_at timestamp",
    "prediction_lines": "line_id long, file_name string, line string",
    "class_scores": "example_id long, model string, class_no long, label long, score double",
    "category_list": "category string, label long",
    "stop_words": "word string",
    "word_vectors": "term string, vector array<double>",
}

_MIN_TASK_BYTES = 128 * 1024
_WORTH_CHECKING_BYTES = 16 * 1024**2
_FULL_TASK_BYTES = 128 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_small_source(source: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a file source across the available cores if it is too small to be scanned in parallel.

    A Parquet row group is read by a single task, which would then also do all the tokenization. Large or already
    balanced sources are returned unchanged, without a shuffle. Passing a unique key as ``partition_cols`` avoids
    a shuffle in a downstream aggregation on that key.
    """
    n_tasks = estimate_parallelism(source)
    n_bytes = get_source_size_bytes(source)
    if n_tasks == 1 or n_bytes >= n_tasks * _FULL_TASK_BYTES:
        return source
    if n_bytes > _WORTH_CHECKING_BYTES:
        partition_counts = source.groupBy(spark_partition_id()).count()
        if partition_counts.agg(F.max("count") <= 2 * F.sum("count") / n_tasks).first()[
            0
        ]:
            return source
    return source.repartition(n_tasks, *partition_cols)


def estimate_parallelism(source: DataFrame, fraction: float = 1.0) -> int:
    """Estimate the task count for a ``fraction`` of a file source's rows, capped at the default parallelism."""
    cores = source.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            cores, math.ceil(fraction * get_source_size_bytes(source) / _MIN_TASK_BYTES)
        ),
    )


def get_source_size_bytes(source: DataFrame) -> int:
    """Return the size of a file source in bytes, based on Spark's file listing."""
    return int(source._jdf.queryExecution().analyzed().stats().sizeInBytes())
