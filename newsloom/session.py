"""Helpers for Spark session setup, configuration and checkpointing intermediate data to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.newsloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "newsloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a single broadcast lookup table or model."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="newsloom-", ignore_cleanup_errors=True)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute ``metrics`` on it. Null aggregates, as on empty input, become 0."""
    # An Observation would avoid this second scan, but in Spark 4.1 it makes the session unserializable,
    # which breaks prediction for every pyspark.ml binary classifier in that session.
    checkpointed = checkpoint(frame)
    return checkpointed, {
        name: value or 0
        for name, value in zip(metrics, checkpointed.agg(*metrics.values()).first())
    }


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return a new schema with the columns defined in ``columns_ddl`` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores, returning their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
