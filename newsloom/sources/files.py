"""File utilities for any Hadoop-compatible file system. None of them delete or overwrite data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> list[int] | None:
    """Return a file's size and modification time, or None for a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()] if status.isFile() else None


def get_base_dir(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme, of a directory or of a file's or glob's nearest parent directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    while not hadoop_path.isRoot() and not file_system.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath().rstrip("/")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` on success.

    Output at ``path`` is therefore always complete, and readers never see a partial write.
    """
    file_system, target = _get_filesystem_and_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    staging_path = (
        f"{target.getParent().toString()}/_draft-{target.getName()}-{uuid.uuid4().hex}"
    )
    yield staging_path
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not rename {staging_path} to {path}")
