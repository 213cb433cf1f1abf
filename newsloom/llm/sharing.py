"""Broadcast models to executors."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class CachedBroadcast(Generic[Value]):
    """A broadcast variable that each worker deserializes once and caches across tasks.

    Unlike a plain broadcast, this also serializes the object's class, so executors do not need this package installed.
    """

    def __init__(self, value: Value):
        self._broadcast = SparkSession.active().sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The broadcast object, deserialized on first access."""
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
