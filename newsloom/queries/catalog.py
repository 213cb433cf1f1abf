"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from newsloom.queries import (
    classification,
    clustering,
    evaluation,
    features,
    jobs,
    labelling,
    loading,
    streams,
    text,
    wordclouds,
)

_QUERY_MODULES = (
    loading,
    labelling,
    text,
    wordclouds,
    features,
    clustering,
    classification,
    evaluation,
    jobs,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
