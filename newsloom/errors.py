"""Errors raised for invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Raised when a strict job encounters an invalid row that it cannot skip."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``InvalidInputError`` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise InvalidInputError(f"{message}, for example {example.asDict()}")
