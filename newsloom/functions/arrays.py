"""Array expressions that process each document within its row, avoiding a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside an array lambda."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a select-list expression so that it is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, which repeats expensive parsing.
    Filters on a generator's output are not pushed below the generator.
    """
    return explode(array(value))


def item_counts(items: Column | str, item_field: str, count_field: str) -> Column:
    """Count each distinct array element, returning ``(item_field, count_field)`` structs in ascending element order."""

    def run_length_encode(sorted_items: Column) -> Column:
        boundaries = F.filter(
            sequence(lit(0), size(sorted_items)),
            lambda i: ~get(sorted_items, i).eqNullSafe(get(sorted_items, i - 1)),
        )
        return bind_once(
            boundaries,
            lambda starts: transform(
                F.slice(starts, 2, size(starts)),
                lambda end, i: struct(
                    sorted_items[end - 1].alias(item_field),
                    (end - starts[i]).cast("long").alias(count_field),
                ),
            ),
        )

    return bind_once(sort_array(items), run_length_encode)
