"""Element-wise sums of arrays by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
)

# Spark generates fast code for a few dozen sums in one aggregation, but not for hundreds.
_SLICE_LENGTH = 40


def sum_arrays(
    df: DataFrame, key: str, column: str, length: int, times: str = "1D"
) -> DataFrame:
    """Sum an array ``column`` of fixed ``length`` element-wise per ``key``, weighting each row by the column ``times``.

    Long arrays are aggregated in slices, which are then concatenated.
    """
    if length <= _SLICE_LENGTH:
        return df.groupBy(key).agg(_sums(column, length, times))
    starts = explode(sequence(lit(1), lit(length), lit(_SLICE_LENGTH)))
    slices = df.withColumn("start", starts).withColumn(
        column, F.slice(column, col("start"), _SLICE_LENGTH)
    )
    slice_sums = slices.groupBy(key, "start").agg(_sums(column, _SLICE_LENGTH, times))
    concatenated = flatten(sort_array(collect_list(struct("start", column)))[column])
    return slice_sums.groupBy(key).agg(F.slice(concatenated, 1, length).alias(column))


def _sums(column: str, length: int, times: str) -> Column:
    sum_exprs = ", ".join(f"sum({times} * get({column}, {i}))" for i in range(length))
    return expr(f"array({sum_exprs})").alias(column)
