"""Row numbering, top-k and running totals that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from newsloom.operators.lookup import estimate_row_bytes
from newsloom.session import checkpoint, get_shuffle_partitions

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
_MAX_RANGE_PARTITIONS = 4096


class NumberedRows(NamedTuple):
    """A numbered DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Assign consecutive row numbers from 0. ``order_by`` must define a total order.

    Rows are range-partitioned, sorted and checkpointed, which fixes the partition boundaries. A row's number is its
    position in its partition plus the row counts of all preceding partitions. Only partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    partition_stats = (
        sorted_df.groupBy(partition_id)
        .agg(count("*"), F.sum(estimate_row_bytes(sorted_df)))
        .collect()
    )
    row_counts = {partition: n_rows for partition, n_rows, _ in partition_stats}
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    offset = expr("array({})".format(", ".join(f"{value}L" for value in offsets)))[
        partition_id
    ]
    numbered_df = sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    )
    return NumberedRows(
        numbered_df, offsets[-1], sum(n_bytes for _, _, n_bytes in partition_stats)
    )


def with_row_key(df: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Add a unique surrogate key to every row, including duplicates. Checkpointing keeps keys stable across retries."""
    return checkpoint(df.withColumn(key_col, monotonically_increasing_id()))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Up to the window group limit threshold, Spark keeps only ``k`` rows per group in each map task before the shuffle.
    For a larger ``k``, groups are salted and each salted subgroup is limited first.
    """

    def take_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked_df.where(col(rank_col) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_k(
            df, *group_cols, pmod(xxhash64(*df.columns), get_shuffle_partitions(spark))
        )
    return take_top_k(df, *group_cols).withColumn(rank_col, col(rank_col).cast("long"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Compute cumulative sums of ``value_cols`` per group, ordered by the finite numeric column ``order_col``.

    Returns one row per group and distinct ``order_col`` value, with a 1-based ``step_no`` and, for each value column,
    the sum at that step, the inclusive cumulative sum ``running_<col>``, and the group's ``total_<col>``.
    Group columns must not be null.

    ``order_col`` is split into quantile buckets. Windows run within a bucket and are offset by the totals of
    preceding buckets, so even a heavily skewed group is spread across all tasks.
    """
    n_buckets = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_RANGE_PARTITIONS)
    quantiles = df.approxQuantile(
        order_col, [i / n_buckets for i in range(1, n_buckets)], 1 / (4 * n_buckets)
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="slice_no"
    ).transform(df)
    direction = desc if descending else asc
    bucket_keys = [*group_cols, "slice_no"]
    sum_cols = [*value_cols, "steps"]

    # A nullable slice_no would add a null filter to one consumer of steps, which prevents shuffle reuse.
    bucket_id = coalesce(col("slice_no").cast("int"), lit(0))
    steps = bucketed_df.withColumn("slice_no", bucket_id).groupBy(
        *bucket_keys, order_col
    )
    steps = steps.agg(*(F.sum(name).alias(name) for name in value_cols)).withColumn(
        "steps", lit(1)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(direction("slice_no"))
    prior_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = steps.groupBy(*bucket_keys).agg(
        *(
            coalesce(F.sum(F.sum(name)).over(prior_buckets), lit(0)).alias(
                f"before_{name}"
            )
            for name in sum_cols
        ),
        *(
            F.sum(F.sum(name)).over(all_buckets).alias(f"total_{name}")
            for name in value_cols
        ),
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"before_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return steps.join(offsets, bucket_keys).select(
        *group_cols,
        order_col,
        running_sums["steps"].alias("step_no"),
        *value_cols,
        *(running_sums[name].alias(f"running_{name}") for name in value_cols),
        *(f"total_{name}" for name in value_cols),
    )
