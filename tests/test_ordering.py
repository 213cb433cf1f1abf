from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from newsloom.operators.lookup import Lookup
from newsloom.operators.ordering import (
    number_rows,
    running_totals,
    top_k_per_group,
    with_row_key,
)
from newsloom.session import create_small_dataframe
from tests.tables import collect_rows, setting


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def largest_partition_share(df):
    partition_sizes = Counter(
        partition_id
        for (partition_id, *_) in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(3000).select("id", least(col("id") % 7, lit(1)).alias("hot"))
    numbered = number_rows(df, [desc("hot"), "id"], "number")
    expected = sorted(range(3000), key=lambda n: (n % 7 == 0, n))
    assert numbered.n_rows == 3000
    assert collect_rows(numbered.rows, "number", "id") == list(enumerate(expected))
    assert largest_partition_share(numbered.rows) < 0.25


def test_duplicate_rows_get_unique_keys(spark):
    keyed = with_row_key(spark.range(100).select(lit("same")).repartition(4))
    assert keyed.select("row_key").distinct().count() == 100


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(3000).select("id", (col("id") < 2).alias("small"))
    top_rows = collect_rows(
        top_k_per_group(df, ["small"], [desc("id")], k), "small", "rank", "id"
    )
    assert top_rows == [
        *((False, rank, 3000 - rank) for rank in range(1, k + 1)),
        (True, 1, 1),
        (True, 2, 0),
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_reference(spark, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([0.5, rng.random(), -1e300]), rng.randint(0, 3))
        for _ in range(600)
    ]
    expected = []
    for group in "ab":
        group_rows = [
            (value, amount) for row_group, value, amount in rows if row_group == group
        ]
        running_total = 0
        for step_no, value in enumerate(
            sorted({value for value, _ in group_rows}, reverse=descending), start=1
        ):
            running_total += sum(
                amount for row_value, amount in group_rows if row_value == value
            )
            expected.append(
                (
                    group,
                    step_no,
                    value,
                    running_total,
                    sum(amount for _, amount in group_rows),
                )
            )
    totals = running_totals(
        create_small_dataframe(spark, rows, "g string, x double, n long"),
        ["g"],
        "x",
        ["n"],
        descending,
    )
    assert collect_rows(totals, "g", "step_no", "x", "running_n", "total_n") == expected


def test_running_totals_distribute_single_group_across_partitions(spark):
    df = spark.range(4000).select(
        lit("only").alias("g"), col("id").cast("double"), lit(1).alias("n")
    )
    assert largest_partition_share(running_totals(df, ["g"], "id", ["n"])) < 1 / 3


def test_lookup_preserves_unmatched_null_and_long_keys(spark, any_budget):
    keys = ["x" * 300, "hot", *(f"key{n}" for n in range(20))]
    lookup_table = create_small_dataframe(
        spark,
        [(key, index) for index, key in enumerate(keys)],
        "key string, place long",
    )
    facts = create_small_dataframe(
        spark, [(key,) for key in [*keys, "hot", "unknown", None]], "key string"
    )
    joined = Lookup.measured(lookup_table, "key", col("place")).attach(facts, "place")
    assert Counter(collect_rows(joined)) == Counter(
        [*collect_rows(lookup_table), ("hot", 1), ("unknown", None), (None, None)]
    )


def test_lookup_avoids_hot_key_skew_when_too_large_to_broadcast(spark, tight_budget):
    lookup_table = spark.range(1000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    facts = spark.range(4000, numPartitions=8).select(
        (col("id") % 2 * col("id")).alias("key")
    )
    assert (
        largest_partition_share(
            Lookup.measured(lookup_table, "key", col("key")).attach(facts, "value")
        )
        < 0.15
    )
