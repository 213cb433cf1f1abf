"""Deterministic, shuffle-free sampling, splits and folds. Rows with the same key always get the same assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, lit, sequence, when

from newsloom.functions.draws import poisson_draw, uniform_draw


def sample_count(key: Column | str, fraction: float, seed: int = 1) -> Column:
    """Return the number of times a row is drawn when sampling ``fraction`` of the rows with replacement."""
    return poisson_draw(key, fraction, "sample", seed)


def sample_with_replacement(
    df: DataFrame, key: str, fraction: float, seed: int = 1
) -> DataFrame:
    """Sample rows with replacement, numbering each row's copies from 1 in ``copy_no``."""
    return repeat_rows(df, sample_count(key, fraction, seed))


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times (possibly zero), numbering the copies from 1 in ``copy_no``."""
    copy_numbers = when(n_copies > 0, sequence(lit(1).cast("long"), n_copies))
    return df.withColumn("copy_no", explode(copy_numbers))


def is_held_out(key: Column | str, fraction: float = 0.3, seed: int = 1) -> Column:
    """Return true for rows in the test set of a train/test split."""
    return uniform_draw(key, "split", seed) < fraction


def assign_fold(key: Column | str, n_folds: int, seed: int = 1) -> Column:
    """Assign a uniformly distributed, 0-based fold number that is independent of ``is_held_out``."""
    return floor(uniform_draw(key, "fold", seed) * n_folds)
