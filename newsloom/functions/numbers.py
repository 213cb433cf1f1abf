"""Expressions for parsing, validating and formatting numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_from_unix_date,
    floor,
    get,
    lit,
    log,
    pmod,
    try_divide,
    unix_micros,
    when,
)

DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_MICROS_PER_DAY = 86_400_000_000


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal literal as a double. Return null for any other text or on overflow."""
    value = when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))
    return get(F.filter(array(value), lambda number: is_finite(number)), 0)


def round_half_up(column: Column, decimals: int) -> Column:
    """Apply the rounding rule used in reports: ``floor(x * 10^d + 0.5) / 10^d`` in double precision."""
    scale = 10**decimals
    return floor(column * scale + 0.5) / scale


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def inverse_document_frequency(
    doc_freq: Column, n_docs: Column | int, min_df: int = 0
) -> Column:
    """Return the smoothed IDF, ``ln((n_docs + 1) / (doc_freq + 1))``, or 0 if ``doc_freq`` is null or below ``min_df``."""
    return when(
        doc_freq >= min_df, log((lit(n_docs) + 1.0) / (doc_freq + 1))
    ).otherwise(0.0)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )
