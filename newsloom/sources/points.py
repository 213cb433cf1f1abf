"""Parse labelled sparse vectors in LIBSVM format: ``label index:value ...``, with ascending 1-based indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    col,
    exists,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from newsloom.functions.arrays import bind_once, evaluate_once
from newsloom.functions.numbers import DECIMAL_PATTERN, is_finite, parse_decimal
from newsloom.operators.vectors import INDICES_COL, VALUES_COL, Vectors
from newsloom.session import checkpoint
from newsloom.sources.lines import ParsedLines

PAIR_PATTERN = rf"\A[0-9]{{1,9}}:{DECIMAL_PATTERN}\z"


def _parse_point(items: Column) -> Column:
    pairs = F.slice(items, 2, size(items))
    indices = transform(
        pairs,
        lambda pair: when(
            pair.rlike(PAIR_PATTERN), substring_index(pair, ":", 1).cast("int") - 1
        ).otherwise(-1),
    )
    values = transform(
        pairs, lambda pair: substring_index(pair, ":", -1).try_cast("double")
    )
    return struct(
        parse_decimal(items[0]).alias("label"),
        indices.alias(INDICES_COL),
        values.alias(VALUES_COL),
    )


def parse_points(
    lines: DataFrame, labels: tuple[float, ...] | None = None
) -> ParsedLines:
    """Parse lines into vectors with 0-based indices and rejected lines, skipping blank lines and comments.

    If ``labels`` is given, lines with any other label are also rejected. Unlike Spark's built-in LIBSVM reader,
    this tolerates malformed lines and preserves line ids.
    """
    text = trim("line")
    label = col("point.label")
    indices = col(f"point.{INDICES_COL}")
    reason = (
        when(label.isNull(), "bad_label")
        .when(
            array_contains(indices, -1)
            | exists(f"point.{VALUES_COL}", lambda x: ~is_finite(x)),
            "bad_pair",
        )
        .when(indices != sort_array(array_distinct(indices)), "index_order")
    )
    if labels is not None:
        reason = reason.when(~(label + 0.0).isin(*labels), "other_label")
    data_lines = lines.where((text != "") & ~text.startswith("#"))
    parsed = data_lines.withColumn(
        "point", evaluate_once(bind_once(split(text, " +"), _parse_point))
    ).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    parsed = checkpoint(parsed.withColumn("line", when(~is_valid, col("line"))))
    return ParsedLines(
        parsed.where(is_valid).select("line_id", "point.*"),
        parsed.where(~is_valid).select(*lines.columns, "reason"),
    )


def points_to_vectors(points: DataFrame) -> Vectors:
    """Convert parsed points to ``Vectors``, inferring the dimension from the maximum index."""
    max_index = points.agg(F.max(array_max(INDICES_COL))).first()[0]
    return Vectors(points, "line_id", 0 if max_index is None else max_index + 1)
