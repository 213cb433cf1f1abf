"""Read and write prediction files: headerless TSV with the true label followed by the prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    md5,
    regexp_extract,
    regexp_replace,
    size,
    substring,
    transform,
    trim,
    when,
)

from newsloom.functions.arrays import evaluate_once
from newsloom.functions.numbers import is_finite, parse_decimal
from newsloom.functions.text import tab_fields
from newsloom.operators.lookup import Lookup
from newsloom.sources.lines import ParsedLines, read_lines
from newsloom.sources.store import Store


def read_prediction_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction lines, with ``file_name`` identifying the model.

    For the output of ``write_prediction_files`` or its ``pairs`` subdirectory, ``file_name`` is set to the full
    model name for every part file. Any other path falls back to ``read_lines``.
    """
    store = Store(spark, path.rstrip("/").removesuffix("/pairs"))
    if not (store.has("models") and store.has("pairs")):
        return read_lines(spark, path)
    partition = regexp_extract("file_name", "^folder=([^/]*)", 1)
    lines = read_lines(spark, store.path("pairs")).select(
        "line_id", partition.alias("folder"), "line"
    )
    with_model = Lookup.measured(store.load("models"), "folder").attach(
        lines, col("model").alias("file_name")
    )
    return with_model.select("line_id", "file_name", "line")


def parse_predictions(lines: DataFrame, label_first: bool = True) -> ParsedLines:
    """Parse lines into rows of ``label`` and ``prediction`` (both finite doubles) and rejected lines."""
    numbers = transform(tab_fields("line"), lambda field: parse_decimal(trim(field)))
    label, prediction = (
        get("numbers", index) for index in ((0, 1) if label_first else (1, 0))
    )
    reason = when(size("numbers") != 2, "field_count").when(
        label.isNull() | prediction.isNull(), "bad_number"
    )
    parsed = lines.withColumn("numbers", evaluate_once(numbers)).withColumn(
        "reason", reason
    )
    is_valid = col("reason").isNull()
    return ParsedLines(
        parsed.where(is_valid).select(
            "line_id", "file_name", label.alias("label"), prediction.alias("prediction")
        ),
        parsed.where(~is_valid).select("line_id", "file_name", "reason", "line"),
    )


def write_prediction_files(predictions: DataFrame, path: str) -> None:
    """Write finite label/prediction pairs at full precision, partitioned by ``model``, without shuffling them.

    Model names may be long or contain any character, so each partition is named with a sanitized prefix and a hash.
    Partitions are written under ``pairs``, and the sibling ``models`` table maps them to the full model names.
    """
    store = Store(predictions.sparkSession, path)
    pairs = predictions.where(is_finite("label") & is_finite("prediction"))
    partition = concat_ws(
        "-",
        regexp_replace(substring("model", 1, 40), "[^A-Za-z0-9]+", "-"),
        md5("model"),
    )
    models = store.keep(
        "models", predictions.select("model").distinct().withColumn("folder", partition)
    )
    lines = (
        Lookup.measured(models, "model")
        .attach(pairs, "folder")
        .select("folder", "label", "prediction")
    )
    lines.write.partitionBy("folder").csv(store.path("pairs"), sep="\t")


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_prediction_files``, failing on malformed lines."""
    store = Store(spark, path)
    schema = "label double, prediction double, folder string"
    pairs = spark.read.csv(store.path("pairs"), schema, sep="\t", mode="FAILFAST")
    return (
        Lookup.measured(store.load("models"), "folder")
        .attach(pairs, "model")
        .select("model", "label", "prediction")
    )
