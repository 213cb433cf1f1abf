"""Compute daily model quality metrics from a streaming scoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from newsloom.functions.numbers import utc_day
from newsloom.operators.metrics import class_counts, model_measures
from newsloom.streaming.batch_table import UpsertTable, TotalsTable, for_each_batch

_DAILY_KEYS = ("model", "scored_day")


def monitor_models(scoring_log: DataFrame, output_dir: str) -> DataStreamWriter:
    """Incrementally update accuracy and weighted F1 per model and UTC day.

    The metrics are not additive, but the underlying class counts are. Each batch adds to those counts and then
    recomputes metrics only for the affected days, however late the data arrives.
    """
    schema = "model string, scored_day date, label double, support long, n_predicted long, tp long"
    counts = TotalsTable(
        scoring_log.sparkSession,
        f"{output_dir}/class_counts",
        schema,
        (*_DAILY_KEYS, "label"),
    )
    metrics = _daily_metrics_table(scoring_log.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts.add(
            batch_id,
            class_counts(
                batch.withColumn("scored_day", utc_day("scored_at")), _DAILY_KEYS
            ),
        )
        affected_counts = counts.read(
            matching=counts.changes(batch_id).select(*_DAILY_KEYS).distinct()
        )
        metrics.add(
            batch_id,
            model_measures(affected_counts, _DAILY_KEYS).withColumn(
                "batch_id", lit(batch_id)
            ),
        )

    return for_each_batch(scoring_log, output_dir, process_batch)


def daily_measures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics written by ``monitor_models``, one row per model and day."""
    return _daily_metrics_table(spark, output_dir).read().drop("batch_id")


def _daily_metrics_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    schema = "model string, scored_day date, n_rows long, accuracy double, weighted_f1 double, batch_id long"
    return UpsertTable(spark, f"{output_dir}/daily_measures", schema, _DAILY_KEYS)
