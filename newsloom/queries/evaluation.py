"""Evaluation metrics for logged model predictions and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import metrics, roc
from newsloom.queries import inputs, sql
from newsloom.session import checkpoint
from newsloom.sources.reports import (
    MEASURE_HEADINGS,
    read_roc,
    write_quality_report,
    write_roc,
)
from newsloom.sources.tables import read_table

_NAMED_POINT = ["model", "class_no", "point_no", "category", "fpr", "tpr"]
_SCORES = """
scores AS (
    SELECT model, class_no, score + 0 AS score, label = class_no AS positive FROM class_scores
    WHERE label IS NOT NULL AND isfinite(score))"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by model, true label and prediction."""
    return metrics.confusion_counts(read_table(spark, data_dir, "predictions"))


CONFUSION_MATRIX_SQL = f"""WITH {sql.classification_metrics()}
SELECT model, label, prediction, count(*) AS n_rows FROM usable GROUP BY ALL"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and false positive rate for each model and true class."""
    return metrics.class_measures(_class_counts(spark, data_dir))


CLASS_METRICS_SQL = f"WITH {sql.classification_metrics()} FROM per_class"


def model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute eight overall and class-weighted metrics for each model and write the quality report."""
    metrics_df = checkpoint(metrics.model_measures(_class_counts(spark, data_dir)))
    write_quality_report(
        metrics_df,
        inputs.get_output_store(spark, output, "model_metrics").path("quality"),
    )
    return metrics.with_equivalent_measures(metrics_df).select(
        "model", "n_rows", *MEASURE_HEADINGS
    )


MODEL_METRICS_SQL = f"""WITH {sql.classification_metrics()}
SELECT model, n_rows, accuracy AS f_measure, accuracy AS "precision", accuracy AS recall, weighted_fpr,
       weighted_f1, weighted_precision, weighted_recall, weighted_recall AS weighted_tpr
FROM measures"""


def weighted_f1_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by weighted F1, the model selection metric."""
    ranked = metrics.rank_by_weighted_f1(
        metrics.model_measures(_class_counts(spark, data_dir))
    )
    return ranked.select("model", "n_rows", "weighted_f1", "model_rank")


WEIGHTED_F1_RANKING_SQL = f"""WITH {sql.classification_metrics()}
SELECT model, n_rows, weighted_f1, row_number() OVER (ORDER BY round(weighted_f1, 9) DESC, model) AS model_rank
FROM measures"""


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's root mean squared error between prediction and numeric label."""
    return metrics.rmse(read_table(spark, data_dir, "predictions"))


PREDICTION_RMSE_SQL = f"""WITH {sql.classification_metrics()}
SELECT model, count(*) AS n_rows, sqrt(sum(pow(prediction - label, 2)) / count(*)) AS rmse
FROM usable GROUP BY model"""


def roc_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ROC points of every model and official class from hard predictions."""
    labels = inputs.load_official_labels(spark, data_dir)
    curves = roc.curves_from_counts(_class_counts(spark, data_dir), labels)
    return labels.decode(curves, "class_no", "category").select(*_NAMED_POINT)


ROC_FROM_PREDICTIONS_SQL = f"""WITH {sql.classification_metrics()},
scores AS (
    SELECT model, listed.label AS class_no, (prediction = listed.label)::DOUBLE AS score,
           usable.label = listed.label AS positive
    FROM usable, category_list listed), {sql.ROC_CURVES}
SELECT model, class_no, point_no, category, fpr, tpr FROM curves JOIN category_list ON label = class_no"""


def roc_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ROC curve of every model and class from raw margins."""
    return roc.curves_from_scores(read_table(spark, data_dir, "class_scores"))


ROC_FROM_SCORES_SQL = f"WITH {_SCORES}, {sql.ROC_CURVES} FROM curves"


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the ROC curve (AUC) for each model and class."""
    return roc.areas(read_table(spark, data_dir, "class_scores"))


ROC_AREA_SQL = f"""WITH {_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, class_no ORDER BY score)
              + (count(*) OVER (PARTITION BY model, class_no, score) - 1) / 2 AS mid_rank
    FROM scores)
SELECT model, class_no, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
       / nullif(n_positive * n_negative, 0) AS area
FROM ranked GROUP BY model, class_no"""


def roc_thinned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample each ROC curve to at most 100 points, export the curves for plotting, and read them back."""
    path = inputs.get_output_store(spark, output, "roc_thinned").path("roc")
    curves = roc.thinned(roc_from_scores(spark, data_dir))
    write_roc(curves, inputs.load_official_labels(spark, data_dir), path, numbered=True)
    return read_roc(spark, path).select(*_NAMED_POINT)


def _class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_counts(read_table(spark, data_dir, "predictions"))
