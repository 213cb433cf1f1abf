"""Cross-validated tuning of a text classifier's hash width, starting from raw article files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from newsloom.operators.labels import Labels
from newsloom.operators.metrics import with_held_out_rmse
from newsloom.operators.sampling import assign_fold, is_held_out
from newsloom.operators.text_classifier import (
    CANDIDATE_WIDTHS,
    TextClassifier,
    cross_validate,
    words,
)
from newsloom.session import checkpoint, run_concurrently
from newsloom.sources.articles import filter_labelled, parse_articles
from newsloom.sources.store import Store

logger = logging.getLogger(__name__)


def tune_text_classifier(
    lines: DataFrame,
    stop_words: DataFrame | None,
    output: str,
    widths: Sequence[int] = CANDIDATE_WIDTHS,
    n_folds: int = 2,
    view_name: str = "labelled_articles",
) -> DataFrame:
    """Select the best hash width on a 70% training split, refit on that split, and score every labelled line.

    Registers the parsed, labelled articles as the temp view ``view_name``. Stores the ``rejected`` lines, the
    ``predictions`` and a ``preview`` of one held-out row. Each prediction includes the selected ``width`` and
    the held-out ``rmse``.
    """
    store = Store(lines.sparkSession, output)
    articles, rejected = parse_articles(lines)
    articles = filter_labelled(articles)
    articles.selectExpr(
        "article_id AS id", "title", "text", "category AS label"
    ).createOrReplaceTempView(view_name)
    tokenized = words(articles.drop("title"), stop_words, "line_id").withColumn(
        "held_out", is_held_out("article_id")
    )
    corpus, _ = run_concurrently(
        store.spark,
        lambda: checkpoint(tokenized),
        lambda: store.save("rejected", rejected),
    )

    labels = Labels.fit(corpus)
    corpus = labels.encode(corpus)
    training = corpus.where("not held_out").select(
        "label", assign_fold("article_id", n_folds).alias("fold"), "tokens"
    )
    cv_result = cross_validate(training, n_folds, widths)
    logger.info("mean weighted F1 by hash width: %s", cv_result.mean_f1)
    model = TextClassifier.fit(training, cv_result.best_width)

    def save_and_log_preview() -> None:
        preview = store.keep(
            "preview", labels.decode(model.preview(corpus.where("held_out"), "line_id"))
        )
        logger.info("a held-out article: %s", preview.first())

    def predict_and_save() -> DataFrame:
        predictions = with_held_out_rmse(labels.decode(model.predict(corpus)))
        return store.keep(
            "predictions",
            predictions.withColumn("width", lit(model.width).cast("long")),
        )

    return run_concurrently(store.spark, predict_and_save, save_and_log_preview)[0]
