"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns, including any extra ones. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.language import fit_language_model, filter_by_language_score
from newsloom.llm.queries import build_packed_pieces
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.llm.substrings import remove_repeats
from newsloom.llm.workspace import Workspace
from newsloom.sources.tables import repartition_small_source, table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and keep the documents it classifies confidently.

    Documents whose text is null or has no letters are dropped. Documents with a null ``lang`` are scored on their text
    like any other. If no document has a ``lang``, all remaining documents are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each near-duplicate group. Null ids sort last."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings that also occur in a document with a smaller id. Drop documents that lose every word."""
    return remove_repeats(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces packed into 2,048-token sequences.

    Rows with a null source share one queue. Null texts are treated as empty.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", merge_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = repartition_small_source(spark.read.parquet(table_path(sf_dir, "documents")))
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(packing_stage(spark, docs, sf_dir))
