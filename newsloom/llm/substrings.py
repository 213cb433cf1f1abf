"""Deduplicate long spans of text across documents, keeping each span only in the earliest document.

Near-duplicate paragraphs are clustered by MinHash LSH (``paragraphs``). Paragraph comparison misses a passage pasted
into a different paragraph, so exact duplicates are also detected at any offset (``passages``).
The search shuffles only hashes. Texts are shuffled once to verify collisions and once to remove the duplicate spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.functions.arrays import bind_once, evaluate_once
from newsloom.llm.documents import ROW_KEY, join_findings, select_keyed_texts, utf8
from newsloom.llm.paragraphs import LSHConfig, ParagraphSearch
from newsloom.llm.passages import PassageSearch
from newsloom.llm.workspace import Workspace, compact_partitions


def find_repeats(
    documents: DataFrame, min_words: int = 50, banding: LSHConfig = LSHConfig()
) -> DataFrame:
    """Return the row key and the spans to remove (``cuts``) for each document that repeats text from earlier ones.

    Words are split on whitespace and compared case-insensitively. A cut is a maximal run of repeated words, stored as a
    struct of its zero-based ``first`` word index and its ``n_words``. A word is repeated if it is in a line of any
    length whose cluster of similar lines includes a document with a smaller id, or in any window of ``min_words`` words
    that also occurs in such a document. A run is removed if it repeats at least ``min_words`` words, so an isolated
    short line is kept; a line's count is capped at the length of the longest earlier line in its cluster.

    A block of short lines that is similar to earlier text as a whole is also removed. If the range from its first to
    its last repeated word spans ``min_words``, only that range is removed, which preserves a new heading; otherwise the
    whole block is. Text that repeats only within one document, or under one id, is kept.
    """
    texts = select_keyed_texts(documents)
    span = struct("first", "n_words")
    with Workspace(documents.sparkSession, "repeats") as workspace:
        searches = {
            "paragraphs": ParagraphSearch(texts, min_words, banding, workspace),
            "passages": PassageSearch(texts, min_words, workspace),
        }
        requests = DataFrame.union(
            *(
                s.requests.withColumn("search", lit(name))
                for name, s in searches.items()
            )
        )
        requests = requests.groupBy(*ROW_KEY).agg(
            *(
                collect_set(when(col("search") == name, span)).alias(name)
                for name in searches
            )
        )
        candidates = workspace.table(
            texts.join(requests.hint("shuffle_hash"), ROW_KEY).dropDuplicates(ROW_KEY)
        )
        paragraphs, passages = [
            search.repeats(
                candidates.where(size(name) > 0).select(
                    *ROW_KEY, "text", col(name).alias("stretches")
                )
            )
            for name, search in searches.items()
        ]
        passages = passages.withColumns(
            {"n_repeated": col("n_words"), "is_block": lit(False)}
        )
        return workspace.result(
            compact_partitions(_cuts(paragraphs.unionByName(passages), min_words))
        )


def report_repeats(
    documents: DataFrame, min_words: int = 50, banding: LSHConfig = LSHConfig()
) -> DataFrame:
    """Return ``doc_id``, ``has_repeats``, the ``removed_words`` count and the remaining ``text`` for every row.

    A removed span is replaced with a newline if it contained one, and with a space otherwise. Texts without repeats,
    including null and empty ones, are returned unchanged, and a text with every word removed becomes empty. Duplicate
    rows get identical results, null ids sort last, and empty input returns no rows.
    """
    removed_words = aggregate(
        "cuts.n_words", lit(0).cast("long"), lambda total, n_words: total + n_words
    )
    return join_findings(documents, find_repeats(documents, min_words, banding)).select(
        "row.doc_id",
        col("cuts").isNotNull().alias("has_repeats"),
        coalesce(removed_words, lit(0)).alias("removed_words"),
        _remaining_text().alias("text"),
    )


def remove_repeats(
    documents: DataFrame, min_words: int = 50, banding: LSHConfig = LSHConfig()
) -> DataFrame:
    """Remove repeated spans from each text as in ``report_repeats``, and update ``n_chars`` if that column exists.

    A row is dropped only if all of its words are removed.
    """
    rows = join_findings(documents, find_repeats(documents, min_words, banding))
    rows = rows.withColumn("left", evaluate_once(_remaining_text())).where(
        "cuts IS NULL OR left != ''"
    )
    updated = col("row").withField("text", col("left"))
    if "n_chars" in documents.columns:
        updated = updated.withField(
            "n_chars", F.length("left").cast(documents.schema["n_chars"].dataType)
        )
    return rows.select(
        when(col("cuts").isNull(), col("row")).otherwise(updated).alias("row")
    ).select("row.*")


def _cuts(repeats: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's repeated spans into runs, and keep the runs with at least ``min_words`` repeated words."""
    span = struct("first", "n_words", "n_repeated")
    spans_by_doc = repeats.where(
        ~col("is_block") | (col("n_repeated") >= min_words)
    ).groupBy(*ROW_KEY)
    spans_by_doc = spans_by_doc.agg(
        bind_once(
            sort_array(collect_set(when(~col("is_block"), span))), _merge_spans
        ).alias("runs"),
        collect_set(when(col("is_block"), span)).alias("blocks"),
    )
    blocks = transform(
        "blocks", lambda block: _trim_block(block, col("runs"), min_words)
    )
    runs = bind_once(sort_array(concat("runs", blocks)), _merge_spans)
    long_runs = F.filter(runs, lambda run: run["n_repeated"] >= min_words)
    cuts = transform(long_runs, lambda run: run.dropFields("n_repeated"))
    return spans_by_doc.select(*ROW_KEY, evaluate_once(cuts).alias("cuts")).where(
        size("cuts") > 0
    )


def _trim_block(block: Column, runs: Column, min_words: int) -> Column:
    """Trim a block to the extent of its overlapping or adjacent ``runs``, unless fewer than ``min_words`` remain."""
    overlapping = F.filter(
        runs, lambda run: (run["first"] <= _end(block)) & (_end(run) >= block["first"])
    )
    start = greatest(block["first"], array_min(overlapping["first"]))
    n_words = least(_end(block), array_max(transform(overlapping, _end))) - start
    return when(
        n_words >= min_words,
        block.withField("first", start).withField("n_words", n_words),
    ).otherwise(block)


def _end(stretch: Column) -> Column:
    return stretch["first"] + stretch["n_words"]


def _merge_spans(stretches: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array, summing their ``n_repeated``."""

    def merge_span(acc: Column, stretch: Column) -> Column:
        last = acc["last"]
        length = greatest(
            last["n_words"], stretch["first"] + stretch["n_words"] - last["first"]
        )
        with_new_run = struct(flush_last_run(acc).alias("cuts"), stretch.alias("last"))
        can_merge = stretch["first"] <= last["first"] + last["n_words"]
        merged = last.withField("n_words", length).withField(
            "n_repeated", last["n_repeated"] + stretch["n_repeated"]
        )
        return when(can_merge, acc.withField("last", merged)).otherwise(with_new_run)

    def flush_last_run(acc: Column) -> Column:
        return array_append(acc["cuts"], acc["last"])

    span_type = "struct<first: long, n_words: long, n_repeated: long>"
    initial_span = get(stretches, 0).withField("n_repeated", lit(0))
    initial_acc = struct(array(), initial_span).cast(
        f"struct<cuts: array<{span_type}>, last: {span_type}>"
    )
    return array_compact(aggregate(stretches, initial_acc, merge_span, flush_last_run))


def _remaining_text() -> Column:
    def apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), cuts.to_pylist())
        return pa.array(
            [
                cuts and _remove_spans(text.decode(errors="replace"), cuts)
                for text, cuts in rows
            ],
            pa.string(),
        )

    affected_text = when(col("cuts").isNotNull(), utf8("row.text"))
    return coalesce(arrow_udf(apply_cuts, "string")(affected_text, "cuts"), "row.text")


def _remove_spans(text: str, spans: Iterable[dict[str, int]]) -> str:
    parts = re.split(r"(\S+)", text)
    for span in spans:
        start = 2 * span["first"]
        stop = 2 * (span["first"] + span["n_words"]) + 1
        separator = "\n" if "\n" in "".join(parts[start:stop:2]) else " "
        parts[start:stop] = [separator if start > 0 and stop < len(parts) else ""] + [
            ""
        ] * (stop - start - 1)
    return "".join(parts)
