from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.queries import streams
from newsloom.session import create_small_dataframe
from newsloom.sources.lines import stream_text_lines
from newsloom.sources.tables import SCHEMAS
from newsloom.streaming.backfill import run_available_now
from newsloom.streaming.batch_table import AppendTable, UpsertTable, TotalsTable
from newsloom.streaming.ingest import ingest_articles, read_ingested_tables
from newsloom.streaming.monitoring import daily_measures, monitor_models
from tests.samples import FOUR_ARTICLES, LATE_EVENING, MIDNIGHT, edge_case_tables
from tests.tables import (
    assert_tables_equal,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_wordclouds, streams.STREAM_WORDCLOUDS_SQL),
        (streams.stream_classify_articles, streams.STREAM_CLASSIFY_ARTICLES_SQL),
        (streams.stream_daily_clusters, streams.STREAM_DAILY_CLUSTERS_SQL),
        (streams.stream_daily_metrics, streams.STREAM_DAILY_METRICS_SQL),
    ],
    ids=["wordclouds", "classify", "clusters", "metrics"],
)
def test_output_is_exactly_once_after_crash_between_write_and_commit(
    spark, awkward_data, tmp_path, monkeypatch, query, statement
):
    original_add = AppendTable.add

    def add_and_crash(table, batch_id, batch_df):
        original_add(table, batch_id, batch_df)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "add", add_and_crash)
        query(spark, awkward_data, str(tmp_path))
    assert_tables_equal(
        query(spark, awkward_data, str(tmp_path)).toArrow(),
        run_sql(statement, awkward_data),
    )


def test_source_directory_is_streamed_without_copying(spark, tmp_path):
    (tmp_path / "articles.parquet").mkdir()
    for n, article in enumerate(FOUR_ARTICLES):
        write_rows(
            tmp_path / "articles.parquet" / f"{n}.parquet", "articles", [article]
        )
    wordclouds_df = streams.stream_wordclouds(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_tables_equal(
        wordclouds_df.toArrow(), run_sql(streams.STREAM_WORDCLOUDS_SQL, tmp_path)
    )
    assert len(list(tmp_path.glob("out/counts/batch-*"))) > 1
    assert not (tmp_path / "out" / "source").exists()


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_ingest_articles", "article_lines"),
        ("stream_wordclouds", "articles"),
        ("stream_classify_articles", "incoming_articles"),
        ("stream_daily_clusters", "incoming_articles"),
        ("stream_daily_metrics", "predictions"),
    ],
)
def test_incremental_runs_match_batch_result(spark, tmp_path, name, source):
    tables = edge_case_tables()
    source_dir = tmp_path / f"{source}.parquet"
    rows = tables.pop(source)
    write_tables(tmp_path, **tables)
    source_dir.mkdir()
    for new_file_ids in ([0], [1], [2, 3]):
        for n in new_file_ids:
            write_rows(source_dir / f"{n}.parquet", source, rows[n::4])
        result_df = getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "out"))
        assert_tables_equal(
            result_df.toArrow(),
            run_sql(getattr(streams, f"{name.upper()}_SQL"), tmp_path),
        )


@pytest.mark.parametrize("changed", ["articles", "incoming_articles"])
def test_rejects_output_reuse_after_archive_or_source_file_is_replaced(
    spark, tmp_path, changed
):
    tables = edge_case_tables()
    streams.stream_daily_clusters(
        spark, write_tables(tmp_path, **tables), str(tmp_path / "out")
    )
    write_tables(tmp_path, **{changed: tables[changed][:5]})
    with pytest.raises(ValueError, match="another run"):
        streams.stream_daily_clusters(spark, str(tmp_path), str(tmp_path / "out"))


def test_ingestion_reads_new_text_files_and_replays_batches_idempotently(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The second line is deliberately malformed.
    (input_dir / "first.csv").write_text("1\tA title\tand text\tNews\n cut\t\n")
    run_available_now(
        ingest_articles(stream_text_lines(spark, str(input_dir)), output_dir)
    )
    for commit_file in (tmp_path / "out" / "progress" / "commits").iterdir():
        commit_file.unlink()
    (input_dir / "second.csv").write_text("2\tLater\tstory\n")
    run_available_now(
        ingest_articles(stream_text_lines(spark, str(input_dir)), output_dir)
    )

    labelled_df, unlabelled_df, rejected_df = read_ingested_tables(spark, output_dir)
    assert collect_rows(labelled_df, "article_id", "category", "tokens") == [
        (1, "News", ["title", "and", "text"])
    ]
    assert collect_rows(unlabelled_df, "file_name", "tokens") == [
        ("second.csv", ["later", "story"])
    ]
    assert collect_rows(rejected_df, "reason", "line") == [("field_count", " cut\t")]


def test_late_arriving_row_updates_only_its_own_day(spark, tmp_path):
    def process_predictions(file_name, *rows):
        write_rows(tmp_path / "log" / file_name, "predictions", rows)
        prediction_stream = spark.readStream.schema(SCHEMAS["predictions"]).parquet(
            str(tmp_path / "log")
        )
        run_available_now(monitor_models(prediction_stream, str(tmp_path)))
        return collect_rows(
            daily_measures(spark, str(tmp_path)), "scored_day", "n_rows", "accuracy"
        )

    (tmp_path / "log").mkdir()
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    initial_metrics = process_predictions(
        "a.parquet", (1, "m", 0.0, 0.0, LATE_EVENING), (2, "m", 0.0, 1.0, MIDNIGHT)
    )
    assert initial_metrics == [(first_day, 1, 1.0), (second_day, 1, 0.0)]
    assert process_predictions("b.parquet", (3, "m", 1.0, 0.0, LATE_EVENING)) == [
        (first_day, 2, 0.5),
        (second_day, 1, 0.0),
    ]
    assert (
        spark.read.parquet(str(max((tmp_path / "daily_measures").iterdir()))).count()
        == 1
    )


@pytest.mark.parametrize(
    ("kind", "expected"), [(TotalsTable, 0 + 1 + 2 + 3 + 4), (UpsertTable, 4)]
)
def test_snapshots_limit_directories_scanned_on_read(spark, tmp_path, kind, expected):
    schema = "key string, batch_id long"
    table = kind(spark, str(tmp_path), schema, ("key",), snapshot_every=2)
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.add(
            batch_id,
            create_small_dataframe(
                spark, [(None, batch_id), (f"only {batch_id}", batch_id)], schema
            ),
        )
    assert collect_rows(table.read()) == [
        (None, expected),
        *((f"only {n}", n) for n in range(5)),
    ]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2
