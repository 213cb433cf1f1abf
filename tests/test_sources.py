"""Readers, writers and the store. The damaged lines in here are made up for the tests."""

from __future__ import annotations

import gzip
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import assert_true, col

from newsloom.errors import InvalidInputError
from newsloom.operators.bayes import BayesModel
from newsloom.operators.svm import train_svm
from newsloom.queries import evaluation, labelling, loading
from newsloom.session import create_small_dataframe
from newsloom.sources.articles import parse_articles, sample_labelled_lines
from newsloom.sources.lines import read_text_lines
from newsloom.sources.points import parse_points, points_to_vectors
from newsloom.sources.predictions import (
    parse_predictions,
    read_prediction_files,
    write_prediction_files,
)
from newsloom.sources.store import Store, fingerprint
from newsloom.sources.tables import read_table, repartition_small_source
from tests.tables import (
    make_lines_df,
    collect_rows,
    setting,
    make_vectors,
    write_tables,
    read_report_lines,
)


def test_line_ids_are_sequential_across_split_and_compressed_files(spark, tmp_path):
    lines_by_file = {
        "a+b c%.csv": [f"first {n}" for n in range(900)],
        "b.csv": ["", 'é\t"'],
        "c.csv.gz": ["zipped"],
    }
    for name, lines in lines_by_file.items():
        data = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 900):
        actual = collect_rows(read_text_lines(spark, str(tmp_path)))
    expected = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    assert actual == [(line_id, *row) for line_id, row in enumerate(expected)]


def test_files_with_same_name_are_distinguished_by_relative_path(spark, tmp_path):
    for name in ("my runs/a/p.tsv", "my runs/b c/p.tsv", "my runs/p.tsv"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("1\t1")

    def read_file_names(path):
        return [
            name
            for (name,) in collect_rows(
                read_text_lines(spark, f"{tmp_path}/my runs{path}"), "file_name"
            )
        ]

    assert read_file_names("/") == ["a/p.tsv", "b c/p.tsv", "p.tsv"]
    assert read_file_names("/*/p.tsv") == ["a/p.tsv", "b c/p.tsv"]
    assert read_file_names("/a/p.tsv") == ["p.tsv"]


def test_empty_file_returns_no_lines(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert read_text_lines(spark, str(tmp_path)).count() == 0


def test_samples_only_labelled_lines_and_assigns_unique_ids_to_duplicates(spark):
    labelled_lines = [f"{n}\ta\tb\tNews" for n in range(200)]
    other_lines = [*(f"{n}\ta\tb" for n in range(20)), "cut"]
    sample = collect_rows(
        sample_labelled_lines(make_lines_df(spark, labelled_lines + other_lines), 1.0),
        "line_id",
        "line",
    )
    line_counts = Counter(line for _, line in sample)
    assert len(dict(sample)) == len(sample)
    assert {line_counts[line] for line in other_lines} == {1}
    assert all(
        line == (labelled_lines + other_lines)[line_id]
        for line_id, line in sample
        if line_id >= 0
    )
    assert {line_counts[line] for line in labelled_lines} >= {0, 1, 2}


def test_parse_articles_classifies_lines_by_field_count(spark):
    lines = [
        "1\ta\tb\tNews",
        "02\ta\tb\t",
        "3\t\t\t News ",
        "4\ta",
        "",
        "x\ta\tb",
        "5\ta\tb\tc\td",
    ]
    articles_df, rejected_df = parse_articles(make_lines_df(spark, lines))
    assert collect_rows(articles_df.drop("line_id")) == [
        (1, "a", "b", "News"),
        (2, "a", "b", None),
        (3, "", "", " News "),
    ]
    assert collect_rows(rejected_df, "line_id", "n_fields", "reason") == [
        (3, 2, "field_count"),
        (4, 0, "field_count"),
        (5, 3, "bad_id"),
        (6, 5, "field_count"),
    ]


@pytest.mark.parametrize("query", [loading.validate_articles, loading.read_predictions])
def test_strict_loading_fails_only_on_invalid_lines(
    spark, awkward_data, tmp_path, query
):
    with pytest.raises(InvalidInputError, match="invalid"):
        query(spark, awkward_data, strict=True)
    valid_data_dir = write_tables(
        tmp_path,
        article_lines=[(0, "a", None, "1\ta\tb")],
        prediction_lines=[(0, "a", "1\t2")],
    )
    query(spark, valid_data_dir, strict=True).collect()


def test_parsed_articles_are_persisted_and_registered_as_view(
    spark, awkward_data, tmp_path
):
    parsed_rows = collect_rows(
        loading.read_articles(spark, awkward_data, str(tmp_path))
    )
    assert collect_rows(spark.table(loading.ARTICLE_VIEW)) == parsed_rows
    assert collect_rows(spark.read.parquet(str(tmp_path / "articles"))) == parsed_rows


def test_read_articles_accepts_text_files_instead_of_lines_table(spark, tmp_path):
    (tmp_path / "article_lines").mkdir()
    (tmp_path / "article_lines" / "train.csv").write_text("7\ttitle\ttext\tNews\n")
    assert collect_rows(loading.read_articles(spark, str(tmp_path))) == [
        (0, 7, "title", "text", "News")
    ]


def test_sparse_points_match_spark_libsvm_reader(spark, tmp_path):
    (tmp_path / "points.txt").write_text("# comment\n1 1:0.5  7:-2e3\n\n0\n-1 3:0\n")
    actual_df = points_to_vectors(
        parse_points(read_text_lines(spark, str(tmp_path))).strict()
    ).to_ml()
    expected_df = spark.read.format("libsvm").load(str(tmp_path))
    assert collect_rows(
        actual_df, "label", vector_to_array("features")
    ) == collect_rows(expected_df, "label", vector_to_array("features"))


def test_parse_predictions_supports_prediction_first_order(spark):
    pairs_df = parse_predictions(
        make_lines_df(spark, ["0.5\t2"]), label_first=False
    ).strict()
    assert collect_rows(pairs_df, "label", "prediction") == [(2.0, 0.5)]


def test_prediction_files_preserve_precision_and_model_names(spark, tmp_path):
    model_names = [
        "a b",
        "A B",
        'é"/\\=%+*',
        "007",
        "",
        "__HIVE_DEFAULT_PARTITION__",
        "..",
        "null",
        "é" * 300,
    ]
    rows = sorted(
        (name, 0.1 + 0.2, value)
        for name in model_names
        for value in (-1.2345678901234568e118, 5e-324, 5e-324)
    )
    write_prediction_files(
        create_small_dataframe(
            spark, rows, "model string, label double, prediction double"
        ),
        f"{tmp_path}/out",
    )
    assert collect_rows(read_prediction_files(spark, f"{tmp_path}/out")) == rows
    assert len(list(tmp_path.glob("out/pairs/folder=*"))) == len(model_names)
    (partition_dir,) = tmp_path.glob("out/pairs/folder=007-*")
    assert (
        min(read_report_lines(partition_dir))
        == "0.30000000000000004\t-1.2345678901234568E118"
    )


def test_category_reports_preserve_names_and_sort_by_descending_count(spark, tmp_path):
    categories = ['Letters: "yours"', " Padded ", "Sport", "Sport", None]
    data_dir = write_tables(
        tmp_path,
        articles=[(n, None, None, category) for n, category in enumerate(categories)],
    )
    labelling.category_counts(spark, data_dir, str(tmp_path))
    expected_lines = [
        "category\tcounts",
        "Sport\t2",
        " Padded \t1",
        'Letters: "yours"\t1',
    ]
    assert read_report_lines(tmp_path / "category_table") == expected_lines
    assert read_report_lines(tmp_path / "categories") == [
        "Sport: 2",
        " Padded : 1",
        'Letters: "yours": 1',
    ]


def test_quality_report_rounds_to_three_decimals_and_always_has_header(
    spark, empty_data, tmp_path
):
    prediction_rows = [
        (n, "three", *pair, None)
        for n, pair in enumerate([(2.0, 3.0), (1.0, 1.0), (2.0, 3.0)])
    ]
    evaluation.model_metrics(
        spark, write_tables(tmp_path, predictions=prediction_rows), f"{tmp_path}/some"
    )
    evaluation.model_metrics(spark, empty_data, f"{tmp_path}/none")
    header, row = read_report_lines(tmp_path / "some" / "quality")
    assert row.split("\t") == [
        "three",
        "0.333",
        "0.333",
        "0.333",
        "0.0",
        "0.333",
        "0.333",
        "0.333",
        "0.333",
    ]
    assert header.startswith("label\tfMeasure\t")
    assert read_report_lines(tmp_path / "none" / "quality") == [header]


@pytest.mark.parametrize(
    "train",
    [partial(train_svm, classes=range(3)), partial(BayesModel.fit, n_classes=3)],
)
def test_reloaded_model_predictions_match_with_smaller_broadcast_budget(
    spark, tmp_path, request, train
):
    rng = np.random.default_rng(1)
    vectors = make_vectors(spark, rng.poisson(0.5, (20, 40)), rng.integers(0, 3, 20))
    store = Store(spark, str(tmp_path))
    model = train(vectors)
    store.save("model", model)
    expected = collect_rows(model.predict(vectors), "point_id", "prediction")
    request.getfixturevalue("tight_budget")
    assert (
        collect_rows(store.load("model").predict(vectors), "point_id", "prediction")
        == expected
    )


def test_store_writes_are_atomic_and_never_overwrite(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.save("numbers", spark.range(8).where(assert_true(col("id") < 7).isNull()))
    assert not store.has("numbers")
    assert store.stage("numbers", lambda: spark.range(2)).count() == 2
    assert store.stage("numbers", lambda: spark.range(5)).count() == 2
    with pytest.raises(FileExistsError):
        store.save("numbers", spark.range(5))


def test_fingerprint_ignores_row_order_but_not_duplicates(spark):
    def compute_fingerprint(*values):
        return fingerprint(
            create_small_dataframe(spark, [(value,) for value in values], "value long")
        )

    assert (
        compute_fingerprint(1, 1, 2)
        == compute_fingerprint(2, 1, 1)
        != compute_fingerprint(1, 2, 2)
    )


def test_skips_repartition_when_scan_is_already_balanced(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("newsloom.sources.tables._WORTH_CHECKING_BYTES", 0)
    n_cores = spark.sparkContext.defaultParallelism
    for n_files in {1, n_cores}:
        spark.range(200_000, numPartitions=n_files).write.parquet(
            f"{tmp_path}/{n_files}"
        )
        df = spark.read.parquet(f"{tmp_path}/{n_files}")
        assert (repartition_small_source(df) is df) == (2 * n_files >= n_cores)


def test_repartition_small_source_preserves_column_pruning_and_predicate_pushdown(
    spark, small_data, capsys
):
    articles_df = repartition_small_source(
        read_table(spark, small_data, "articles"), "article_id"
    )
    articles_df.where("category = 'Stage'").select("title").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(category,Stage)" in plan
    assert "text:string" not in plan
