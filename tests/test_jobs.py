"""End-to-end tests for the command-line jobs on text file inputs."""

from __future__ import annotations

from collections import Counter

import pytest
from newsloom.plans import classification
from newsloom.sources.store import Store
from tests.samples import make_article_lines, make_topic_lines
from tests.tables import make_lines_df, collect_rows, read_report_lines

LINES = make_article_lines(120)
CATEGORIES = Counter(
    line.split("\t")[3] for line in LINES[:-1] if not line.endswith("\t")
)
CLASS_ORDER = sorted(CATEGORIES, key=lambda name: (-CATEGORIES[name], name))


def predicted_categories(output_dir):
    rows = [
        line.split("\t")
        for line in read_report_lines(output_dir / "predicted_categories")
    ]
    assert rows[0] == ["ID", "Predicted Category"]
    return sorted(
        (int(article_id), category)
        for article_id, category in rows
        if article_id != "ID"
    )


@pytest.fixture(scope="module")
def raw_files(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    (raw_dir / "first.csv").write_text("\n".join(LINES[:50]), "utf-8")
    (raw_dir / "second.csv").write_text("\n".join(LINES[50:]), "utf-8")
    return raw_dir


def test_svm_classifies_accurately_with_learned_word_bags(spark, tmp_path):
    result = classification.classify_with_word_bags(
        make_lines_df(spark, make_topic_lines()), str(tmp_path)
    ).toPandas()
    bag_terms = {
        term
        for (term,) in collect_rows(
            Store(spark, str(tmp_path)).load("word_bags").table, "term"
        )
    }
    expected = [
        sum(word in bag_terms for word in line.split("\t")[2].split())
        for line in make_topic_lines()
    ]
    assert result.sort_values("line_id").n_bag_tokens.tolist() == expected
    assert result.n_bags.min() > 0
    held_out = result[result.held_out & (result.n_bag_tokens > 0)]
    assert (held_out.category == held_out.predicted_category).mean() > 0.9
