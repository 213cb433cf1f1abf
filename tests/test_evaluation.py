from __future__ import annotations

import math

import numpy as np
import pytest
from newsloom.queries import evaluation
from tests.tables import write_tables, read_report_records

PREDICTION_SCHEMA = "model string, label double, prediction double"
SCORE_SCHEMA = "model string, class_no long, label long, score double"


def distances_to_polyline(points, vertices):
    starts = vertices[:-1]
    segments = np.diff(vertices, axis=0)
    offsets = points[:, None] - starts
    projection_fractions = (
        (offsets * segments).sum(axis=2) / (segments**2).sum(axis=1)
    ).clip(0, 1)
    return np.linalg.norm(
        offsets - projection_fractions[..., None] * segments, axis=2
    ).min(axis=1)


@pytest.mark.parametrize("query", [evaluation.roc_from_scores, evaluation.roc_area])
def test_roc_queries_scan_scores_once(spark, tiny_data, capsys, query):
    result = query(spark, tiny_data)
    result.collect()
    result.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan")
    assert final_plan.count("FileScan") == 1


@pytest.fixture
def long_curves(spark, tmp_path):
    rng = np.random.default_rng(1)
    scores = [
        (n, model, 1, label, label * class_separation + rng.normal() if n % 4 else 0.0)
        for model, class_separation in [("blind", 0), ("good", 3), ("wrong", -9)]
        for n, label in enumerate(rng.integers(0, 2, 2000))
    ]
    return write_tables(tmp_path, class_scores=scores, category_list=[("Sport", 1)])


@pytest.mark.parametrize("data", ["long_curves", "awkward_data"])
def test_downsampled_roc_curves_approximate_full_curves(spark, request, data):
    data_dir = request.getfixturevalue(data)
    full_curves, downsampled_curves = (
        query(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby(["model", "class_no"])
        for query in (evaluation.roc_from_scores, evaluation.roc_thinned)
    )
    assert downsampled_curves.groups.keys() == full_curves.groups.keys()
    for curve_key, rows in downsampled_curves:
        sampled_points = rows[["fpr", "tpr"]].to_numpy()
        all_points = full_curves.get_group(curve_key)[["fpr", "tpr"]].to_numpy()
        assert rows.point_no.tolist() == list(range(len(sampled_points)))
        assert len(sampled_points) <= 100
        assert sampled_points[[0, -1]].tolist() == [[0, 0], [1, 1]]
        assert (np.diff(sampled_points, axis=0) >= 0).all()
        assert set(map(tuple, sampled_points)) <= set(map(tuple, all_points))
        assert distances_to_polyline(all_points, sampled_points).max() <= 0.015


def test_roc_export_sorts_by_class_and_uses_null_names_for_unknown_classes(
    spark, awkward_data, tmp_path
):
    evaluation.roc_thinned(spark, awkward_data, str(tmp_path))
    records = {
        record["desc"]: record["roc"]
        for record in read_report_records(tmp_path / "roc")
    }
    assert records.keys() == {"a", "A"}
    classes = [(curve["class_no"], curve["name"]) for curve in records["a"]]
    assert classes == [(0, 'Café "talk"'), (1, "Politics"), (30, None)]
