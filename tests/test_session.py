from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from newsloom.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint_with_metrics,
    run_concurrently,
    new_shared_path,
    get_shared_dir,
)


def stub_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert (checkpointed_df.count(), metrics) == (5, {"total": 10})
    assert Path(new_shared_path(spark, "job")).parent == checkpoint_dir


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(stub_session_without_checkpoint_dir("yarn"))


def test_local_session_falls_back_to_temp_dir():
    assert Path(
        get_shared_dir(stub_session_without_checkpoint_dir("local[2]"))
    ).is_dir()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
