from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from newsloom.session import BROADCAST_BYTES_KEY, create_session, create_small_dataframe
from newsloom.sources.tables import SCHEMAS
from tests import samples
from tests.tables import setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        # Allow two attempts per task so tests can inject a failure into the first.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        # Tune for thousands of tiny jobs: small memory pages, a large code cache and C1-only JIT compilation.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn400m"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        # Use small Arrow batches so most tasks have to combine multiple batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("tests", spark_conf)
    yield session
    session.stop()


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def four_articles(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, samples.FOUR_ARTICLES, SCHEMAS["articles"])


@pytest.fixture
def tight_budget(spark: SparkSession) -> Iterator[None]:
    """Simulate large data by lowering the broadcast threshold to a few rows of any lookup table or model."""
    with setting(spark, BROADCAST_BYTES_KEY, 400):
        yield


@pytest.fixture(params=["broadcast", "joined"])
def any_budget(request: pytest.FixtureRequest) -> None:
    if request.param == "joined":
        request.getfixturevalue("tight_budget")
