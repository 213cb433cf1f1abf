"""Helpers that build small tables and compare results."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.operators.vectors import Vectors
from newsloom.session import create_small_dataframe
from newsloom.sources.tables import SCHEMAS


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def write_rows(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Create a DataFrame of raw lines from a single input file."""
    rows = [(line_id, "input.tsv", line) for line_id, line in enumerate(lines)]
    return create_small_dataframe(spark, rows, SCHEMAS["prediction_lines"])


def to_sparse_rows(matrix: np.ndarray, labels: Sequence[int | None]) -> list[tuple]:
    """Convert matrix rows to sparse labelled points keyed by row index."""
    return [
        (
            point_id,
            label,
            np.flatnonzero(row).tolist(),
            row[row != 0].astype(float).tolist(),
        )
        for point_id, (row, label) in enumerate(zip(matrix, labels))
    ]


def make_vectors(
    spark: SparkSession, matrix: np.ndarray, labels: Sequence[int]
) -> Vectors:
    """Create labelled ``Vectors`` from the rows of a matrix."""
    df = create_small_dataframe(
        spark, to_sparse_rows(matrix, labels), SCHEMAS["labelled_points"]
    )
    return Vectors(df.repartition(3), "point_id", matrix.shape[1])


def flaky(frame: DataFrame) -> DataFrame:
    """Return the same rows from tasks that fail once after emitting their output, then reorder it on retry."""

    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise ConnectionError("a failure made up for the test")
        for batch in batches:
            yield batch[::-1]

    return frame.repartition(2).mapInArrow(fail_once, frame.schema)


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, frame.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(frame: DataFrame, column: str, key: str = "point_id") -> np.ndarray:
    """Collect one column as a NumPy array ordered by ``key``."""
    return np.array([value for _, value in collect_rows(frame, key, column)])


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a report's part files in filename order."""
    return [
        line
        for part in sorted(report_dir.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def read_report_records(report_dir: Path) -> list[dict]:
    """Read the records of a JSON Lines report."""
    return [json.loads(line) for line in read_report_lines(report_dir)]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing a 1e-9 float tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    exact_cols = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    float_cols = {
        name: column for name, column in columns.items() if name not in exact_cols
    }
    rounded_cols = {
        f"roughly {name}": pc.add(column, 1e-3).cast(pa.float32(), safe=False)
        for name, column in float_cols.items()
    }
    sort_keys = pa.table(exact_cols | rounded_cols | float_cols)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
