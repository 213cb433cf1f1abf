"""An artifact store for named tables, feature sets and models shared between jobs.

Each entry is a directory of plain Parquet files. Its ``_properties.json`` records the entry type and any
non-tabular metadata, such as the vector dimension. Entries are written atomically and are immutable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from newsloom.operators.bayes import BayesModel
from newsloom.operators.kmeans import Centroids
from newsloom.operators.labels import Labels
from newsloom.operators.matrix import Matrix
from newsloom.operators.svm import SvmModel
from newsloom.operators.text_classifier import TextClassifier
from newsloom.operators.vectors import Vectors
from newsloom.operators.vocabulary import Vocabulary
from newsloom.operators.word_bags import WordBags
from newsloom.sources import files

Entry = TypeVar("Entry")

# Each type is a dataclass whose first field is a DataFrame or Matrix and whose other fields are small enough for JSON.
_ENTRY_TYPES = {
    entry_type.__name__: entry_type
    for entry_type in (
        Vectors,
        Labels,
        Vocabulary,
        WordBags,
        SvmModel,
        BayesModel,
        Centroids,
        TextClassifier,
    )
}
_PROPERTIES_FILE = "_properties.json"


@dataclass(frozen=True)
class Store:
    """An artifact store rooted at ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the entry or other output called ``name``."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry has been committed."""
        return files.exists(self.spark, self.path(name))

    def save(self, name: str, value: Any) -> None:
        """Write a new entry: a DataFrame, vectors, a vocabulary, a label mapping or a model."""
        df, properties = _serialize_entry(value)
        with files.publishing(self.spark, self.path(name)) as staging_path:
            df.write.parquet(staging_path)
            files.write_json(
                self.spark,
                f"{staging_path}/{_PROPERTIES_FILE}",
                properties | {"schema": df.schema.jsonValue()},
            )

    def load(self, name: str) -> Any:
        """Load an entry and deserialize it to its original type."""
        properties = files.read_json(
            self.spark, f"{self.path(name)}/{_PROPERTIES_FILE}"
        )
        df = self.spark.read.schema(StructType.fromJson(properties["schema"])).parquet(
            self.path(name)
        )
        return _deserialize_entry(df, properties)

    def keep(self, name: str, value: Entry) -> Entry:
        """Save a new entry and return it reloaded from storage."""
        self.save(name, value)
        return self.load(name)

    def stage(self, name: str, compute: Callable[[], Entry]) -> Entry:
        """Load the entry if a previous run committed it; otherwise compute, save and return it."""
        return self.load(name) if self.has(name) else self.keep(name, compute())

    def claim(self, run_config: dict[str, Any], name: str = "run") -> None:
        """Record the run's input and parameters, raising on a mismatch so another run's stages are never reused."""
        if not self.has(f"{name}.json"):
            with files.publishing(
                self.spark, self.path(f"{name}.json")
            ) as staging_path:
                files.write_json(self.spark, staging_path, run_config)
        saved_config = files.read_json(self.spark, self.path(f"{name}.json"))
        if saved_config != run_config:
            raise ValueError(
                f"{self.folder} belongs to another run: {saved_config}, not {run_config}"
            )


def fingerprint(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order. Requires one full scan."""
    n_rows, digest = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}x{int(digest or 0) % 2**64:016x}"


def _serialize_entry(value: Any) -> tuple[DataFrame, dict[str, Any]]:
    if isinstance(value, DataFrame):
        return value, {"kind": "DataFrame"}
    if type(value).__name__ not in _ENTRY_TYPES:
        raise TypeError(f"cannot store a {type(value).__name__}")
    data_field, *metadata_fields = (
        field.name for field in fields(value) if field.compare
    )
    metadata = {name: getattr(value, name) for name in metadata_fields}
    properties = {
        "kind": type(value).__name__,
        "values": {
            name: item
            for name, item in metadata.items()
            if not isinstance(item, np.ndarray)
        },
        "arrays": {
            name: item.tolist()
            for name, item in metadata.items()
            if isinstance(item, np.ndarray)
        },
    }
    data = getattr(value, data_field)
    if isinstance(data, Matrix):
        return data.rows(), properties | {"shape": [data.width, data.n_columns]}
    return data, properties


def _deserialize_entry(df: DataFrame, properties: dict[str, Any]) -> Any:
    if properties["kind"] == "DataFrame":
        return df
    data = Matrix.from_rows(df, *properties["shape"]) if "shape" in properties else df
    arrays = {name: np.array(items) for name, items in properties["arrays"].items()}
    entry = _ENTRY_TYPES[properties["kind"]](data, **properties["values"], **arrays)
    return entry.as_saved() if isinstance(entry, Vectors) else entry
