"""A versioned vocabulary that is updated incrementally per delivery while keeping feature ids stable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.vocabulary import Vocabulary
from newsloom.sources import files
from newsloom.sources.store import Store


@dataclass(frozen=True)
class VocabularyHistory:
    """Vocabulary versions stored as ``version-<number>-<delivery id>`` under ``folder``. Single writer only.

    Each version is committed atomically with the delivery id in its name, so duplicate deliveries are detected
    and an interrupted write leaves no partial version visible.
    """

    spark: SparkSession
    folder: str

    def start(self, archive: DataFrame) -> Vocabulary:
        """Fit and store the initial version from the ``archive`` corpus, unless it already exists."""
        return self._store.stage(
            _version_name(0, "archive"), lambda: Vocabulary.fit(archive)
        )

    def current(self) -> Vocabulary:
        """Load the latest version."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"there is no vocabulary in {self.folder}")
        return self._store.load(versions[-1])

    def merge(self, delivery: DataFrame, delivery_id: str) -> Vocabulary:
        """Merge the ``delivery`` corpus without rescanning the archive. Idempotent per ``delivery_id``."""
        if "/" in delivery_id or ":" in delivery_id:
            raise ValueError(
                f"a delivery id must be usable as a folder name, got {delivery_id!r}"
            )
        versions = self._versions()
        if any(
            name == _version_name(version_no, delivery_id)
            for version_no, name in enumerate(versions)
        ):
            return self.current()
        return self._store.keep(
            _version_name(len(versions), delivery_id),
            self.current().merged_with(delivery),
        )

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.folder)

    def _versions(self) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, self.folder)
            if name.startswith("version-")
        ]


def _version_name(version_no: int, delivery_id: str) -> str:
    return f"version-{version_no:06d}-{delivery_id}"
