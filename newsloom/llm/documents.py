"""Row keys for joining per-document results back to the input DataFrame.

Operators read only ``doc_id`` and ``text`` (packing also reads ``source``), so other columns may have any name. The
join key is the document id plus a hash of the text. Rows with the same id but different texts therefore get separate
results, while duplicate rows get identical ones. A null id is treated as the largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

ROW_KEY = ["doc_key", "text_hash"]
ROW_KEY_SCHEMA = "doc_key long, text_hash long"
NO_ID = 2**63 - 1


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_key(id_column: str = "doc_id") -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    doc_key = coalesce(col(id_column).cast("long"), lit(NO_ID))
    return [doc_key.alias("doc_key"), xxhash64("text").alias("text_hash")]


def select_keyed_texts(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the row key and ``text`` as UTF-8 bytes."""
    return documents.select(*row_key(id_column), utf8("text").alias("text"))


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``findings`` on the row key, nesting the document columns in a ``row`` struct to avoid name collisions.

    Findings grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    """
    return documents.select(*row_key(), struct("*").alias("row")).join(
        findings.hint("shuffle_hash"), ROW_KEY, how
    )
