"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from newsloom.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly".split(),
    "de": "ch ein sch ung ver ge zu ü ß keit pf ie ä".split(),
    "es": "ción que os ado ñ rr ll í mente ja ez bo ue".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc_key text_hash node bucket first cuts left copy_no score start window ids queue".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic text that varies by seed."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long text, and duplicate rows and ids."""
    return [
        (901, None, "en", "a"),
        (902, "", None, "a"),
        (903, " \t\n ", "en", None),
        (904, "12 + 3 = 15 !?", "de", "b"),
        (905, generate_text(905, 60_000), "en", "b"),
        (906, "x" * 3000, None, "b"),
        (907, "Ünï ΣΑΣ 漢字 🙂 it's  a\n\nb \r\n<|endoftext|> c\x00d\x1ce", "de", "c"),
        (908, generate_text(908, 70), "en", "a"),
        (908, generate_text(908, 70), "en", "a"),
        (908, generate_text(909, 70), "en", "c"),
        (None, generate_text(910, 70), "en", "a"),
        (None, None, None, None),
        (-5, "one", "en", "a"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build documents from ``(id, text[, lang[, source]])`` rows, adding columns that collide with internal names."""
    padded_rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    documents = create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    return documents.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(n_partitions)


def reference_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for left, right in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (left, right)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(nodes): min(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }
    return {node: min_nodes[id(nodes)] for node, nodes in components.items()}
