"""Clusters of similar words ("bags") that reduce any vocabulary to a few dozen features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    explode,
    lit,
)

from newsloom.operators.lookup import Lookup, estimate_row_bytes
from newsloom.operators.similarity import (
    TILE_SIDE,
    SearchableWords,
    neighbours_of_few,
    build_synonym_queries,
    filter_synonyms,
)
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.vectors import Vectors
from newsloom.session import checkpoint, checkpoint_with_metrics

_TRIES_PER_BAG = 5


@dataclass(frozen=True)
class WordBags:
    """Bag assignments. ``table`` maps each ``term`` to a ``bag_id`` below ``size`` and that bag's ``seed_term``."""

    table: DataFrame
    size: int
    n_bytes: int

    @classmethod
    def fit(
        cls,
        word_vectors: DataFrame,
        max_bags: int = 100,
        min_size: int = 100,
        n_neighbours: int = 1000,
        threshold: float = 1.0,
    ) -> WordBags:
        """Build up to ``max_bags`` bags, evaluating words as candidate seeds in code point order.

        A seed forms a bag with the synonyms (see ``find_synonyms``) that sort after it, if there are at least
        ``min_size`` of them. A word in several bags is assigned to the last one. Seeds are independent, so they
        are evaluated in batches.
        """
        words = SearchableWords.of(word_vectors)
        seeds = []
        batches = []
        for pairs in _iter_synonym_pages(
            words.rows, _TRIES_PER_BAG * max_bags, n_neighbours, threshold
        ):
            forward_pairs = pairs.where("neighbour_no > word_no")
            bags = forward_pairs.groupBy(col("word_no").alias("seed_no")).agg(
                collect_list("neighbour_no").alias("words")
            )
            valid_bags = (
                bags.where(F.size("words") >= min_size)
                .orderBy("seed_no")
                .limit(max_bags - len(seeds))
            )
            batches.append(checkpoint(valid_bags))
            seeds += sorted(seed for (seed,) in batches[-1].select("seed_no").collect())
            if len(seeds) == max_bags:
                break

        members = reduce(DataFrame.union, batches).select(
            explode(array_append("words", col("seed_no"))).alias("word_no"), "seed_no"
        )
        bag_id = array_position(lit(seeds).cast("array<long>"), F.max("seed_no")) - 1
        assignments = members.groupBy("word_no").agg(
            bag_id.alias("bag_id"), F.max("seed_no").alias("seed_no")
        )
        assignments = words.named(
            assignments, term="word_no", seed_term="seed_no"
        ).select("term", "bag_id", "seed_term")
        assignments, metrics = checkpoint_with_metrics(
            assignments, n_bytes=F.sum(estimate_row_bytes(assignments))
        )
        return cls(assignments, len(seeds), metrics["n_bytes"])

    @property
    def lookup(self) -> Lookup:
        """The bag assignments as a lookup table keyed by ``term``."""
        return Lookup(self.table, "term", self.n_bytes)

    def vectors(self, corpus: DataFrame, key: str) -> Vectors:
        """Return each document's token counts per bag. Tokens without a bag are dropped."""
        return Vectorizer.of(self.lookup, "bag_id", self.size).apply(corpus, key)


def _iter_synonym_pages(
    words: DataFrame, initial_page_size: int, k: int, threshold: float
) -> Iterator[DataFrame]:
    """Yield a DataFrame of synonym pairs for each page of words, in code point order.

    Each page costs one scan. The page size doubles each time, which limits wasted work beyond the last seed needed.
    """
    page_size = min(max(initial_page_size, 1), TILE_SIDE)
    last_word_no = -1
    while True:
        remaining = build_synonym_queries(words, threshold).where(
            col("word_no") > last_word_no
        )
        page = remaining.orderBy("word_no").limit(page_size).toArrow()
        yield filter_synonyms(neighbours_of_few(words, page, k), threshold)
        if page.num_rows < page_size:
            return
        page_size = min(2 * page_size, TILE_SIDE)
        last_word_no = max(page["word_no"].to_pylist())
