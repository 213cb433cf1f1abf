"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and benchmark items are canonicalized into templates, and their token windows are hashed and joined on the
hash. A document's windows that match one item at the same offset form an alignment. Its slots must be consistent:
slots with equal values in the item must be equal in the document, and slots with different values must differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from newsloom.llm.batches import (
    expand_ranges,
    build_keyed_batch,
    offsets_from_lengths,
    text_batches,
)
from newsloom.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
)
from newsloom.llm.hashing import SpanHashes, mix
from newsloom.llm.sharing import CachedBroadcast
from newsloom.llm.templates import Canonicalizer, Tokens
from newsloom.llm.words import Words, decode_texts
from newsloom.llm.workspace import Workspace
from newsloom.operators.blocks import matrix_to_lists
from newsloom.session import get_broadcast_budget

_WINDOW_SCHEMA = f"{ROW_KEY_SCHEMA}, window long, is_template boolean, position long, start long, end long, slots array<long>"
# Each window sets three bits in one Bloom filter word. These shifts extract the bit positions from its hash.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    Each window has ``window`` tokens. A shorter item forms a single window if it has at least ``shortest_item`` tokens.
    Items below that length never match, since they would occur by chance.

    If a window's fraction of literal (non-slot) tokens is below ``min_plain``, it is widened until it has as many
    literal tokens as a full window requires, or covers the whole item. A template with no literal tokens would match
    any list of values, so such an item matches only with its original values, and numbers in it that are separated by
    a single character count as one token.

    An alignment's consistency is 1 if its slot values map one-to-one, and decreases with each conflict.
    """

    window: int = 10
    shortest_item: int = 6
    min_plain: float = 0.6
    min_consistency: float = 0.8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find all consistent alignments between document ``text`` and ``benchmark`` items (``item_id``, ``text``).

    Returns the row key, ``item_id``, zero-based ``start`` and ``end`` character offsets, ``consistency``, and
    ``reparameterized`` (whether any slot value changed). A window shared by several items with the same slot pattern is
    attributed to the smallest item id, so that common phrases do not cause join fan-out.
    """
    with Workspace(documents.sparkSession, "leaks") as workspace:
        schema = f"{_WINDOW_SCHEMA}, opening long"
        items = select_keyed_texts(benchmark, "item_id").mapInArrow(
            partial(_item_windows, matching), schema
        )
        pattern = transform(
            "slots", lambda value: array_position("slots", value)
        ).alias("pattern")
        item = struct(col("doc_key").alias("item_id"), "position", "slots")
        items = workspace.table(
            items.groupBy("window", "opening", pattern)
            .agg(F.min(item).alias("item"))
            .drop("pattern")
        )
        widths = [
            width for (width,) in items.select(size("item.slots")).distinct().collect()
        ]
        bloom_keys = items.select("window").union(
            items.where("opening != window").select("opening")
        )
        scan = partial(
            _document_windows,
            matching.window,
            widths,
            CachedBroadcast(_build_bloom_filter(bloom_keys)),
        )
        matches = (
            select_keyed_texts(documents)
            .mapInArrow(scan, _WINDOW_SCHEMA)
            .join(items, "window")
        )
        return workspace.result(
            _find_alignments(matches).where(
                col("consistency") >= matching.min_consistency
            )
        )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``leaks`` from ``find_leaks`` for every input row.

    Null and empty texts are never flagged, and null or empty items match nothing. Rows with duplicate ids are each
    checked on their own text, regardless of its length. An empty benchmark flags nothing, and empty input returns no
    rows.
    """
    leak = struct("start", "end", "item_id", "consistency", "reparameterized")
    leaks = (
        find_leaks(documents, benchmark, matching)
        .groupBy(*ROW_KEY)
        .agg(collect_set(leak).alias("leaks"))
    )
    return join_findings(documents, leaks).select(
        "row.doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(sort_array("leaks"), array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    leaks = find_leaks(documents, benchmark, matching).select(*ROW_KEY)
    return join_findings(documents, leaks, "left_anti").select("row.*")


def _find_alignments(matches: DataFrame) -> DataFrame:
    """Group matched windows by their offset relative to the item and score each group's slot consistency."""
    pairs = zip_with(
        "item.slots",
        "slots",
        lambda item, doc: struct(item.alias("asked"), doc.alias("found")),
    )
    offset = col("position") - col("item.position")
    alignments = matches.groupBy(*ROW_KEY, "item.item_id", "is_template", offset).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        array_distinct(
            flatten(collect_set(F.filter(pairs, lambda pair: pair["asked"] != 0)))
        ).alias("pairs"),
    )
    distinct_counts = [
        size(array_distinct(f"pairs.{side}")) for side in ("asked", "found")
    ]
    consistency = coalesce(try_divide(least(*distinct_counts), size("pairs")), lit(1.0))
    has_changes = exists("pairs", lambda pair: pair["asked"] != pair["found"])
    return alignments.select(
        *ROW_KEY,
        "item_id",
        "start",
        "end",
        consistency.alias("consistency"),
        has_changes.alias("reparameterized"),
    )


def _build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter within the broadcast budget to prune nearly all non-matching windows before the join."""
    n_words = (
        1
        << min(keys.count(), get_broadcast_budget(keys.sparkSession) // 32).bit_length()
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_masks = (
        keys.groupBy(expr(f"window & {n_words - 1}"))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom


def _item_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield benchmark item windows with a prefix hash, ``opening``, which covers the whole window unless widened."""
    min_tokens = min(matching.shortest_item, matching.window)
    for batch, words, (verbatim, template) in _tokenize_batches(batches):
        has_enough_values = (
            np.diff(template.first.searchsorted(words.bounds)) >= min_tokens
        )
        for is_template, tokens in ((False, verbatim), (True, template)):
            bounds = tokens.first.searchsorted(words.bounds)
            cum_literals = offsets_from_lengths(tokens.plain)
            is_distinctive = (np.diff(cum_literals[bounds]) > 0) | (
                has_enough_values & (not is_template)
            )
            item_idx = np.flatnonzero(is_distinctive & (np.diff(bounds) >= min_tokens))
            starts, widths = _covering_spans(
                matching, cum_literals, bounds[item_idx], bounds[item_idx + 1]
            )
            hashes = SpanHashes(tokens.symbols)
            for width in np.unique(widths).tolist():
                positions = starts[widths == width]
                prefix_keys = _window_keys(
                    hashes.of(positions, positions + min(width, matching.window)),
                    is_template,
                )
                window_batch = _build_window_batch(
                    batch, words, is_template, tokens, hashes, positions, width
                )
                yield window_batch.append_column("opening", pa.array(prefix_keys))


def _covering_spans(
    matching: MatchConfig,
    cum_literals: np.ndarray,
    item_starts: np.ndarray,
    item_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and widths of windows that cover the items.

    ``cum_literals`` holds the number of literal tokens before each position.
    """
    widths = (item_ends - item_starts).clip(max=matching.window)
    item_idx, starts = expand_ranges(item_starts, item_ends - item_starts - widths + 1)
    ends = starts + widths[item_idx]
    min_starts = item_starts[item_idx]
    max_ends = item_ends[item_idx]
    meets_min = (
        cum_literals[ends] - cum_literals[starts]
        >= matching.min_plain * widths[item_idx]
    )
    min_literals = math.ceil(matching.min_plain * matching.window)
    wide_ends = cum_literals.searchsorted(cum_literals[starts] + min_literals).clip(
        ends, max_ends
    )
    wide_starts = (
        cum_literals.searchsorted(cum_literals[wide_ends] - min_literals, "right") - 1
    ).clip(min_starts, starts)
    # Skip redundant windows: those starting within one run of slots would all widen to the same literal tokens.
    keep_mask = (
        meets_min
        | (cum_literals[starts + 1] > cum_literals[starts])
        | (starts == min_starts)
        | (ends == max_ends)
    )
    starts = np.where(meets_min, starts, wide_starts)
    ends = np.where(meets_min, ends, wide_ends)
    return starts[keep_mask], (ends - starts)[keep_mask]


def _document_windows(
    window: int,
    widths: Sequence[int],
    bloom: CachedBroadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield windows that pass the Bloom filter. Those wider than ``window`` are hashed only if their prefix passes."""
    for batch, words, views in _tokenize_batches(batches):
        for is_template, tokens in zip((False, True), views):
            hashes, bounds = SpanHashes(tokens.symbols), tokens.first.searchsorted(
                words.bounds
            )
            prefix_hits = {
                width: _probe_bloom_filter(
                    bloom.value, _window_keys(hashes.windows(width), is_template)
                )
                for width in {min(width, window) for width in widths}
            }
            for width in widths:
                starts = prefix_hits[min(width, window)]
                starts = starts[
                    starts + width <= bounds[words.owners[tokens.first[starts]] + 1]
                ]
                starts = starts[
                    _probe_bloom_filter(
                        bloom.value,
                        _window_keys(hashes.of(starts, starts + width), is_template),
                    )
                ]
                if len(starts):
                    yield _build_window_batch(
                        batch, words, is_template, tokens, hashes, starts, width
                    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words, tuple[Tokens, Tokens]]]:
    canonicalizer = Canonicalizer()
    for batch in text_batches(batches):
        words = canonicalizer.words(decode_texts(batch["text"]))
        yield batch, words, canonicalizer.views(words)


def _window_keys(hashes: np.ndarray, is_template: bool) -> np.ndarray:
    return mix(hashes, is_template).view(np.int64)


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    filter_words = bloom[keys & (len(bloom) - 1)]
    return np.flatnonzero(
        np.bitwise_and.reduce(
            [filter_words >> (keys >> shift & 63) for shift in _BIT_SHIFTS]
        )
        & 1
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    words: Words,
    is_template: bool,
    tokens: Tokens,
    hashes: SpanHashes,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a ``_WINDOW_SCHEMA`` batch for the windows that begin at the token positions in ``starts``."""
    row_idx = words.owners[tokens.first[starts]]
    char_starts, char_ends = words.character_spans(
        tokens.first[starts], tokens.last[starts + width - 1]
    )
    return build_keyed_batch(
        batch,
        row_idx,
        window=_window_keys(hashes.of(starts, starts + width), is_template),
        is_template=np.full(len(starts), is_template),
        position=starts - tokens.first.searchsorted(words.bounds[row_idx]),
        start=char_starts,
        end=char_ends,
        slots=matrix_to_lists(
            tokens.values.view(np.int64)[starts[:, None] + np.arange(width)]
        ),
    )
