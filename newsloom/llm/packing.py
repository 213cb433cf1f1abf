"""Pack documents into training sequences that each mix the sources in target proportions.

Each source has a queue of tokenized documents in a seeded random order. Queues are scheduled by deficit round robin:
in each round, a queue is credited with its share of one sequence and emits as many whole packets of tokens as its
credit covers. The unused credit (the deficit) carries over to the next round. The packet stream is then split into
sequences, so all but the last are full.

After ``r`` rounds, a queue has been credited ``r`` quanta and its deficit is that credit modulo the packet cost. Each
task can therefore compute its starting deficits independently of other tasks, and the output matches a sequential
scheduler regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.batches import (
    expand_ranges,
    offsets_from_lengths,
    run_bounds,
    text_batches,
    text_slices,
    value_offsets,
)
from newsloom.llm.documents import utf8
from newsloom.llm.sharing import CachedBroadcast
from newsloom.llm.tokenizer import ENCODE_BYTES, Encoder, split_bytes
from newsloom.llm.workspace import Workspace, task_count
from newsloom.session import create_small_dataframe

# Fixed-point scale for credits, so that all tasks do the same exact integer arithmetic.
CREDITS_PER_TOKEN = 2**16
_TOKENS_PER_TASK = 2**26
_PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round robin schedule for queues of ``sizes`` tokens that receive ``quanta`` credits per round."""

    sizes: np.ndarray
    quanta: np.ndarray
    packet_tokens: int

    @classmethod
    def of(
        cls,
        sizes: list[int],
        weights: list[float],
        tokens_per_round: int,
        packet_tokens: int,
    ) -> DeficitRoundRobin:
        """Build a schedule that allocates ``tokens_per_round`` across the queues in proportion to ``weights``."""
        total_weight = sum(weights)
        quanta = [
            max(1, round(tokens_per_round * CREDITS_PER_TOKEN * weight / total_weight))
            for weight in weights
        ]
        return cls(np.array(sizes, np.int64), np.array(quanta, np.int64), packet_tokens)

    def round_of(
        self, queues: np.ndarray | int, token_offsets: np.ndarray | int
    ) -> np.ndarray:
        """Return the zero-based round in which a queue's credit first covers the packet containing each token."""
        required_credit = (
            (token_offsets // self.packet_tokens + 1)
            * self.packet_tokens
            * CREDITS_PER_TOKEN
        )
        return (required_credit - 1) // self.quanta[queues]

    def sent(self, queue: np.ndarray | int, n_rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``n_rounds``. Exhausted queues accrue no credit."""
        credit = (
            np.minimum(n_rounds, self.round_of(queue, self.sizes[queue]) + 1)
            * self.quanta[queue]
        )
        deficit = credit % (self.packet_tokens * CREDITS_PER_TOKEN)
        return np.minimum((credit - deficit) // CREDITS_PER_TOKEN, self.sizes[queue])

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token spans at round boundaries and return each part's span index, start and length."""
        # A queue whose quantum is smaller than a packet emits one packet at a time, so its idle rounds can be skipped.
        compact = replace(
            self, quanta=np.maximum(self.quanta, self.packet_tokens * CREDITS_PER_TOKEN)
        )
        first_round = compact.round_of(queues, starts)
        span_idx, rounds = expand_ranges(
            first_round, compact.round_of(queues, ends - 1) - first_round + 1
        )
        part_starts = np.maximum(
            compact.sent(queues[span_idx], rounds), starts[span_idx]
        )
        return (
            span_idx,
            part_starts,
            np.minimum(compact.sent(queues[span_idx], rounds + 1), ends[span_idx])
            - part_starts,
        )

    def stream_positions(
        self, queues: np.ndarray, token_offsets: np.ndarray
    ) -> np.ndarray:
        """Map per-queue token offsets to positions in the interleaved output stream."""
        rounds = self.round_of(queues, token_offsets)
        positions = token_offsets.copy()
        for other_queue in range(len(self.sizes)):
            positions += self.sent(other_queue, rounds + (other_queue < queues)) * (
                other_queue != queues
            )
        return positions


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    packet_tokens: int = 4,
    max_queues: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` and assign every token to exactly one piece of a sequence of ``length`` tokens.

    ``weights`` gives the target token proportions by ``source``. Unlisted and null sources share a default queue,
    weighted by the None key if present and by their share of the corpus otherwise. Without weights, the ``max_queues``
    largest sources get dedicated queues, and every queue is weighted by its share of the corpus. When a queue is
    exhausted, its share is redistributed proportionally among the others. Larger packets split documents less often,
    but let a sequence deviate further from the target proportions.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document, its ``length``,
    the ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.
    A null or empty text encodes to just the end-of-text token, and a long text spans multiple sequences. Duplicate
    rows and rows with a null ``doc_id`` are packed as usual. Empty input produces no pieces.
    """
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError(f"weights must be positive, got {weights}")
    spark = documents.sparkSession
    texts_df = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        utf8("text").alias("text"),
    )
    with Workspace(spark, "packing") as workspace:
        encode = partial(_encode_batches, CachedBroadcast(encoder))
        schema = "doc_id long, source string, draw long, doc_tokens long, ids binary"
        encoded_df = workspace.result(texts_df.mapInArrow(encode, schema))
    sizes = _count_queue_tokens(encoded_df, weights, max_queues)
    schedule = DeficitRoundRobin.of(
        list(sizes.values()), _queue_weights(sizes, weights), length, packet_tokens
    )
    split_documents = partial(_split_into_pieces, schedule, length, encoder.id_type)
    return _with_queue_offsets(encoded_df, sizes).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("piece_offsets"),
            call_function(
                "rpad", ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def _count_queue_tokens(
    encoded_df: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> dict[str | None, int]:
    """Return each queue's token count in scheduling order. The default queue comes last, keyed by None."""
    sources_df = (
        encoded_df.where("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    if weights is None:
        sources_df = sources_df.orderBy(desc("size"), "source").limit(max_queues)
    else:
        sources_df = sources_df.where(col("source").isin(list(weights)))
    sizes = dict(sorted(sources_df.collect()))
    return sizes | {
        None: (encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0)
        - sum(sizes.values())
    }


def _queue_weights(
    sizes: dict[str | None, int], weights: Mapping[str | None, float] | None
) -> list[float]:
    if weights is None:
        return [max(size, 1) for size in sizes.values()]
    source_weights = [weights[source] for source in sizes if source is not None]
    if not source_weights or not sizes[None]:
        return [*source_weights, float(not source_weights)]
    return [
        *source_weights,
        weights.get(
            None,
            sum(source_weights) * sizes[None] / (sum(sizes.values()) - sizes[None]),
        ),
    ]


def _with_queue_offsets(
    encoded_df: DataFrame, sizes: dict[str | None, int]
) -> DataFrame:
    """Add each document's ``queue`` and its token offset within that queue (``ahead``).

    The prefix sum is computed per ``lane``, a range bucket of the random sort key ``draw``, so that a large source is
    spread across all tasks.
    """
    spark = encoded_df.sparkSession
    queues_df = create_small_dataframe(
        spark, list(enumerate(sizes)), "queue long, source string"
    )
    bucket_bits = (
        4 * task_count(spark, sum(sizes.values()), _TOKENS_PER_TASK)
    ).bit_length()
    bucketed_df = encoded_df.join(broadcast(queues_df), "source", "left").withColumns(
        {
            "queue": coalesce("queue", lit(len(sizes) - 1)),
            "lane": shiftright("draw", 64 - bucket_bits),
        }
    )
    bucket_cumsum = F.sum(F.sum("doc_tokens")).over(
        Window.partitionBy("queue").orderBy("lane")
    )
    offsets_df = bucketed_df.groupBy("queue", "lane").agg(
        (bucket_cumsum - F.sum("doc_tokens")).alias("before_lane")
    )
    bucket_window = Window.partitionBy("queue", "lane").orderBy(
        "draw", "doc_id", "source"
    )
    row_cumsum = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offset = col("before_lane") + row_cumsum - col("doc_tokens")
    joined_df = bucketed_df.join(offsets_df, ["queue", "lane"])
    return joined_df.select(
        "doc_id", "source", "doc_tokens", "ids", "queue", doc_offset.alias("ahead")
    )


def _encode_batches(
    encoder: CachedBroadcast[Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, ENCODE_BYTES):
        ids, bounds = encoder.value.encode(batch["text"])
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "source", "draw")
        }
        yield pa.record_batch(
            passthrough_columns
            | {"doc_tokens": np.diff(bounds), "ids": split_bytes(ids, bounds)}
        )


def _split_into_pieces(
    schedule: DeficitRoundRobin,
    length: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at round boundaries, then at sequence boundaries."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["ids"], ENCODE_BYTES)
    ):
        queues, doc_offsets, doc_lengths = (
            np.asarray(chunk[name]) for name in ("queue", "ahead", "doc_tokens")
        )
        doc_idx, token_offsets, lengths = schedule.turns(
            queues, doc_offsets, doc_offsets + doc_lengths
        )
        span_positions = schedule.stream_positions(queues[doc_idx], token_offsets)
        span_idx, positions, lengths = _split_at_multiples(
            span_positions, lengths, length
        )
        ids = np.frombuffer(
            chunk["ids"].buffers()[2],
            id_type,
            doc_lengths.sum(),
            value_offsets(chunk["ids"])[0],
        )
        yield pa.record_batch(
            {
                name: chunk[name].take(doc_idx[span_idx])
                for name in ("doc_id", "source", "doc_tokens")
            }
            | {
                "start": positions
                + (token_offsets - doc_offsets[doc_idx] - span_positions)[span_idx],
                "length": lengths,
                "sequence_id": positions // length,
                "offset": positions % length,
                "ids": split_bytes(ids.astype("<u4"), offsets_from_lengths(lengths)),
            }
        )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split spans at every multiple of ``step`` and return each part's span index, start and length."""
    ends = starts + lengths
    span_idx, bins = expand_ranges(
        starts // step, (ends - 1) // step - starts // step + 1
    )
    part_starts = np.maximum(bins * step, starts[span_idx])
    return (
        span_idx,
        part_starts,
        np.minimum((bins + 1) * step, ends[span_idx]) - part_starts,
    )
