"""Skip-gram word vectors with negative sampling, trained in distributed rounds.

Documents are hash-partitioned into rounds, and each round into shards. A shard is joined to the current vectors of its
own terms, runs SGD over its documents, and returns the vector deltas, which are then merged by term. The model stays
in a DataFrame throughout: nothing is collected or broadcast, and every term is trained the same way regardless of
vocabulary size. The partitioning depends only on the corpus and the seed, never on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, struct, xxhash64

from newsloom.operators.blocks import parent_row_indices, matrix_to_lists
from newsloom.operators.corpus import explode_tokens
from newsloom.session import checkpoint, checkpoint_with_metrics, create_small_dataframe

# ``move`` holds the deltas of a term's word and context vectors from their initial values, as 32-bit floats.
_DELTA_SCHEMA = "term string, shard int, move binary"
_MERGED_SHARD_ID = -1
# Word vectors start near zero and context vectors as random directions, so a few contexts suffice to orient a word.
_INITIAL_NORMS = (0.03, 1.0)
_MIN_SHARDS = 4
_SHARD_TOKENS = 4_000_000
# The tokens of a block share their negative samples, which turns the block's pairs into one matrix product.
_BLOCK_TOKENS = 32
_BLOCK_NEGATIVES = 16
_BLOCKS_PER_STEP = 32
# Cap a term's update in one step at the equivalent of this many occurrences.
_OCCURRENCES_PER_STEP = 8


@dataclass(frozen=True)
class _TrainingConfig:
    dimensions: int
    window: int
    negatives: int
    step_size: float
    n_rounds: int
    seed: int


def train_word_vectors(
    corpus: DataFrame,
    dimensions: int = 100,
    window: int = 5,
    min_count: int = 5,
    step_size: float = 0.025,
    epochs: int = 1,
    seed: int = 1,
    negatives: int = 5,
    rounds: int = 3,
) -> DataFrame:
    """Return the trained ``vector`` and ``term_count`` of every ``term`` that occurs at least ``min_count`` times.

    Each document is one sequence, however long. Shard deltas are merged ``rounds`` times per epoch, and the step size
    decays linearly to zero. Include a key column in the corpus to spread duplicate documents across shards.
    """
    hashed_docs = corpus.select(
        "tokens", xxhash64(lit(seed), *corpus.columns).alias("draw")
    )
    sentences, metrics = checkpoint_with_metrics(
        hashed_docs, n_tokens=F.sum(size("tokens"))
    )
    n_shards = max(_MIN_SHARDS, math.ceil(metrics["n_tokens"] / rounds / _SHARD_TOKENS))
    shard_keys = {
        "round": pmod("draw", lit(rounds)),
        "shard": pmod(F.hash("draw"), lit(n_shards)),
    }
    sentences = sentences.withColumns(shard_keys)
    shard_terms = (
        explode_tokens(sentences.select(*shard_keys, "tokens"))
        .groupBy("term", *shard_keys)
        .count()
    )
    # A term has at most one row per round and shard, however frequent it is.
    by_term = Window.partitionBy("term")
    term_stats = {
        "term_count": F.sum("count").over(by_term),
        "first_use": F.min(struct(*shard_keys)).over(by_term),
    }
    shard_terms = (
        shard_terms.withColumns(term_stats)
        .where(col("term_count") >= min_count)
        .drop("count")
    )
    shard_terms = checkpoint(
        shard_terms.withColumn("hash", xxhash64(lit(seed), "term"))
    )

    training = _TrainingConfig(
        dimensions, window, negatives, step_size, epochs * rounds, seed
    )
    model = create_small_dataframe(corpus.sparkSession, [], _DELTA_SCHEMA)
    for round_no in range(training.n_rounds):
        in_round = col("round") == round_no % rounds
        terms = shard_terms.where(in_round).join(model.drop("shard"), "term", "left")
        cogroup_inputs = (sentences.where(in_round), terms)
        docs, terms = (
            df.toDF(*df.columns).repartitionById(n_shards, "shard").groupBy("shard")
            for df in cogroup_inputs
        )
        deltas = docs.cogroup(terms).applyInArrow(
            partial(_train_shard, training, round_no), _DELTA_SCHEMA
        )
        deltas = (
            deltas.union(model)
            .repartition("term")
            .sortWithinPartitions("term", "shard")
        )
        model = checkpoint(deltas.mapInArrow(_merge_deltas, _DELTA_SCHEMA))

    def extract_word_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _restore_layers(pa.table(batch), dimensions)[:, 0].astype(
                np.float64
            )
            yield batch.select(["term", "term_count"]).append_column(
                "vector", matrix_to_lists(vectors)
            )

    trained_terms = shard_terms.where(struct(*shard_keys) == col("first_use")).join(
        model.drop("shard"), "term"
    )
    return trained_terms.mapInArrow(
        extract_word_vectors, "term string, term_count long, vector array<double>"
    )


def _restore_layers(terms: pa.Table, dimensions: int) -> np.ndarray:
    """Rebuild each term's word and context vectors: initial values derived from ``hash``, plus the ``move`` delta."""
    multipliers = np.random.default_rng(0).integers(2**62, size=dimensions) * 2 + 1
    noise = (
        terms["hash"].to_numpy()[:, None]
        * multipliers
        / 2**63
        * (3 / dimensions) ** 0.5
    ).astype(np.float32)
    layers = np.stack([norm * noise for norm in _INITIAL_NORMS], axis=1)
    layers[np.asarray(terms["move"].is_valid())] += _unpack_floats(
        terms["move"].drop_null()
    ).reshape(-1, 2, dimensions)
    return layers


def _train_shard(
    training: _TrainingConfig, round_no: int, sentences: pa.Table, terms: pa.Table
) -> pa.Table:
    sentences = sentences.sort_by("draw")
    terms = terms.sort_by("term")
    initial_layers = _restore_layers(terms, training.dimensions)
    layers = initial_layers.copy()
    if terms.num_rows:
        tokens = sentences["tokens"].combine_chunks()
        ids = np.asarray(pc.index_in(tokens.flatten(), terms["term"]).fill_null(-1))
        rng = np.random.default_rng(
            [training.seed, round_no, terms["shard"][0].as_py()]
        )
        # Across all shards, this samples a term in proportion to its count to the power 3/4.
        noise = np.bincount(ids[ids >= 0]) * terms["term_count"].to_numpy() ** -0.25
        _run_sgd(
            layers,
            ids[ids >= 0],
            parent_row_indices(tokens)[ids >= 0],
            noise / noise.sum(),
            training,
            round_no,
            rng,
        )
    return terms.select(["term", "shard"]).append_column(
        "move", _pack_floats(layers - initial_layers)
    )


def _run_sgd(
    layers: np.ndarray,
    term_ids: np.ndarray,
    doc_ids: np.ndarray,
    noise_probs: np.ndarray,
    training: _TrainingConfig,
    round_no: int,
    rng: np.random.Generator,
) -> None:
    """Update ``layers`` in place with skip-gram SGD, drawing negative samples from ``noise_probs``."""
    window = training.window
    n_blocks = math.ceil(len(term_ids) / _BLOCK_TOKENS)
    padding = (window, window + n_blocks * _BLOCK_TOKENS - len(term_ids))
    span = _BLOCK_TOKENS + 2 * window
    term_ids = sliding_window_view(np.pad(term_ids, padding), span)[::_BLOCK_TOKENS]
    doc_ids = sliding_window_view(np.pad(doc_ids, padding, constant_values=-1), span)[
        ::_BLOCK_TOKENS
    ]
    negatives = rng.choice(
        len(noise_probs), (n_blocks, _BLOCK_NEGATIVES), p=noise_probs
    )
    # Weight nearer tokens more, matching the expected effect of randomly shrinking each window.
    distances = np.abs(np.arange(span) - window - np.arange(_BLOCK_TOKENS)[:, None])
    window_weights = (
        (window + 1 - distances).clip(0) * (distances > 0) / window
    ).astype(np.float32)
    embeddings = layers.reshape(-1, training.dimensions)
    n_steps = math.ceil(n_blocks / _BLOCKS_PER_STEP)
    for step in range(n_steps):
        blocks = slice(step, None, n_steps)
        center_doc_ids = doc_ids[blocks, window:-window, None]
        weights = window_weights * (
            (center_doc_ids == doc_ids[blocks, None]) & (center_doc_ids >= 0)
        )
        row_idx = np.hstack(
            [
                2 * term_ids[blocks, window:-window],
                2 * term_ids[blocks] + 1,
                2 * negatives[blocks] + 1,
            ]
        )
        words, contexts = np.split(embeddings[row_idx], [_BLOCK_TOKENS], axis=1)

        # Shift the logits by log(negatives) so that a dot product of zero means the words are independent.
        errors = -0.5 - 0.5 * np.tanh(
            (words @ contexts.mT - math.log(training.negatives)) / 2
        )
        errors[..., :span] = (1 + errors[..., :span]) * weights
        errors[..., span:] *= weights.sum(axis=2, keepdims=True) * (
            training.negatives / _BLOCK_NEGATIVES
        )
        gradients = np.concatenate([errors @ contexts, errors.mT @ words], axis=1)

        _, inverse, counts = np.unique(row_idx, return_inverse=True, return_counts=True)
        learning_rate = training.step_size * (
            1 - (round_no + step / n_steps) / training.n_rounds
        )
        gradients *= (
            learning_rate * np.minimum(1, _OCCURRENCES_PER_STEP / counts)
        ).astype(np.float32)[inverse, None]
        flat_idx = row_idx[..., None] * training.dimensions + np.arange(
            training.dimensions
        )
        np.add.at(embeddings.reshape(-1), flat_idx.reshape(-1), gradients.reshape(-1))


def _merge_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each term's shard deltas into its accumulated delta. The input must be sorted by term.

    Deltas in different directions are summed, while aligned deltas are averaged, since summing those would
    overshoot. Only running sums are kept, so a term updated by every shard needs no more memory than any other.
    """
    terms, sums = pa.array([], pa.string()), []
    for batch in batches:
        deltas = _unpack_floats(batch["move"]).reshape(len(batch), -1)
        is_new = np.asarray(batch["shard"])[:, None] != _MERGED_SHARD_ID
        summands = np.hstack(
            [
                deltas * ~is_new,
                deltas * is_new,
                (deltas**2).sum(axis=1, keepdims=True) * is_new,
            ]
        )
        encoded = pa.concat_arrays([terms, batch["term"]]).dictionary_encode()
        starts = np.flatnonzero(np.diff(encoded.indices, prepend=-1))
        terms = encoded.dictionary
        sums = np.add.reduceat(np.vstack([*sums, summands]), starts, dtype=np.float64)
        yield _build_merged_batch(terms[:-1], sums[:-1])
        terms, sums = terms[-1:], sums[-1:]
    if len(terms):
        yield _build_merged_batch(terms, sums)


def _build_merged_batch(terms: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
    previous_deltas, new_deltas = np.hsplit(sums[:, :-1], 2)
    alignment = (new_deltas**2).sum(axis=1) / np.maximum(sums[:, -1], 1e-30)
    deltas = _pack_floats(
        previous_deltas + new_deltas / np.maximum(alignment, 1)[:, None]
    )
    return pa.record_batch(
        {
            "term": terms,
            "shard": np.full(len(terms), _MERGED_SHARD_ID, np.int32),
            "move": deltas,
        }
    )


def _unpack_floats(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<f4")


def _pack_floats(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows.astype("<f4")], pa.binary())
