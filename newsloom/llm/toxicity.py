"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word using hashed spelling features and the tags of adjacent words. Summing the word marginals gives
a document's expected number of toxic words, which logistic calibration converts to a score.

Training uses word-level labels, taken from annotated spans where available. For documents with only a document-level
label, word labels are inferred from the word forms that occur in toxic documents but not in non-toxic ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length, struct

from newsloom.llm.batches import map_texts, run_bounds
from newsloom.llm.crf import fit_chain, forward_backward, minimize
from newsloom.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, row_key, utf8
from newsloom.llm.sharing import CachedBroadcast
from newsloom.llm.token_labels import FEATURE_BITS, WordSample, word_features
from newsloom.llm.words import DIGIT, Alphabet, Characters, Words, decode_texts
from newsloom.operators.blocks import group_into_lists
from newsloom.session import create_small_dataframe

# Marginals below this are ignored as noise from non-toxic text, which would accumulate over a long document.
_BACKGROUND_PROBABILITY = 0.02
_ASSESSMENT_SCHEMA = "struct<score: double, toxic_words: double, spans: array<struct<start: long, end: long, peak: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the calibration coefficients used to compute document scores."""

    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the text's overall ``score`` (0 to 1), expected ``toxic_words`` count and ``spans``.

        A span is a run of consecutive words with toxicity probability above 0.5. ``start`` and ``end`` are zero-based
        character offsets, and ``peak`` is the span's highest marginal. Null texts and texts without words score 0.
        """
        broadcast_model = CachedBroadcast(self)

        def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            alphabet = Alphabet()
            for texts in batches:
                yield model._assess(
                    Characters(decode_texts(texts), alphabet).words(DIGIT)
                )

        return map_texts(text, assess_batches, _ASSESSMENT_SCHEMA)

    def _assess(self, words: Words) -> pa.Array:
        n_words = np.diff(words.bounds)
        is_continuation = _continuation_mask(words.owners)
        scores = (
            self.weights.take(word_features(words)).sum(axis=0, dtype=np.float64)
            + self.bias
        )
        marginals = forward_backward(scores, is_continuation, self.coupling).tokens
        expected_counts = _expected_toxic_words(marginals, words.owners, len(n_words))
        scores = _sigmoid(
            _calibration_features(expected_counts, n_words) @ self.calibration
        ) * (n_words > 0)

        toxic_idx = np.flatnonzero(marginals > 0.5)
        runs = run_bounds(
            toxic_idx - np.arange(len(toxic_idx)), words.owners[toxic_idx]
        )
        first = toxic_idx[runs[:-1]]
        last = toxic_idx[runs[1:] - 1]
        fields = [
            *words.character_spans(first, last),
            np.maximum.reduceat(marginals[toxic_idx], runs[:-1]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "peak"])
        spans = group_into_lists(spans, words.owners[first], len(n_words))
        return pa.StructArray.from_arrays(
            [scores, expected_counts, spans], ["score", "toxic_words", "spans"]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 6 * 2**20,
    penalty: float = 0.05,
    steps: int = 30,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_documents`` untruncated labelled texts and ``max_bytes`` in total.

    ``labels`` has ``doc_id``, ``toxic`` (0 or 1) and optionally ``spans``, an array of structs with ``start`` and
    ``end``. The sample is stratified: each class gets half of each limit, filled in text hash order. Rows with a null
    id, label or text are ignored. Texts are deduplicated, and conflicting labels resolve to toxic.
    If there are no toxic documents, the model gives every text a low score.
    """
    texts, is_toxic, spans, class_sizes = _sample_documents(
        documents, labels, max_documents // 2, max_bytes // 2
    )
    sample = WordSample(texts)
    tags = sample.blamed_words(is_toxic)
    for doc_idx, doc_spans in enumerate(spans):
        if doc_spans is not None:
            tags[sample.bounds[doc_idx] : sample.bounds[doc_idx + 1]] = (
                sample.words_within(doc_idx, doc_spans)
            )
    is_continuation = _continuation_mask(sample.owners)
    feature_ids, features = np.unique(sample.features, return_inverse=True)
    coefs, bias, coupling = fit_chain(
        features, sample.kinds, tags, is_continuation, penalty, steps
    )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[feature_ids] = coefs

    marginals = forward_backward(
        (coefs[features].sum(axis=0) + bias)[sample.kinds], is_continuation, coupling
    ).tokens
    doc_features = _calibration_features(
        _expected_toxic_words(marginals, sample.owners, len(texts)),
        np.diff(sample.bounds),
    )
    return ToxicityModel(
        weights, bias, coupling, _calibrate(doc_features, is_toxic, class_sizes)
    )


def _sample_documents(
    documents: DataFrame, labels: DataFrame, docs_per_class: int, bytes_per_class: int
) -> tuple[pa.Array, np.ndarray, list, np.ndarray]:
    """Return the sampled texts, their labels and spans, and class sizes. Only sampled texts are shuffled or collected."""
    spans = (
        col("spans")
        if "spans" in labels.columns
        else lit(None).cast("array<struct<start: long, end: long>>")
    )
    annotation = struct(
        (col("toxic").cast("int") != 0).alias("toxic"), spans.alias("spans")
    ).alias("judgement")
    labelled = labels.where("toxic IS NOT NULL").select("doc_id", annotation)
    sizes = documents.select("doc_id", *row_key(), octet_length("text").alias("size"))
    candidates = (
        sizes.where(col("size").between(1, bytes_per_class))
        .join(labelled, "doc_id")
        .groupBy("text_hash")
    )
    candidates = candidates.agg(
        F.max(struct("judgement.*", "doc_key", "size")).alias("row")
    )
    candidates = candidates.select("text_hash", "row.*")
    class_dfs = [
        candidates.where(col("toxic") == label).orderBy("text_hash")
        for label in (False, True)
    ]
    remaining_bytes = [bytes_per_class, bytes_per_class]
    sampled_rows = {}
    for row in sorted(
        DataFrame.union(*(df.limit(docs_per_class) for df in class_dfs)).collect()
    ):
        if row.size <= remaining_bytes[row.toxic]:
            remaining_bytes[row.toxic] -= row.size
            sampled_rows[row.text_hash] = row

    keys = [(row.doc_key, row.text_hash) for row in sampled_rows.values()]
    keys = create_small_dataframe(documents.sparkSession, keys, ROW_KEY_SCHEMA)
    texts = documents.select(*row_key(), utf8("text").alias("text")).join(
        broadcast(keys), ROW_KEY, "left_semi"
    )
    texts = texts.distinct().toArrow().sort_by("text_hash")
    rows = [sampled_rows[text_hash] for text_hash in texts["text_hash"].to_pylist()]
    class_sizes = labelled.agg(
        count_if(~col("judgement.toxic")), count_if("judgement.toxic")
    ).first()
    is_toxic = np.array([row.toxic for row in rows], bool)
    return (
        texts["text"].combine_chunks(),
        is_toxic,
        [row.spans for row in rows],
        np.array(class_sizes),
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, reweighting the classes to their proportions before sampling."""
    if not is_toxic.any():
        return np.array([-math.log(len(is_toxic) + 2), 0, 0])
    weights = (
        class_sizes / class_sizes.sum() * len(is_toxic) / np.bincount(is_toxic).clip(1)
    )[is_toxic.astype(int)]
    penalties = np.array([0.01, 0.01, 1.0])

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + penalties @ coefs**2 / 2
        )
        return (
            loss,
            features.T @ (weights * (_sigmoid(logits) - is_toxic)) + penalties * coefs,
        )

    return minimize(objective, np.zeros(3), steps=100)


def _continuation_mask(doc_idx: np.ndarray) -> np.ndarray:
    return np.diff(doc_idx, prepend=-1) == 0


def _expected_toxic_words(
    marginals: np.ndarray, doc_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(
        doc_idx, marginals * (marginals > _BACKGROUND_PROBABILITY), n_texts
    ).astype(np.float64)


def _calibration_features(
    expected_counts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(expected_counts)), np.log1p(expected_counts), np.log1p(n_words)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
