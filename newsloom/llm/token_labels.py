"""Extract word features, and derive word labels from annotated spans or infer them from document-level labels."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa

from newsloom.llm.batches import offsets_from_lengths, run_bounds, text_slices
from newsloom.llm.hashing import SpanHashes, mix
from newsloom.llm.words import DIGIT, Alphabet, Characters, Words, decode_texts

FEATURE_BITS = 20
_PREFIXES = (3, 4, 5, 6, 7)
_SUFFIXES = (4,)
_FEATURE_MULTIPLIERS = mix(np.arange(1 + len(_PREFIXES) + len(_SUFFIXES))) | 1
# A cue must be at least this many times as frequent in toxic text as in clean text.
_CUE_LIFT = 10
# A cue too rare to be statistically significant needs these odds of occurring in toxic text, and must exceed this
# coverage gain, measured in texts.
_RARE_CUE_ODDS = 3
_MIN_GAIN = 1.05


def word_features(words: Words) -> np.ndarray:
    """Return the hash buckets of each word's spelling, prefixes and suffixes, with one row per feature type."""
    starts, ends = words.starts, words.ends
    prefixes = (
        words.spelling.of(starts, np.minimum(starts + length, ends))
        for length in _PREFIXES
    )
    suffixes = (
        words.spelling.of(np.maximum(ends - length, starts), ends)
        for length in _SUFFIXES
    )
    hashes = np.array([words.hashes, *prefixes, *suffixes])
    return (hashes * _FEATURE_MULTIPLIERS[:, None] >> (64 - FEATURE_BITS)).astype(
        np.int32
    )


class WordSample:
    """The words of the sampled texts. ``kinds[t]`` is the vocabulary id of word ``t`` and its column in ``features``."""

    def __init__(self, texts: pa.Array):
        alphabet, parts = Alphabet(), []
        for rows in text_slices(texts) if len(texts) else [slice(0)]:
            words = Characters(decode_texts(texts[rows]), alphabet).words(DIGIT)
            spans = words.character_spans(*[np.arange(len(words))] * 2)
            parts.append(
                (
                    np.diff(words.bounds),
                    words.hashes,
                    word_features(words),
                    np.array(spans, np.int32),
                )
            )
        n_words, self._hashes, features, self._spans = (
            np.concatenate(part, axis=-1) for part in zip(*parts)
        )
        _, first_indices, self.kinds = np.unique(
            self._hashes, return_index=True, return_inverse=True
        )
        self.features = features[:, first_indices]
        self.bounds = offsets_from_lengths(n_words)
        self.owners = np.repeat(np.arange(len(texts)), n_words)

    def words_within(self, text_index: int, spans: list) -> np.ndarray:
        """Return a mask of the words in a text that overlap any of the given spans."""
        starts, ends = self._spans[
            :, self.bounds[text_index] : self.bounds[text_index + 1]
        ]
        return np.any(
            [(starts < span.end) & (ends > span.start) for span in spans], axis=0
        )

    def blamed_words(self, toxic: np.ndarray) -> np.ndarray:
        """Flag the words in toxic texts that have a cue: a feature far more common in toxic than in clean texts.

        A cue must either be statistically significant or be needed to cover several texts that have few other cues.
        """
        is_unique = self._unrelated_texts()
        n_toxic = (is_unique & toxic).sum()
        n_clean = (is_unique & ~toxic).sum()
        n_texts = len(toxic)
        if not n_toxic or not n_clean:
            return np.zeros(len(self.kinds), bool)
        pairs, counts = np.unique(
            (self.kinds * n_texts + self.owners)[is_unique[self.owners]],
            return_counts=True,
        )
        terms, docs = np.divmod(pairs, n_texts)
        toxic_odds = counts[toxic[docs]].sum() / counts[~toxic[docs]].sum()
        flagged = np.zeros(self.features.shape[1], bool)
        candidate_cues = []
        for cues in self.features[: 1 + len(_PREFIXES)]:
            cue_ids, cue_docs = np.divmod(
                _sorted_unique(cues[terms].astype(np.int64) * n_texts + docs), n_texts
            )
            doc_freq = _count_by_class(cue_ids, toxic[cue_docs])
            term_freq = _count_by_class(cues[terms], toxic[docs], counts)
            is_predictive = (doc_freq[1] >= 2) & (
                term_freq[1] >= _CUE_LIFT * toxic_odds * term_freq[0]
            )
            # Correct for multiple comparisons: among n features, chance alone yields a likelihood ratio of about n.
            is_significant = _log_likelihood_ratio(
                doc_freq, n_clean, n_toxic
            ) >= math.log(len(cues))
            flagged |= (is_predictive & is_significant)[cues]
            rare_indices = np.flatnonzero(
                (is_predictive & (term_freq[1] >= _RARE_CUE_ODDS * term_freq[0]))[
                    cues[terms]
                ]
            )
            rare_indices = rare_indices[cues[terms[rare_indices]].argsort()]
            candidate_cues += np.split(
                rare_indices, run_bounds(cues[terms[rare_indices]])[1:-1]
            )
        _label_cues_greedily(flagged, candidate_cues, terms, docs, np.diff(self.bounds))
        return flagged[self.kinds] & toxic[self.owners]

    def _unrelated_texts(self) -> np.ndarray:
        """Return a text mask that excludes later near-duplicates, whose shared rare words would look like cues."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        positions = np.arange(len(self.owners))
        shingles = SpanHashes(self._hashes).of(
            positions, np.minimum(positions + 5, self.bounds[1:][self.owners])
        )
        is_duplicate = np.zeros(len(non_empty), bool)
        for seed in range(2):
            minhashes = np.minimum.reduceat(mix(shingles, seed), self.bounds[non_empty])
            is_duplicate |= ~np.isin(
                np.arange(len(non_empty)), np.unique(minhashes, return_index=True)[1]
            )
        return np.isin(np.arange(len(self.bounds) - 1), non_empty[~is_duplicate])


def _label_cues_greedily(
    flagged: np.ndarray,
    cues: list[np.ndarray],
    terms: np.ndarray,
    docs: np.ndarray,
    n_words: np.ndarray,
) -> None:
    """Greedily select additional cues by coverage gain, updating ``flagged`` in place.

    Each cue is an array of indices into ``terms`` and ``docs``. Every flagged word halves its text's residual weight.
    Long texts start with a lower weight because they have more words that could match by chance.
    """
    residuals = np.minimum(1, np.median(n_words) / n_words.clip(1)) ** 0.5
    residuals *= 0.5 ** np.bincount(docs, flagged[terms], len(n_words))

    def compute_gains(cue: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cue_docs, counts = np.unique(
            docs[cue][~flagged[terms[cue]]], return_counts=True
        )
        return cue_docs, residuals[cue_docs] * (1 - 0.5**counts)

    queue = [
        (-residuals[docs[cue]].sum() / 2, cue_index)
        for cue_index, cue in enumerate(cues)
    ]
    heapq.heapify(queue)
    while queue and -queue[0][0] > _MIN_GAIN:
        _, cue_index = heapq.heappop(queue)
        cue_docs, gains = compute_gains(cues[cue_index])
        if queue and gains.sum() < -queue[0][0]:
            heapq.heappush(queue, (-gains.sum(), cue_index))
        elif gains.sum() > _MIN_GAIN:
            residuals[cue_docs] -= gains
            flagged[terms[cues[cue_index]]] = True


def _count_by_class(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Count each feature's occurrences per class: row 0 for clean texts and row 1 for toxic texts."""
    return np.bincount(
        features + toxic * 2**FEATURE_BITS, weights, 2 << FEATURE_BITS
    ).reshape(2, -1)


def _log_likelihood_ratio(
    doc_freq: np.ndarray, n_clean: int, n_toxic: int
) -> np.ndarray:
    """Compute the log-likelihood ratio of each feature's class distribution against that of all texts."""
    expected = (
        doc_freq.sum(axis=0).clip(1) * [[n_clean], [n_toxic]] / (n_clean + n_toxic)
    )
    return (doc_freq * np.log(doc_freq.clip(1) / expected)).sum(axis=0)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]
