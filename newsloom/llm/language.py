"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased words padded with a boundary marker on each side. Digits and symbols are treated
as word boundaries. The model is a single language-by-bucket matrix whose size is independent of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.llm.batches import SLICE_ROWS, map_texts, run_bounds, text_batches
from newsloom.llm.documents import utf8
from newsloom.llm.hashing import GOLDEN
from newsloom.llm.sharing import CachedBroadcast
from newsloom.llm.words import LETTER, Alphabet, Characters, decode_texts
from newsloom.session import BROADCAST_BYTES_KEY, get_broadcast_budget

UNDETERMINED = "und"
# Prior odds that a text is in a language the model was not trained on.
UNKNOWN_ODDS = 0.01


@dataclass(frozen=True)
class NGrams:
    """Feature hasher that maps n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def __post_init__(self) -> None:
        if SLICE_ROWS << self.bits > 2**32:
            raise ValueError(f"too many buckets: 2 ** {self.bits}")

    def cells(self, characters: Characters, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield flat indices into a row-by-bucket matrix for each n-gram length. Text ``i`` maps to ``rows[i]``."""
        is_letter = characters.kinds == LETTER
        row_offsets = np.repeat(rows << self.bits, np.diff(characters.text_starts))
        codes = np.concatenate(
            [np.zeros(self.longest, np.uint32), characters.lower * is_letter]
        )
        padded_is_letter = codes != 0
        codes += 1
        hashes = np.zeros(len(is_letter), np.uint32)
        in_word = is_letter | padded_is_letter[self.longest - 1 : -1]
        for lag in range(self.longest):
            lagged = slice(self.longest - lag, len(codes) - lag)
            hashes ^= hashes >> 15
            hashes += codes[lagged]
            hashes *= np.uint32(GOLDEN >> 32)
            yield (row_offsets | hashes >> (32 - self.bits)).compress(
                in_word if lag else is_letter
            )
            if lag:
                in_word &= padded_is_letter[lagged]

    def count(
        self, characters: Characters
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-bucket count matrix in COO format (rows, columns, counts), sorted by row."""
        text_indices = np.arange(len(characters.text_starts) - 1, dtype=np.uint32)
        cells = np.concatenate([*self.cells(characters, text_indices)])
        cells.sort()
        bounds = run_bounds(cells)
        unique_cells = cells[bounds[:-1]].astype(np.intp)
        return (
            unique_cells >> self.bits,
            unique_cells & (2**self.bits - 1),
            np.diff(bounds),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier with a log prior and per-bucket log likelihoods for each of its ``languages``."""

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the most likely ``lang`` for the full text and its probability as ``score``.

        Scores are normalized against an extra unknown class with a uniform bucket distribution, so unseen scripts and
        random letters score near 0. Ties are broken alphabetically. Null texts and texts without letters return
        ``und`` with score 0, as does every text if the model has no languages.
        """
        broadcast_model = CachedBroadcast(self)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            alphabet = Alphabet()
            for texts in batches:
                yield model._guess(Characters(decode_texts(texts), alphabet))

        return map_texts(text, predict_batches, "struct<lang: string, score: double>")

    def _guess(self, characters: Characters) -> pa.Array:
        n_texts = len(characters.text_starts) - 1
        predictions = np.full(n_texts, len(self.languages))
        scores = np.zeros(n_texts)
        rows, buckets, counts = self.ngrams.count(characters)
        if self.languages and len(rows):
            starts, counts = run_bounds(rows)[:-1], counts.astype(np.float64)
            log_probs = [
                np.add.reduceat(weights.take(buckets) * counts, starts)
                for weights in self.log_likelihoods
            ]
            log_joint = np.array(log_probs) + self.log_priors[:, None]
            predictions[rows[starts]] = log_joint.argmax(axis=0)
            log_unknown = math.log(UNKNOWN_ODDS) - np.add.reduceat(
                counts, starts
            ) * self.ngrams.bits * math.log(2)
            scores[rows[starts]] = np.exp(
                log_joint.max(axis=0) - np.logaddexp.reduce([*log_joint, log_unknown])
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def fit_language_model(
    documents: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model by counting ``text`` n-grams per ``lang`` in a single pass, without shuffling the text.

    Rows with a null text, or a null or ``und`` language, are ignored. Duplicate rows are counted each time they occur.
    The model matrix must fit within the session's broadcast budget.
    """
    labelled_df = documents.select(col("lang").cast("string"), "text").where(
        col("lang") != UNDETERMINED
    )
    training_df = labelled_df.where(col("text").isNotNull())
    max_languages = get_broadcast_budget(documents.sparkSession) // (4 << ngrams.bits)
    # Excluding languages that have only null texts scans the text column, so do it only if the matrix would not fit.
    for df in (labelled_df, training_df):
        languages = [
            lang
            for (lang,) in df.select("lang")
            .distinct()
            .orderBy("lang")
            .take(max_languages + 1)
        ]
        if len(languages) <= max_languages:
            break
    else:
        raise ValueError(
            f"more than {max_languages} languages: use fewer buckets or raise {BROADCAST_BYTES_KEY}"
        )
    # The totals array holds the flattened matrix, followed by the document count for each language.
    n_cells = len(languages) << ngrams.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells + len(languages), np.int64)
        alphabet = Alphabet()
        for batch in text_batches(batches):
            lang_indices = np.asarray(
                pc.index_in(batch["lang"], pa.array(languages)),
                np.min_scalar_type(n_cells),
            )
            np.add.at(totals[n_cells:], lang_indices, 1)
            for cells in ngrams.cells(
                Characters(decode_texts(batch["text"]), alphabet), lang_indices
            ):
                np.add.at(totals, cells, 1)
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts_df = training_df.withColumn("text", utf8("text")).mapInArrow(
        count_ngrams, "cell long, n long"
    )
    cell_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_cells + len(languages))
    totals[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    observed = np.flatnonzero(totals[n_cells:])
    n_docs, totals = (
        totals[n_cells:][observed],
        totals[:n_cells].reshape(-1, 2**ngrams.bits)[observed] + smoothing,
    )
    log_likelihoods = np.log(totals / totals.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        ngrams,
        [languages[i] for i in observed],
        np.log(n_docs / n_docs.sum()),
        log_likelihoods,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows identified as one of the model's languages with a score of at least ``min_score``.

    All columns are preserved. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    return documents.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
