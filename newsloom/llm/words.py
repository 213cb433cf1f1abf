"""Vectorized tokenization of text batches into flat character and word hash arrays, with no Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from newsloom.llm.batches import offsets_from_lengths, text_batches
from newsloom.llm.hashing import SpanHashes, mix

# Character classes. Digits and letters come last so that a single comparison selects alphanumeric characters.
SPACE, SYMBOL, DIGIT, LETTER = range(4)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


class Alphabet:
    """Lookup tables for the character class and lowercase form of every Unicode code point. Built once per task."""

    def __init__(self):
        self.lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self.lower.view("U1")
        self.kinds = np.full(len(characters), SYMBOL, np.uint8)
        self.kinds[np.strings.isspace(characters)] = SPACE
        self.kinds[np.strings.isdecimal(characters)] = DIGIT
        self.kinds[np.strings.isalpha(characters)] = LETTER
        uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
        self.lower[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes.tolist()
        ]


class Characters:
    """The code points of concatenated, newline-terminated texts. Text ``i`` starts at ``text_starts[i]``."""

    def __init__(self, texts: Sequence[str], alphabet: Alphabet):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.kinds = alphabet.kinds.take(self.codes)
        self.lower = alphabet.lower.take(self.codes)
        self.text_starts = offsets_from_lengths([len(text) + 1 for text in texts])

    def words(self, min_char_class: int) -> Words:
        """Tokenize into runs of characters whose class is at least ``min_char_class``.

        ``SYMBOL`` splits on whitespace, and ``DIGIT`` splits on both whitespace and symbols.
        """
        boundaries = np.flatnonzero(
            np.diff(self.kinds >= min_char_class, prepend=False)
        )
        return Words(self, boundaries[0::2], boundaries[1::2])


class Words:
    """Word spans over ``Characters``, with case-insensitive hashes.

    Word ``i`` belongs to text ``owners[i]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, characters: Characters, starts: np.ndarray, ends: np.ndarray):
        self.characters = characters
        self.starts = starts
        self.ends = ends
        self.spelling = SpanHashes(characters.lower)
        self.hashes = mix(self.spelling.of(starts, ends))
        self.bounds = starts.searchsorted(characters.text_starts)
        self.owners = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, within each text, of the spans from word ``first`` through ``last``."""
        text_offsets = self.characters.text_starts[self.owners[first]]
        return self.starts[first] - text_offsets, self.ends[last] - text_offsets


def split_on_whitespace(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield small batches, each paired with the whitespace-delimited words of its ``text`` column."""
    alphabet = Alphabet()
    for batch in text_batches(batches):
        yield batch, Characters(decode_texts(batch["text"]), alphabet).words(SYMBOL)
