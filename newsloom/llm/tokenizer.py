"""Tokenization using a vocabulary file from the ``tokenizers`` library.

BPE tokenizers encode each word independently, and most words in a corpus are repeats. Texts are therefore split into
pieces at boundaries no token can span. Each worker caches recent pieces' ids and calls the library only on a miss.
"""

from __future__ import annotations

import os
import string
from itertools import product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from newsloom.llm.batches import expand_ranges, offsets_from_lengths, value_offsets
from newsloom.llm.hashing import GOLDEN, mix

ENCODE_BYTES = 2**20
_SLOT_BITS, _SLOT_BYTES, _SLOT_IDS = 22, 15, 7
_PIECES_PER_CALL = 256
# Allowed split positions relative to a pair of adjacent bytes.
_BEFORE, _BETWEEN, _BETWEEN_IF_LATIN = 1, 2, 3
_LATIN_LEAD_BYTE = 0xC3
# UTF-8 characters that start with one of these bytes are never whitespace.
_NON_SPACE_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_PROBE_TEXT = (
    "It's a  b \n\nc\nd.\ne, 12 345 über  Σ!? x-ray (yes) can't \t f_g; "
    + " ".join(f"the{mark}and {mark}or" for mark in string.punctuation)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    Intended to be broadcast: the vocabulary is serialized with it, and each worker reuses its encoder across tasks.
    Splitting is disabled if it changes how the tokenizer encodes a probe text.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        vocab_size = max(
            Tokenizer.from_str(self.definition).get_vocab_size(), end_id + 1
        )
        self.id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._load()
        ids, bounds = self._encode_pieces(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _load(self) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._recent = _PieceCache(self.id_type)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = set(string.punctuation + " \n").difference(*added_tokens)
        letters = string.ascii_letters.encode()
        # Split between a letter and a delimiter, and before a space or newline that precedes a word.
        word_prefixes = list(
            product(b" \n", letters + string.digits.encode() + _NON_SPACE_LEAD_BYTES)
        )
        self._word_openings = set(map(bytes, word_prefixes))
        self._cuts = np.zeros((256, 256), np.uint8)
        self._cuts[tuple(zip(*product(letters, map(ord, delimiters))))] = _BETWEEN
        accented = (
            chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha()
        )
        self._cuts[tuple(zip(*product(accented, map(ord, delimiters))))] = (
            _BETWEEN_IF_LATIN
        )
        self._cuts[tuple(zip(*word_prefixes))] = _BEFORE
        probe = "".join(
            [_PROBE_TEXT, *(f" a\n {token} b{token}c" for token in added_tokens)]
        ).encode()
        if (
            self._encode_pieces(pa.array([probe]))[0].tobytes()
            != self._encode_apart([probe])[0]
        ):
            self._cuts[:], self._word_openings, self._recent = (
                0,
                set(),
                _PieceCache(self.id_type),
            )

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = value_offsets(texts)
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        split_rules = self._cuts.ravel()[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = split_rules == _BEFORE
        is_boundary[1:-1] |= split_rules == _BETWEEN
        is_boundary[2:-1] |= (split_rules[1:] == _BETWEEN_IF_LATIN) & (
            content[:-2] == _LATIN_LEAD_BYTE
        )
        is_boundary[offsets - offsets[0]] = True
        bounds = np.flatnonzero(is_boundary)
        keys = _PieceCache.keys_of(content, bounds)
        counts, cached_ids = self._recent.recall(keys)
        is_miss = counts < 0
        misses = split_bytes(content, bounds).filter(is_miss).dictionary_encode()
        encoded = pa.array(
            self._ids_of(misses.dictionary.to_pylist()), pa.binary()
        ).take(misses.indices)
        counts[is_miss] = np.diff(value_offsets(encoded)) // self.id_type.itemsize
        new_ids = np.frombuffer(
            encoded.buffers()[2] or b"", self.id_type, counts[is_miss].sum()
        )
        self._recent.remember(keys[:, is_miss], counts[is_miss], new_ids)

        is_new_id = np.repeat(is_miss, counts)
        ids = np.empty(len(is_new_id), self.id_type)
        ids[is_new_id], ids[~is_new_id] = new_ids, cached_ids
        return (
            ids,
            offsets_from_lengths(counts)[bounds.searchsorted(offsets - offsets[0])],
        )

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        ids_by_piece = {}
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            words = [piece for piece in batch if piece[:2] in self._word_openings]
            ids_by_piece.update(zip(words, self._encode_together(words)))
            remaining = [piece for piece in batch if piece not in ids_by_piece]
            ids_by_piece.update(zip(remaining, self._encode_apart(remaining)))
        return list(map(ids_by_piece.get, pieces))

    def _encode_apart(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode pieces as one string, which is twice as fast. Concatenating is safe because each starts a word."""
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode("".join(texts), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        bounds = token_starts.searchsorted(offsets_from_lengths(list(map(len, texts))))
        return split_bytes(np.array(encoding.ids, self.id_type), bounds).to_pylist()


class _PieceCache:
    """A fixed-size, direct-mapped cache from short pieces to token ids. A collision evicts the existing entry.

    Each slot stores a piece's bytes and length packed into two integers, followed by its token ids and their count.
    """

    def __init__(self, id_type: np.dtype):
        self._slots = np.zeros(
            2**_SLOT_BITS,
            [("key", "<u8", 2), ("ids", id_type, _SLOT_IDS), ("count", id_type)],
        )

    @staticmethod
    def keys_of(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Build each piece's cache key from its first 15 bytes and a trailing length byte."""
        padded = np.pad(content, (0, 16))
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = np.diff(bounds).clip(max=_SLOT_BYTES + 1)
        high, low = np.array(
            [
                divmod(256 ** min(n, _SLOT_BYTES) - 1, 2**64)
                for n in range(_SLOT_BYTES + 2)
            ],
            "<u8",
        ).T
        length_tags = lengths.astype("<u8") << 56
        return np.array(
            [
                windows[bounds[:-1]] & low[lengths],
                windows[8:][bounds[:-1]] & high[lengths] | length_tags,
            ]
        )

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's token count (-1 on a cache miss) and the concatenated token ids of the hits."""
        slots = self._slots.take(self._places(keys))
        is_hit = (slots["key"][:, 0] == keys[0]) & (slots["key"][:, 1] == keys[1])
        counts = slots["count"] * is_hit
        stride, ids_offset = (
            n // counts.itemsize for n in (slots.itemsize, slots.dtype.fields["ids"][1])
        )
        _, positions = expand_ranges(
            ids_offset + stride * np.arange(len(slots)), counts
        )
        return (
            np.where(is_hit, counts, np.int64(-1)),
            slots.view(counts.dtype)[positions],
        )

    def remember(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Cache the pieces that are small enough to fit in a slot."""
        cacheable = np.flatnonzero(
            (keys[1] >> 56 <= _SLOT_BYTES) & (counts <= _SLOT_IDS)
        )
        entries = np.zeros(len(cacheable), self._slots.dtype)
        entries["key"], entries["count"] = keys.T[cacheable], counts[cacheable]
        entries["ids"] = np.pad(ids, (0, _SLOT_IDS))[
            offsets_from_lengths(counts)[cacheable, None] + np.arange(_SLOT_IDS)
        ]
        self._slots.put(self._places(keys[:, cacheable]), entries)

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return (mix(keys[0] + keys[1] * np.uint64(GOLDEN)) >> (64 - _SLOT_BITS)).view(
            np.intp
        )


def split_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one row per slice of ``values`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
