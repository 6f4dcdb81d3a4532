"""Vectorized word tokenization of text batches, backed by flat arrays."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from assayhouse.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

SPACE = ord(" ")
ASCII_WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bit flags for the character classes present in a word.
LOWER, UPPER, DIGIT, NON_ASCII, PAUSE, EXCLAMATION, ADDRESS, SYMBOL = (
    1 << bit for bit in range(8)
)
_BYTES_BY_CHAR_CLASS = {
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    NON_ASCII: bytes(range(128, 256)),
    PAUSE: b".,;:",
    EXCLAMATION: b"!?",
    ADDRESS: b"@/",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, members in _BYTES_BY_CHAR_CLASS.items()
            if byte in members
        ),
        SYMBOL,
    )
    for byte in range(256)
)

# LEADING_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def spelling(separators: bytes = ASCII_WHITESPACE, fold_case: bool = False) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


NO_NORMALIZATION = spelling()


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    ``data`` holds a leading space, then every word followed by one space. Word ``i`` and its trailing space are
    ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` contains the words ``firsts[t]:firsts[t + 1]``. ``sources``
    holds the byte offset of each word in its original text.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], table: bytes = NO_NORMALIZATION) -> "Words":
        """Tokenize UTF-8 texts using a translation table built by ``spelling``."""
        normalized = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(table), np.uint8
        )
        in_word = normalized != SPACE
        word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        first_word_indices = np.searchsorted(word_starts, text_starts)
        data = normalized[np.concatenate(([True], in_word[1:] | in_word[:-1]))]
        source_offsets = word_starts - np.repeat(
            text_starts[:-1], np.diff(first_word_indices)
        )
        return cls(
            data, np.flatnonzero(data == SPACE) + 1, first_word_indices, source_offsets
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts())

    def sizes(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.bounds) - 1

    def kinds(self) -> np.ndarray:
        """Return a bitmask of the character classes in each word."""
        flags = np.frombuffer(
            self.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        ) * (self.data != SPACE)
        return np.bitwise_or.reduceat(flags, self.bounds[:-1])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        sizes = self.sizes()
        view = sliding_uint64_view(self.data)
        hashes = view[self.bounds[:-1]] & LEADING_BYTE_MASKS[np.minimum(sizes, 8)]
        long_words = np.flatnonzero(sizes > 8)
        n_blocks = (sizes[long_words] - 1) // 8
        indices = np.repeat(long_words, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        blocks = (
            view[self.bounds[indices] + offsets]
            & LEADING_BYTE_MASKS[np.minimum(sizes[indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            hash_combine(offsets, blocks), sizes_to_offsets(n_blocks)[:-1]
        )
        return hash_combine(sizes, hashes)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based, collision-free IDs that are only valid within this batch."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        word_array = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        return word_array.dictionary_encode().indices.to_numpy() + 1

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of word n-grams per text, and each n-gram's start and exclusive stop word index.

        Each n-gram has ``size`` words, except that a shorter, non-empty text yields a single n-gram.
        """
        counts = self.counts()
        widths = np.minimum(counts, size)
        n_ngrams = np.where(counts > 0, counts - widths + 1, 0)
        starts = concat_ranges(self.firsts[:-1], n_ngrams)
        return n_ngrams, starts, starts + np.repeat(widths, n_ngrams)

    def run_numbers(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a dense, 0-based ID for each n-gram. IDs are equal if and only if the n-grams are equal."""
        word_ids = self.numbers()
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range((stops - starts).max(initial=0)):
            next_word_ids = word_ids.take(starts + offset, mode="clip") * (
                starts + offset < stops
            )
            _, ngram_ids = np.unique(
                ngram_ids << 32 | next_word_ids, return_inverse=True
            )
        return ngram_ids

    def shingles(self, size: int) -> tuple[np.ndarray, list[bytes]]:
        """Return the number of n-grams per text (see ``runs``), and every n-gram as space-joined words."""
        n_ngrams, start_words, stop_words = self.runs(size)
        starts = self.bounds[start_words]
        stops = self.bounds[stop_words] - 1
        data = self.data.tobytes()
        return n_ngrams, [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset of ``data`` as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine ordered pairs of integers into uniformly distributed 64-bit hashes."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN + second.astype(
        np.uint64, copy=False
    )
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0
