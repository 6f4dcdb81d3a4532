"""Vectorized multi-pattern search over byte strings.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). To vectorize the scan, the
text is split into short segments with one cursor each, and all cursors advance in lockstep.
"""

from collections.abc import Iterator

import numpy as np

from assayhouse.llm.batches import slice_by_size, concat_ranges
from assayhouse.llm.words import LEADING_BYTE_MASKS, sliding_uint64_view

_SEGMENT_BYTES = 512
_CANDIDATE_BATCH_SIZE = 256 * 1024
# A table's shortest pattern caps its shifts, so patterns are partitioned into separate tables at these lengths.
_LENGTH_CLASSES = (8, 20)
_MAX_WINDOW, _PREFIX_BITS = 64, 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A set of non-empty byte patterns, indexed for searching.

    Pattern ``i`` is the ``sizes[i]`` bytes of ``data`` at ``starts[i]``. Patterns may overlap in ``data`` and
    are never copied individually.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self._bytes = sliding_uint64_view(data)
        self._starts = starts
        self.sizes = sizes
        length_classes = np.searchsorted(_LENGTH_CLASSES, self.sizes, side="right")
        ids_by_class = [
            np.flatnonzero(length_classes == class_id)
            for class_id in np.unique(length_classes)
        ]
        self._tables = [
            _SearchTables(self._bytes, starts[ids], ids, sizes[ids])
            for ids in ids_by_class
        ]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern ID of every match in ``text``, including overlapping matches."""
        text_view = sliding_uint64_view(text)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            matches += (
                self._confirm(text_view, *batch)
                for batch in tables.candidates(text_view)
            )
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _confirm(
        self, text_view: np.ndarray, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidates by comparing eight bytes at a time, dropping each at its first mismatch."""
        is_match = starts + self.sizes[pattern_ids] <= len(text_view)
        active, offset = np.flatnonzero(is_match), 0
        while len(active):
            remaining = self.sizes[pattern_ids[active]] - offset
            diff = (
                text_view[starts[active] + offset]
                ^ self._bytes[self._starts[pattern_ids[active]] + offset]
            )
            is_match[active] = diff & LEADING_BYTE_MASKS[np.minimum(remaining, 8)] == 0
            active = active[is_match[active] & (remaining > 8)]
            offset = offset + 8
        return np.stack((starts[is_match], pattern_ids[is_match]))


class _SearchTables:
    """Shift table and suffix hash buckets built from the first ``window`` bytes of a group of patterns.

    A common suffix can put thousands of patterns in one bucket, so each bucket is sorted by prefix hash and
    only patterns whose prefix hash also matches the text are verified.
    """

    def __init__(
        self,
        pattern_view: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        sizes: np.ndarray,
    ):
        self.window = min(int(sizes.min()), _MAX_WINDOW)
        self.block = min(8, self.window // 2 + 1)
        self.last = self.window - self.block
        self.n_bits = min(24, (8 * len(pattern_ids) * (self.last + 1)).bit_length() + 2)
        # Maps the hash of the window's last block to the smallest shift that aligns that block with a pattern.
        self.shifts = np.full(1 << self.n_bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shifts[self._hashes(pattern_view, starts + offset, self.n_bits)] = (
                self.last - offset
            )
        self.bucket_keys, self.bucket_patterns = self._by_bucket(
            pattern_view, starts, pattern_ids.astype(np.int32)
        )

    def candidates(
        self, text_view: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches as start offsets and pattern IDs."""
        zero_shift_starts = self._unshiftable(text_view)
        keys, starts = self._by_bucket(text_view, zero_shift_starts, zero_shift_starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, side="right") - bucket_starts
        for batch in slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            entry_indices = concat_ranges(bucket_starts[batch], counts[batch])
            yield np.repeat(starts[batch], counts[batch]), self.bucket_patterns[
                entry_indices
            ]

    def _unshiftable(self, text_view: np.ndarray) -> np.ndarray:
        n_starts = len(text_view) - self.window + 1
        cursors = np.arange(0, n_starts, _SEGMENT_BYTES)
        limits = np.minimum(cursors + _SEGMENT_BYTES, n_starts)
        zero_shift_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._hashes(text_view, cursors + self.last, self.n_bits)
            ]
            zero_shift_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(zero_shift_starts)

    def _by_bucket(
        self, view: np.ndarray, starts: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Key each window by its suffix and prefix hashes. Return the sorted keys and ``values`` in that order."""
        buckets = self._hashes(view, starts + self.last, self.n_bits)
        keys = buckets << _PREFIX_BITS | self._hashes(view, starts, _PREFIX_BITS)
        order = np.argsort(keys)
        return keys[order], values[order]

    def _hashes(
        self, view: np.ndarray, positions: np.ndarray, n_bits: int
    ) -> np.ndarray:
        blocks = view[positions] & LEADING_BYTE_MASKS[self.block]
        return (blocks * _HASH_MULTIPLIER >> np.uint64(64 - n_bits)).view(np.int64)
