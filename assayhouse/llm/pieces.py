"""Pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes independently.

Pieces are the matches of ``SPLIT_PATTERN``: contractions; runs of letters, numbers or other symbols, each with
an optional leading space; and whitespace. A piece boundary depends only on the surrounding characters, so
splitting is vectorized over a whole batch of texts, which is many times faster than regex matching.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayhouse.functions.text import WHITESPACE
from assayhouse.llm.batches import sizes_to_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_WHITESPACE_CODE_POINTS = list(map(ord, WHITESPACE))
_UNKNOWN, _LETTER, _NUMBER, _BLANK, _SIGN = range(5)


class PreTokenizer:
    """Finds piece boundaries. Character classes are looked up lazily and cached per code point."""

    def __init__(self) -> None:
        self._known = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._of_ascii = self._classes(np.arange(128)).tobytes().ljust(256, b"\0")

    def split(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of valid UTF-8 ``texts`` and a mask of the bytes that end a piece."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        classes = self._byte_classes(joined, data)
        # Boundary masks have one entry before each byte, plus one after the last byte.
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[sizes_to_offsets([len(text) for text in texts])] = True
        is_class_change = classes[1:] != classes[:-1]
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= is_class_change & (data[:-1] != ord(" "))

        # Split before the last character of a whitespace run, unless the run ends the text.
        last_whitespace = np.flatnonzero(
            is_class_change & (classes[:-1] == _BLANK) & ~is_text_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes + 1
            for letter in suffix:
                positions = positions[~is_text_boundary[positions]]
                positions = positions[data[positions] == letter] + 1
            is_boundary[positions - len(suffix)], is_boundary[positions] = False, True
        return data, is_boundary[1:]

    def _byte_classes(self, joined: bytes, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(joined.translate(self._of_ascii), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        uncached = np.unique(code_points[self._known[code_points] == _UNKNOWN])
        characters = pa.array(map(chr, uncached), pa.string())
        masks = [
            np.asarray(predicate(characters))
            for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
        ]
        self._known[uncached] = np.select(
            [*masks, np.isin(uncached, _WHITESPACE_CODE_POINTS)],
            [_LETTER, _NUMBER, _BLANK],
            _SIGN,
        )
        return self._known[code_points]
