"""Helpers for running NumPy code on Arrow batches inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Vectorized code needs roughly 50x the text size in working memory, so texts are processed in chunks of this size.
CHUNK_BYTES = 512 * 1024


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is at most ``limit``."""
    slice_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    ]


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield small chunks of rows, each paired with its ``text`` column as bytes."""
    for batch in batches:
        for chunk in _slice_texts(batch["text"]):
            yield batch[chunk], texts_to_bytes(batch["text"][chunk])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that takes a chunk of texts as bytes, and any other columns as arrays."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *other_cols = columns
        chunks = _slice_texts(texts) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                func(texts_to_bytes(texts[chunk]), *(col[chunk] for col in other_cols))
                for chunk in chunks
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal ``keys``, using null-safe equality."""
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. The caller must bound the group size.

    Unlike a grouped UDF, this allows thousands of small groups to be processed in one call.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_start = int(find_group_starts(combined, keys)[-1])
        pending = [combined[last_start:]]
        if last_start:
            yield combined[:last_start]
    yield from pending


class WorkerSingleton:
    """An object that each Python worker builds lazily from broadcast data and caches across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: object
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]

    def release(self) -> None:
        """Unpersist the broadcast on the executors. It is resent if it is used again."""
        self._slot.unpersist()


def _slice_texts(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)
