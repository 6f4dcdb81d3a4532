"""Remove passages duplicated from earlier documents, using prefix-partitioned suffix trees.

A corpus-wide suffix tree does not fit on one machine, so it is built as independent subtrees (Mansour et al.,
"ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings", 2011):

1. Sample suffixes to keep the tree sparse. Each window of ``min_words`` words selects its minimizer: the
   suffix whose *stem* (first few words) has the lowest hash. Identical windows select the same offset, so no
   repeat is lost, and adjacent windows usually share a minimizer, so about one suffix in eighteen remains.
2. Count stems and drop those found in only one document, since they cannot lead to a cross-document node.
3. Partition the remaining suffixes by the shortest prefix whose group is small enough: from one word for a
   rare prefix up to the whole stem for a common one.
4. Fetch the words for those suffixes only. A task builds each group's subtree, comparing words exactly, and
   left-extends its deep internal nodes into repeats. Overlapping repeats are merged into maximal ones.

A skewed stem that is too frequent for one group, as in a page copied a billion times, is salted into slices.
Each slice reduces a repeat to its earliest document, and only those are compared across slices.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.llm import batches
from assayhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    select_keyed_texts,
    join_results,
)
from assayhouse.llm.suffix_tree import find_repeated_windows
from assayhouse.llm.words import Words, hash_combine, spans_to_mask
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import configure_session, materialize

_STEM_SCHEMA = f"{DOC_KEY_DDL}, stem long, n_suffixes long"
_LEAF_SCHEMA = f"{DOC_KEY_DDL}, prefix long, slice long, passage binary, n_before long, positions array<long>"
_REPEAT_SCHEMA = f"{DOC_KEY_DDL}, positions array<long>, start long, end long, unsettled_window binary"
_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_GROUP_KEY = ("prefix", "slice")
_UNSLICED, _HEATS = -1, 4096


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, group_size: int = 512
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace and words are compared exactly. All windows are matched against the
    original input, so the first document with a passage keeps it, including repeats within that document and
    in rows with the same id. ``group_size`` roughly caps the suffixes per subtree and does not affect the result.

    Returns every row with the deduplicated ``text`` (null stays null), the original ``n_words``, ``n_removed``,
    and ``removed_spans``: the maximal removed ranges as zero-based word offsets with an exclusive end.
    """
    if min_words < 1 or group_size < 1:
        raise ValueError("min_words and group_size must be positive")
    leaves = partition_suffixes(select_keyed_texts(docs), min_words, group_size)
    spans = _collect_spans_by_document(
        leaves.mapInArrow(partial(_search_subtrees, min_words), _REPEAT_SCHEMA)
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        deduped = batches.make_text_udf(_remove_spans, _DEDUPED_TEXT_SCHEMA)(
            "text", result["spans"]
        )
        stats = {
            name: deduped[name] for name in ("n_words", "n_removed", "removed_spans")
        }
        return {"text": F.when(F.isnotnull("text"), deduped["text"]), **stats}

    return join_results(docs, spans, build_output_columns)


def partition_suffixes(texts: DataFrame, min_words: int, group_size: int) -> DataFrame:
    """Return all subtree leaves with their passages, partitioned and sorted by ``prefix`` and ``slice``."""
    configure_session(texts.sparkSession)
    sampler = _SuffixSampler(min_words)
    stems = materialize(texts.mapInArrow(partial(_count_stems, sampler), _STEM_SCHEMA))
    candidates = texts.join(
        _find_shared_stems(stems, sampler, group_size), list(DOC_KEY)
    )
    leaves = candidates.mapInArrow(partial(_extract_leaves, sampler), _LEAF_SCHEMA)
    return leaves.repartition(*_GROUP_KEY).sortWithinPartitions(*_GROUP_KEY)


@dataclass(frozen=True)
class _SampledSuffixes:
    """Sampled suffixes as word offsets in a batch. Each suffix's windows span ``first`` to ``stop``."""

    text: np.ndarray
    stem: np.ndarray
    start: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class _SuffixSampler:
    """Samples the suffixes of the sparse tree and encodes each stem as an integer.

    The code concatenates a few hash bits for each prefix of 1, 2, 4, ... words, shortest first, so suffixes
    with a common word prefix share a bit prefix. Codes are only used for partitioning, so a collision adds
    work but does not affect the result.
    """

    def __init__(self, min_words: int):
        self.min_words = min_words
        self.n_levels = max(min_words // 3, 1).bit_length()
        self.level_bits = 60 // self.n_levels

    def suffixes(self, words: Words) -> _SampledSuffixes:
        """Return the minimizer suffix of each window, deduplicated across windows that share it."""
        hashes, width = words.hashes(), 1
        codes = self._level_code(hashes)
        for _ in range(1, self.n_levels):
            hashes = hash_combine(hashes[:-width], hashes[width:])
            codes = codes[:-width] << self.level_bits | self._level_code(hashes)
            width *= 2
        windows = batches.concat_ranges(
            words.firsts[:-1], np.maximum(words.counts() - self.min_words + 1, 0)
        )
        minimizers = _find_minimizers(hashes, self.min_words - width + 1)[windows]
        run_bounds = np.flatnonzero(np.diff(minimizers, prepend=-1, append=-1))
        start = minimizers[run_bounds[:-1]]
        first = windows[run_bounds[:-1]]
        last = windows[run_bounds[1:] - 1]
        text_idx = np.searchsorted(words.firsts, start, side="right") - 1
        return _SampledSuffixes(
            text_idx, codes[start], start, first, last + self.min_words
        )

    def prefixes(self, stem: Column) -> Column:
        """Return a stem's prefix codes. A leading sentinel bit encodes length, so longer prefixes are larger."""
        with_sentinel = stem + (1 << self.n_levels * self.level_bits)
        return F.array(
            *(
                F.shiftright(with_sentinel, level * self.level_bits)
                for level in range(self.n_levels)
            )
        )

    def _level_code(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & ((1 << self.level_bits) - 1)


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding-window argmin of the hashes' upper 32 bits, doubling the window up to ``width``."""
    low_mask = np.uint64(2**32 - 1)
    minima = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & low_mask).view(np.int64)


def _count_stems(
    election: _SuffixSampler, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in batches.iter_text_chunks(rows):
        suffixes = election.suffixes(Words.of(texts))
        stems = pa.table(
            batch.select(DOC_KEY)
            .take(suffixes.text)
            .append_column("stem", pa.array(suffixes.stem))
        )
        stem_counts = stems.group_by(stems.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from stem_counts.rename_columns({"count_all": "n_suffixes"}).to_batches()


def _find_shared_stems(
    stems: DataFrame, election: _SuffixSampler, group_size: int
) -> DataFrame:
    """Return the stems each document shares with other documents, each with its target group key."""
    shared_stems = materialize(
        stems.groupBy("stem")
        .agg(
            F.sum("n_suffixes").alias("size"),
            (F.min("order_id") < F.max("order_id")).alias("is_shared"),
        )
        .where("is_shared")
        .select("stem", "size")
    )
    prefixes = election.prefixes(F.col("stem"))
    candidates = shared_stems.withColumn("prefix", F.explode(prefixes))
    oversized = (
        candidates.groupBy("prefix")
        .agg(F.sum("size").alias("load"))
        .where(F.col("load") > group_size)
    )
    groups = (
        skew_safe_join(candidates, materialize(oversized), ["prefix"])
        .where(F.isnull("load") | (F.col("prefix") == prefixes[0]))
        .groupBy("stem", "size")
        .agg(F.min("prefix").alias("prefix"))
    )
    n_slices = F.ceil(F.col("size") / group_size)
    slice_id = F.when(n_slices > 1, F.pmod(F.xxhash64(*DOC_KEY), n_slices)).otherwise(
        _UNSLICED
    )
    target = F.struct("stem", "prefix", slice_id.alias("slice"))
    return (
        skew_safe_join(stems, groups, ["stem"], "inner")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(target).alias("wanted"))
    )


def _extract_leaves(
    election: _SuffixSampler, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the passage around each suffix with a shared stem. Identical passages in a document share a leaf."""
    for batch, texts in batches.iter_text_chunks(rows):
        targets = batch["wanted"].flatten()
        text_indices = batch["wanted"].value_parent_indices().to_pylist()
        target_lookup = {
            key: i
            for i, key in enumerate(
                zip(text_indices, targets.field("stem").to_pylist())
            )
        }
        words = Words.of(texts)
        suffixes = election.suffixes(words)
        data = words.data.tobytes()
        suffix_cols = (
            suffixes.text,
            suffixes.stem,
            words.bounds[suffixes.first],
            words.bounds[suffixes.stop],
            suffixes.start - suffixes.first,
            suffixes.start - words.firsts[suffixes.text],
        )
        leaves = defaultdict(list)
        for text_idx, stem, begin, end, n_before, position in zip(
            *(column.tolist() for column in suffix_cols)
        ):
            if (text_idx, stem) in target_lookup:
                leaves[
                    text_idx, target_lookup[text_idx, stem], data[begin:end], n_before
                ].append(position)
        if leaves:
            text_idx, target_idx, passage, n_before = map(pa.array, zip(*leaves))
            group_cols = {
                name: targets.field(name).take(target_idx) for name in _GROUP_KEY
            }
            leaf_cols = {
                "passage": passage,
                "n_before": n_before,
                "positions": list(leaves.values()),
            }
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in DOC_KEY}
                | group_cols
                | leaf_cols
            )


def _search_subtrees(
    min_words: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans relative to leaf positions, for repeats and each window's earliest occurrence in a slice."""
    for leaves in batches.rebatch_by_group(rows, _GROUP_KEY):
        words = Words.of(batches.texts_to_bytes(leaves["passage"]))
        n_before = leaves["n_before"].to_numpy()
        is_sliced = leaves["slice"].to_numpy() != _UNSLICED
        starts, data = words.firsts[:-1] + n_before, words.data.tobytes()
        order_ids = leaves["order_id"].to_numpy()
        # Every window of a leaf contains its stem, so repeated windows always merge into one span.
        span_starts, span_ends = np.zeros((2, leaves.num_rows), np.int64)
        for extension, suffixes, is_repeat in find_repeated_windows(
            words.numbers(),
            starts,
            n_before,
            words.counts() - n_before,
            order_ids,
            min_words,
        ):
            repeated = suffixes[is_repeat]
            unresolved = suffixes[~is_repeat & is_sliced[suffixes]]
            span_starts[repeated] = -extension
            span_ends[repeated] = np.maximum(span_ends[repeated], min_words - extension)
            if len(unresolved):
                first, start = starts[unresolved] - extension, np.full(
                    len(unresolved), -extension
                )
                windows = [
                    data[a:b]
                    for a, b in zip(
                        words.bounds[first], words.bounds[first + min_words]
                    )
                ]
                yield _build_span_batch(
                    leaves, unresolved, start, start + min_words, pa.array(windows)
                )
        matched = np.flatnonzero(span_ends)
        null_windows = pa.nulls(len(matched), pa.binary())
        yield _build_span_batch(
            leaves, matched, span_starts[matched], span_ends[matched], null_windows
        )


def _build_span_batch(
    leaves: pa.RecordBatch,
    indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: pa.Array,
) -> pa.RecordBatch:
    location_cols = {
        name: leaves[name].take(indices) for name in (*DOC_KEY, "positions")
    }
    return pa.record_batch(
        location_cols | {"start": starts, "end": ends, "unsettled_window": windows}
    )


def _collect_spans_by_document(repeats: DataFrame) -> DataFrame:
    """Resolve duplicate windows across slices and collect each document's spans.

    A window may come from millions of slices, so its earliest occurrence is found in two stages to avoid
    skew: first per salt bucket, then across the bucket minimums.
    """
    window = F.col("unsettled_window")
    doc_hash = F.xxhash64(*DOC_KEY)
    for n_salts in (_HEATS, 1):
        salted_spec = Window.partitionBy(
            window,
            F.when(window.isNull(), doc_hash).otherwise(F.pmod(doc_hash, n_salts)),
        )
        is_earliest = F.col("order_id") == F.min("order_id").over(salted_spec)
        repeats = repeats.withColumn("unsettled_window", F.when(is_earliest, window))
    span = F.struct(
        *((F.col("position") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    occurrences = repeats.where(window.isNull()).withColumn(
        "position", F.explode("positions")
    )
    return occurrences.groupBy(*DOC_KEY).agg(F.collect_set(span).alias("spans"))


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> pa.StructArray:
    """Remove each span and its trailing whitespace, leaving all other bytes unchanged."""
    words = Words.of(texts)
    flat_spans = spans.flatten()
    counts = words.counts()
    # Pad each text by one position so that spans of adjacent texts do not merge.
    offsets = batches.sizes_to_offsets(counts + 1)
    shifts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    is_removed = spans_to_mask(
        *(flat_spans.field(bound).to_numpy() + shifts for bound in ("start", "end")),
        offsets[-1],
    )
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False))
    text_indices = np.searchsorted(offsets, boundaries[::2], side="right") - 1
    starts = boundaries[::2] - offsets[text_indices]
    ends = boundaries[1::2] - offsets[text_indices]

    retained_bounds = defaultdict(lambda: [0])
    for i, start, end in zip(text_indices, starts, ends):
        byte_offsets = words.sources[words.firsts[i] : words.firsts[i + 1]]
        retained_bounds[i] += [
            byte_offsets[start],
            byte_offsets[end] if end < len(byte_offsets) else len(texts[i]),
        ]
    deduped_texts = list(texts)
    for i, bounds in retained_bounds.items():
        deduped_texts[i] = b"".join(
            texts[i][a:b] for a, b in zip(bounds[::2], [*bounds[1::2], None])
        )

    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = {
        "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
        "n_words": counts,
        "n_removed": np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "removed_spans": batches.build_list_array(
            text_indices, removed_spans, len(texts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()
