"""Detect benchmark contamination with a Wu-Manber search for every word n-gram of the benchmark items.

Documents are searched map-side. The benchmark is broadcast in shards of bounded size, with one pass over
the corpus per shard. A single shard requires no shuffle.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm import batches
from assayhouse.llm.documents import (
    DOC_KEY,
    apply_preserving_columns,
    select_keyed_texts,
    with_struct_fields,
    join_results,
)
from assayhouse.llm.words import NOT_ALPHANUMERIC, Words, spans_to_mask, spelling
from assayhouse.llm.wu_manber import PatternSet
from assayhouse.session import configure_session, materialize

WINDOW_WORDS, SHARD_BYTES = 10, 8 * 1024 * 1024
_WORD_NORMALIZATION = spelling(NOT_ALPHANUMERIC, fold_case=True)
_MATCH_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"
_ARRAY_COLUMNS = ("hit_words", "item_ids")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate documents with the n-grams of ``window_words`` words that they share with ``benchmark``.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. An item with fewer words is treated as one n-gram; a text that is null or
    has no words matches nothing. Each broadcast holds at most ``shard_bytes`` of items, or a single larger
    item. Sharding does not affect the result.

    Returns every row with ``n_words``, ``hit_words`` (zero-based positions of the words inside any match),
    ``item_ids`` (distinct, sorted as strings) and ``contaminated``. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = configure_session(docs.sparkSession)
    *earlier_shards, last_shard = (
        batches.WorkerSingleton(spark, _NgramIndex, item_ids, texts, window_words)
        for item_ids, texts in _iter_benchmark_shards(benchmark, shard_bytes)
    )
    marked = with_struct_fields(
        docs,
        _match_shard(last_shard),
        lambda result: {name: result[name] for name in ("n_words", *_ARRAY_COLUMNS)},
    )
    if earlier_shards:
        hits = reduce(
            DataFrame.unionByName,
            (_materialize_hits(docs, shard) for shard in earlier_shards),
        )
        merged = hits.groupBy(*DOC_KEY).agg(
            *(F.flatten(F.collect_set(name)).alias(name) for name in _ARRAY_COLUMNS)
        )
        marked = join_results(marked, merged, _union_array_columns)
    sorted_arrays = {name: F.sort_array(name) for name in _ARRAY_COLUMNS}
    return marked.withColumns(sorted_arrays | {"contaminated": F.size("hit_words") > 0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows that contain no benchmark n-gram, unchanged."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return mark_contamination(df, benchmark, window_words, shard_bytes).where(
            "NOT contaminated"
        )

    return apply_preserving_columns(docs, filter_uncontaminated)


class _NgramIndex:
    """Inverted index from the distinct n-grams of a benchmark shard to the items that contain them."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ):
        words = Words.of(texts, _WORD_NORMALIZATION)
        ngram_counts, start_words, end_words = words.runs(window_words)
        ngram_ids = words.run_numbers(start_words, end_words)
        _, unique_indices = np.unique(ngram_ids, return_index=True)
        # Include the surrounding spaces so that an n-gram only matches on word boundaries.
        byte_starts = words.bounds[start_words[unique_indices]] - 1
        self.patterns = PatternSet(
            words.data,
            byte_starts,
            words.bounds[end_words[unique_indices]] - byte_starts,
        )
        encoded_ids = pa.array(item_ids, pa.string()).dictionary_encode()
        item_codes = np.repeat(
            encoded_ids.indices.fill_null(-1).to_numpy(), ngram_counts
        )
        self.item_ids = encoded_ids.dictionary
        self.used_patterns, self.users = _distinct_pairs(
            ngram_ids[item_codes >= 0], item_codes[item_codes >= 0]
        )

    def match(self, texts: list[bytes]) -> pa.StructArray:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.of(texts, _WORD_NORMALIZATION)
        byte_starts, pattern_ids = self.patterns.search(words.data)
        start_words = np.searchsorted(words.bounds, byte_starts)
        end_words = np.searchsorted(
            words.bounds, byte_starts + self.patterns.sizes[pattern_ids]
        )
        text_ids = np.searchsorted(words.firsts, start_words, side="right") - 1
        within_text = end_words <= words.firsts[text_ids + 1]

        hits = np.flatnonzero(
            spans_to_mask(start_words[within_text], end_words[within_text], len(words))
        )
        hit_text_ids = np.searchsorted(words.firsts, hits, side="right") - 1
        text_ids, pattern_ids = _distinct_pairs(
            text_ids[within_text], pattern_ids[within_text]
        )
        posting_starts = np.searchsorted(self.used_patterns, pattern_ids)
        n_postings = (
            np.searchsorted(self.used_patterns, pattern_ids, side="right")
            - posting_starts
        )
        text_ids, item_codes = _distinct_pairs(
            np.repeat(text_ids, n_postings),
            self.users[batches.concat_ranges(posting_starts, n_postings)],
        )
        columns = {
            "n_words": words.counts(),
            "hit_words": batches.build_list_array(
                hit_text_ids, hits - words.firsts[hit_text_ids], len(texts)
            ),
            "item_ids": batches.build_list_array(
                text_ids, self.item_ids.take(item_codes), len(texts)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[tuple[list[str | None], list[bytes]]]:
    """Yield at least one shard of item ids and texts, fetching one partition at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    item_ids, texts, n_bytes = [], [], 0
    for item_id, text in items.where(F.length("text") > 0).toLocalIterator():
        if texts and n_bytes + len(text) > shard_bytes:
            yield item_ids, texts
            item_ids, texts, n_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        n_bytes += len(text)
    yield item_ids, texts


def _match_shard(shard: batches.WorkerSingleton) -> Column:
    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF a second time.
    match_udf = batches.make_text_udf(
        lambda texts: shard.get().match(texts), _MATCH_SCHEMA
    )
    return match_udf.asNondeterministic()("text")


def _materialize_hits(docs: DataFrame, shard: batches.WorkerSingleton) -> DataFrame:
    matches = (
        select_keyed_texts(docs)
        .select(*DOC_KEY, _match_shard(shard).alias("found"))
        .select(*DOC_KEY, "found.*")
    )
    hits = materialize(matches.where(F.size("hit_words") > 0))
    shard.release()
    return hits


def _union_array_columns(earlier: Column) -> dict[str, Column]:
    return {
        name: F.array_union(name, F.coalesce(earlier[name], F.array()))
        for name in _ARRAY_COLUMNS
    }
