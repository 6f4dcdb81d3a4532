"""Exact top-k inner product search with term-at-a-time scoring.

Queries are hash-partitioned into blocks and candidates into shards, and each (block, shard) pair is processed
in a task of bounded size. The task builds an inverted index for both sides, accumulates each term's weighted
postings into a dense score array, and selects the shard's top k. A final step merges the per-shard results.
Nothing is broadcast, so the query table can be as large as the candidate table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayhouse.session import configure_session

_HIT_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "query_hash", "vec_id", "score"), pa.int64())
)
_QUERY_BATCH_SIZE = 64
_MAX_SCORE = 2**63 - 1


def quantise(vector: Column | str, scale: float = 64.0) -> Column:
    """Convert a dense vector to a sparse map from position to ``floor(scale * x)``, omitting zeros.

    Returns null if the vector is null or has a null or non-finite component.
    """
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    entries = F.transform(
        vector,
        lambda x, position: F.struct(position, F.floor(x.cast("double") * scale)),
    )
    return F.when(
        is_finite,
        F.map_filter(F.map_from_entries(entries), lambda _, weight: weight != 0),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_size: int = 2048,
    shard_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``weights``, a map from integer terms to integers; a missing term or null
    weight counts as zero. Rows with a null id or map are ignored, and a query never matches its own id. Ties
    are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all. Duplicate
    candidates are kept, duplicate queries are deduplicated, and different vectors with the same query id are
    ranked separately. Scores are clamped to the signed 64-bit range.
    """
    if min(k, block_size, shard_size) < 1:
        raise ValueError("k, block_size and shard_size must be positive")
    configure_session(queries.sparkSession)
    queries = _to_sparse_arrays(queries)
    candidates = _to_sparse_arrays(candidates)
    n_blocks = queries.count() // block_size + 1
    n_shards = candidates.count() // shard_size + 1

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        bucketed = df.withColumn(
            bucket_col, F.pmod("row_hash", F.lit(n_buckets)).cast("int")
        )
        return bucketed.withColumn(replica_col, replica_ids).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_shard(block, shard, k), _HIT_SCHEMA)

    # Collapse duplicate rows before partitioning so that copies of one row cannot skew a shard.
    candidate_counts = candidates.groupBy(candidates.columns).agg(
        F.least(F.count("*"), F.lit(k)).alias("copies")
    )
    blocks = partition_and_replicate(
        queries.distinct(), "block", n_blocks, "shard", n_shards
    )
    shards = partition_and_replicate(
        candidate_counts, "shard", n_shards, "block", n_blocks
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        blocks.cogroup(shards)
        .applyInArrow(search, from_arrow_schema(_HIT_SCHEMA))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _to_sparse_arrays(vectors: DataFrame) -> DataFrame:
    """Split each map into term and weight arrays, which are far smaller than pairs to replicate across tasks."""
    non_null = vectors.select(F.col("vec_id").cast("long"), "weights").dropna()
    hashed = non_null.withColumn(
        "row_hash", F.xxhash64("vec_id", F.map_entries("weights"))
    )
    return hashed.withColumns(
        {"terms": F.map_keys("weights"), "weights": F.map_values("weights")}
    )


@dataclass(frozen=True)
class _Postings:
    """An inverted index: the ``rows`` and ``weights`` of ``terms[t]`` are at ``bounds[t]:bounds[t + 1]``."""

    n_rows: int
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    longest_row: float

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Postings":
        term_lists = vectors["terms"].combine_chunks()
        all_terms = term_lists.flatten().to_numpy()
        order = np.argsort(all_terms, kind="stable")
        terms, starts = np.unique(all_terms[order], return_index=True)
        rows = term_lists.value_parent_indices().to_numpy()[order]
        weights = (
            vectors["weights"].combine_chunks().flatten().fill_null(0).to_numpy()[order]
        )
        max_norm = math.sqrt(
            np.bincount(rows, weights.astype(float) ** 2).max(initial=1)
        )
        return cls(
            len(term_lists),
            terms,
            np.append(starts, len(order)),
            rows,
            weights,
            max_norm,
        )

    def of_term(self, term_idx: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        postings = slice(self.bounds[term_idx], self.bounds[term_idx + 1])
        return self.rows[postings], self.weights[postings].astype(dtype)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    if not block.num_rows or not shard.num_rows:
        return
    shard = shard.take(
        np.repeat(np.arange(shard.num_rows), shard["copies"].to_numpy())
    ).sort_by("vec_id")
    index = _Postings.of(shard)
    vec_ids = shard["vec_id"].to_numpy()
    for offset in range(0, block.num_rows, _QUERY_BATCH_SIZE):
        queries = block.slice(offset, _QUERY_BATCH_SIZE)
        query_ids = queries["vec_id"].to_numpy()
        scores = _accumulate_scores(_Postings.of(queries), index)
        rows, cols = _select_top_k(scores, query_ids[:, None] == vec_ids, k)
        arrays = [
            query_ids[rows],
            queries["row_hash"].to_numpy()[rows],
            vec_ids[cols],
            scores[rows, cols],
        ]
        yield pa.record_batch(
            [array.astype(np.int64) for array in arrays], schema=_HIT_SCHEMA
        )


def _accumulate_scores(queries: _Postings, index: _Postings) -> np.ndarray:
    """Compute the score matrix, one row per query, using the narrowest integer dtype that cannot overflow."""
    score_bound = queries.longest_row * index.longest_row
    dtype = next(
        (
            int_type
            for int_type in (np.int16, np.int32, np.int64)
            if score_bound < 0.99 * np.iinfo(int_type).max
        ),
        object,
    )
    scores = np.zeros((index.n_rows, queries.n_rows), dtype)
    _, query_terms, index_terms = np.intersect1d(
        queries.terms, index.terms, assume_unique=True, return_indices=True
    )
    for query_term, index_term in zip(query_terms, index_terms):
        query_rows, query_weights = queries.of_term(query_term, dtype)
        index_rows, index_weights = index.of_term(index_term, dtype)
        if 8 * len(query_rows) < queries.n_rows:
            scores[np.ix_(index_rows, query_rows)] += np.outer(
                index_weights, query_weights
            )
        else:
            # When many queries contain the term, a zero-padded dense update is faster than indexing single cells.
            dense_weights = np.zeros(queries.n_rows, dtype)
            dense_weights[query_rows] = query_weights
            scores[index_rows] += np.outer(index_weights, dense_weights)
    if dtype is object:
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    return np.ascontiguousarray(scores.T)


def _select_top_k(
    scores: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lower column index."""
    scores = np.where(is_excluded, np.iinfo(scores.dtype).min, scores)
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    rows, cols = np.nonzero((scores >= threshold) & ~is_excluded)
    order = np.lexsort((scores[rows, cols] == threshold[rows, 0], rows))
    selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[selected], cols[selected]
