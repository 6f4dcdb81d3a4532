"""Detect near-duplicate documents by comparing SimHash fingerprints in bit slices.

Fingerprints are deduplicated first, which collapses exact copies. They are then bucketed using the pigeonhole
principle (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007): with the bits split into
``max_distance + 2`` blocks, two near-duplicate fingerprints match on at least two whole blocks. An oversized
bucket is split recursively on its remaining bits. This loses no edges and always terminates, since a bucket
with ``n`` bits left holds at most ``2 ** n`` distinct fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm import batches
from assayhouse.llm.bit_slices import BITS, unpack_bits, pack_bits, find_near_pairs
from assayhouse.llm.components import find_component_roots
from assayhouse.llm.documents import DOC_KEY, select_keyed_texts, select_one_per_key
from assayhouse.llm.words import Words, spelling
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import configure_session, materialize

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
_HASH_SEED = 42
_LOWERCASE_NORMALIZATION = spelling(fold_case=True)
_BUCKET_KEY = ["mask", "masked"]
# Single-bit masks as signed Spark longs, so the mask for the highest bit is negative.
_SIGNED_BIT_MASKS = (1 << np.arange(BITS)).tolist()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64
    of more than half of the text's shingles. A text shorter than a shingle counts as one shingle, and null or
    wordless texts have fingerprint zero. Fingerprints within Hamming distance ``max_distance`` share an edge.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    """
    members = _assign_clusters(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return skew_safe_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the smallest id, even if that id is duplicated."""
    members = _assign_clusters(docs, shingle_words, max_distance)
    return select_one_per_key(
        docs,
        members.groupBy("root")
        .agg(F.min(F.struct(*DOC_KEY)).alias("key"))
        .select("key.*"),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = 4096
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct near-duplicate ``fingerprint`` values. Edges may repeat.

    ``bucket_size`` limits how many fingerprints a task compares pairwise and does not affect the result.
    """
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"max_distance must be between 0 and {BITS - 2}")
    configure_session(fingerprints.sparkSession)
    # Any bucket larger than this has enough unmasked bits to be split again.
    capacity = max(bucket_size, 2 ** min(max_distance + 1, BITS - 2))
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ).distinct()
    masks, final_buckets = [0], []
    while masks:
        map_entries = (
            F.lit(item)
            for mask in masks
            for item in (mask, _refine_mask(mask, max_distance))
        )
        child_masks = F.create_map(*map_entries).cast("map<long, array<long>>")[
            F.col("mask")
        ]
        bucketed = pending.withColumn("mask", F.explode(child_masks)).selectExpr(
            "*", "fingerprint & mask AS masked"
        )
        if final_buckets:
            # Different buckets can produce the same child bucket, so deduplicate to avoid double counting.
            bucketed = bucketed.distinct()
        bucket_counts = bucketed.groupBy(_BUCKET_KEY).count().where("count > 1")
        members = materialize(
            skew_safe_join(bucketed, bucket_counts, _BUCKET_KEY, "inner")
        )
        final_buckets.append(members.where(F.col("count") <= capacity))
        pending = members.where(F.col("count") > capacity).select("fingerprint", "mask")
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    buckets = (
        reduce(DataFrame.unionByName, final_buckets)
        .drop("count")
        .repartition(*_BUCKET_KEY)
    )
    sorted_buckets = buckets.sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
    return sorted_buckets.mapInArrow(
        partial(_compare_buckets, max_distance), "a long, b long"
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and fingerprint, with its cluster's minimum fingerprint as ``root``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    configure_session(docs.sparkSession)
    fingerprint = batches.make_text_udf(
        partial(_compute_fingerprints, shingle_words), "long"
    )("text")
    hashed = materialize(
        select_keyed_texts(docs).select(
            "doc_id", *DOC_KEY, fingerprint.alias("fingerprint")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(hashed, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return skew_safe_join(hashed, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Int64Array:
    counts, shingles = Words.of(texts, _LOWERCASE_NORMALIZATION).shingles(shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        np.uint64,
        len(shingles),
    )
    bit_counts = np.zeros((len(texts), BITS), np.uint32)
    for text_bit_counts, (start, stop) in zip(
        bit_counts, pairwise(batches.sizes_to_offsets(counts))
    ):
        unpack_bits(hashes[start:stop]).sum(
            axis=0, dtype=np.uint32, out=text_bit_counts
        )
    return pa.array(pack_bits(bit_counts > counts[:, None] // 2).view(np.int64))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return child masks such that near-duplicates matching under ``mask`` also match under at least one."""
    free_bits = [bit for bit in _SIGNED_BIT_MASKS if not mask & bit]
    n_blocks = max_distance + 2
    blocks = [sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _is_canonical_bucket(max_distance: int, mask: int, difference: int) -> bool:
    """Check whether ``mask`` is reached by always taking the first child mask under which the pair matches."""
    current = 0
    while current != mask and current & mask == current:
        current = next(
            child
            for child in _refine_mask(current, max_distance)
            if not child & difference
        )
    return current == mask


def _compare_buckets(
    max_distance: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges. A pair can share many buckets, so only its canonical bucket emits it."""
    is_canonical = cache(partial(_is_canonical_bucket, max_distance))
    for batch in batches.rebatch_by_group(rows, _BUCKET_KEY):
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        bounds = np.append(
            batches.find_group_starts(batch, _BUCKET_KEY), batch.num_rows
        )
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        for left, right in find_near_pairs(
            fingerprints.view(np.uint64), bucket_ends, max_distance
        ):
            a, b = fingerprints[left], fingerprints[right]
            should_emit = np.fromiter(
                map(is_canonical, masks[left].tolist(), (a ^ b).tolist()), bool
            )
            yield pa.record_batch({"a": a[should_emit], "b": b[should_emit]})
