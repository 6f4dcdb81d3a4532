"""Tests for SimHash fingerprints, bit-sliced Hamming distance and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from assayhouse.llm import simhash
from assayhouse.llm.bit_slices import find_near_pairs
from assayhouse.llm.components import find_component_roots
from assayhouse.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_dicts, values

UINT64_MASK = 2**64 - 1


def make_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    fingerprints = [0, UINT64_MASK, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 64])
def test_bit_sliced_hamming_distance_matches_popcount(radius):
    fingerprints = make_clustered_fingerprints(330)
    stops = np.repeat([1, 64, 200, 330], [1, 63, 136, 130])
    actual = [
        pair
        for index_arrays in find_near_pairs(
            np.array(fingerprints, np.uint64), stops, radius
        )
        for pair in zip(*index_arrays)
    ]
    near_pairs = [
        (i, j)
        for i, j in combinations(range(330), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(actual) == [(i, j) for i, j in near_pairs if j < stops[i]]


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(2, 4096), (2, 8), (3, 60), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_all_edges(spark, radius, bucket_size):
    fingerprints = (
        np.array(make_clustered_fingerprints(400), np.uint64).view(np.int64).tolist()
    )
    edges_df = simhash.find_near_duplicate_edges(
        create_literal_df(spark, zip(fingerprints), "fingerprint long"),
        radius,
        bucket_size,
    )
    pairs = combinations(sorted(set(fingerprints)), 2)
    assert set(values(edges_df)) == {
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [*pairwise(nodes[:150]), *((nodes[150], node) for node in nodes[150:400])]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(110)]
    expected = [
        (node, root)
        for node, root in brute_force.connected_components(nodes, edges).items()
        if root != node
    ]
    assert values(
        find_component_roots(create_literal_df(spark, edges * 2, "a long, b long"))
    ) == sorted(expected)


def test_near_duplicates_and_edge_cases_match_brute_force(spark, as_on_a_cluster):
    article = random_text("article", 1200)
    docs = [
        (doc_id, f"{random_text(doc_id, doc_id % 9)} {article}")
        for doc_id in range(20, 60)
    ]
    docs += [
        (1, "Two  WORDS"),
        (2, "two\nwords"),
        (2, "É"),
        (3, "é"),
        (4, None),
        (5, ""),
        (None, " "),
        (None, "alone"),
    ]
    docs += [
        (6, random_text("long", 120_000)),
        (7, random_text("long", 120_000) + " more"),
        (8, "a b c d"),
        (8, "a b c d"),
    ]
    groups = values(
        simhash.near_duplicate_groups(
            with_conflicting_columns(documents(spark, docs), "fingerprint")
        )
    )
    expected = brute_force.cluster_near_duplicates(docs)
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, cluster_id)
            for doc_id, fingerprint, cluster_id in groups
        ],
        expected,
    )
    assert (
        len(
            {fingerprint for _, fingerprint, cluster_id in expected if cluster_id == 20}
        )
        > 3
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = [
        (4, "same text"),
        (2, "Same text"),
        (2, "Same text"),
        (2, "other text"),
        (9, None),
        (None, ""),
    ]
    deduped_rows = collect_sorted_dicts(
        simhash.drop_near_duplicates(
            with_conflicting_columns(documents(spark, docs), "fingerprint")
        )
    )
    assert [(row["doc_id"], row["text"]) for row in deduped_rows] == [
        (2, "Same text"),
        (2, "other text"),
        (9, None),
    ]
    assert preserves_conflicting_columns(deduped_rows, "fingerprint")
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
