"""Tests for exact top-k search by inner product."""

import math
import random

import pytest

from assayhouse.llm.top_k import quantise, top_k
from assayhouse.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import values


def vectors(spark, rows: list[tuple]):
    return create_literal_df(
        spark, rows, "vec_id long, weights map<int, long>"
    ).coalesce(2)


@pytest.mark.parametrize(
    ("n_terms", "largest"), [(4, 1), (300, 5), (8, 3_000), (8, 500_000_000)]
)
def test_results_match_brute_force_across_blocks_and_shards(spark, n_terms, largest):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            {
                rng.randrange(n_terms): rng.randint(-largest, largest)
                for _ in range(rng.randrange(9))
            },
        )
        for vec_id in rng.sample(range(-200, 200), 300)
    ]
    candidates = rows + rows[:20] + rows[:1] * 150
    result_df = top_k(
        vectors(spark, rows[:150]),
        vectors(spark, candidates),
        7,
        block_size=100,
        shard_size=200,
    )
    assert values(result_df) == sorted(
        brute_force.top_k_matches(rows[:150], candidates, 7)
    )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    rows = [
        (1, {0: 2}),
        (1, {0: 2}),
        (2, {0: -1, 5: None}),
        (3, {}),
        (4, None),
        (None, {0: 9}),
    ]
    df = with_conflicting_columns(vectors(spark, rows), "score", "block", "entries")
    assert values(top_k(df.where("vec_id <> 3 OR vec_id IS NULL"), df)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -2),
        (2, 1, 3, 0),
        (2, 2, 1, -2),
        (2, 3, 1, -2),
    ]
    assert top_k(df, df.limit(0)).count() == top_k(df.limit(0), df).count() == 0


def test_handles_very_long_vectors_and_int64_score_overflow(spark):
    long_vector = dict.fromkeys(range(20_000), 2)
    rows = [(1, long_vector), (2, long_vector), (3, {0: 2**62}), (4, {0: -(2**63)})]
    scores = values(
        top_k(vectors(spark, rows[:1]), vectors(spark, rows)), "rank", "score"
    )
    assert scores == [(1, 2**63 - 1), (2, 80_000), (3, 1 - 2**63)]


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    dense_vectors = [
        [0.5, 0.01, -0.01],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    df = create_literal_df(
        spark, enumerate(dense_vectors), "id int, embedding array<float>"
    )
    assert [
        weights for _, weights in values(df.select("id", quantise("embedding")))
    ] == [[(0, 32), (2, -1)], [], None, None, None, None, [(0, 2**63 - 1)]]
