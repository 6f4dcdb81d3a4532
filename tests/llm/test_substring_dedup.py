"""Tests for substring deduplication, which removes repeated passages."""

import random

import numpy as np
import pytest

from assayhouse.llm import substring_dedup
from assayhouse.llm.documents import select_keyed_texts
from assayhouse.llm.substring_dedup import remove_repeated_passages
from assayhouse.llm.suffix_tree import Subtree
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_dicts, values


def assert_equals_brute_force(
    spark, docs: list[tuple], min_words: int, group_size: int
) -> None:
    rows = values(
        remove_repeated_passages(documents(spark, docs), min_words, group_size),
        "doc_id",
        "text",
        "n_removed",
    )
    expected = [
        (doc_id, kept_words, len(brute_force.words(text)) - len(kept_words))
        for (doc_id, text), kept_words in zip(
            docs, brute_force.remove_duplicate_windows(docs, min_words)
        )
    ]
    assert any(n_removed for *_, n_removed in expected)
    assert_same_rows(
        [(doc_id, brute_force.words(text), n) for doc_id, text, n in rows], expected
    )


def test_subtree_nodes_represent_repeated_prefixes():
    banana = np.array([2, 1, 3, 1, 3, 1])
    tree = Subtree.of(banana, np.arange(6), 6 - np.arange(6))
    assert tree.leaves.tolist() == [5, 3, 1, 0, 4, 2]
    assert tree.branch_depths.tolist() == [0, 1, 3, 0, 0, 2]
    assert tree.nodes_at(2).tolist() == [3, 2, 4, 2, 4, 1]


def test_removes_only_duplicate_passages_of_at_least_50_words(spark):
    passage_50 = random_text("fifty", 50)
    passage_49 = random_text("fewer", 49)
    docs = [
        (9, f"Dear\treader,\n{passage_50.replace(' ', '  ')}\nthe end\n"),
        (3, f"{passage_50} | {passage_49}"),
        (5, passage_49),
    ]
    assert values(remove_repeated_passages(documents(spark, docs))) == [
        (3, docs[1][1], 100, 0, []),
        (5, passage_49, 49, 0, []),
        (9, "Dear\treader,\nthe end\n", 54, 50, [{"start": 2, "end": 52}]),
    ]


@pytest.mark.parametrize(
    ("min_words", "group_size"), [(1, 50), (7, 3), (12, 4096), (50, 2)]
)
def test_overlapping_texts_match_brute_force(
    spark, as_on_a_cluster, min_words, group_size
):
    rng = random.Random(min_words)
    texts = [rng.choices("ab", k=150), ["a"] * 120, ["a", "b", "c"] * 40]
    for _ in range(40):
        fragments = [
            source[rng.randrange(60) :][: rng.randrange(110)]
            for source in rng.choices(texts, k=2)
        ]
        texts.append(
            [*fragments[0], *rng.choices("abcxyz", k=rng.randrange(3)), *fragments[1]]
        )
    docs = [(rng.randrange(-5, 30), " ".join(text)) for text in texts]
    assert_equals_brute_force(spark, docs, min_words, group_size)


def test_handles_edge_cases_and_very_long_text(spark):
    passage = random_text("passage", 70)
    long_text = random_text("long", 150_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"{passage} {passage}"),
        (4, passage),
        (4, passage),
    ]
    docs += [
        (None, passage),
        (None, None),
        (5, f"{long_text} {passage}"),
        (6, long_text[-900:]),
        (6, passage),
    ]
    assert_equals_brute_force(spark, docs, 50, 4096)
    rows = collect_sorted_dicts(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, docs[:8]), "spans", "n_words")
        )
    )
    assert preserves_conflicting_columns(rows, "spans")
    assert [(row["text"], row["n_words"]) for row in rows[:4]] == [
        (None, 0),
        ("", 70),
        (None, 0),
        ("", 0),
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_skewed_passage_is_partitioned_into_small_groups(spark, monkeypatch):
    shared_passage = random_text("shared", 60)
    docs = [
        (
            n,
            f"{random_text(n, 20)} {shared_passage if n % 3 == 0 else random_text(n // 2, 60)}",
        )
        for n in range(900)
    ]
    assert_equals_brute_force(spark, docs, 50, 16)
    suffixes_df = substring_dedup.partition_suffixes(
        select_keyed_texts(documents(spark, docs)), 50, 16
    )
    group_sizes = values(suffixes_df.groupBy("prefix", "slice").count(), "count")
    assert max(group_sizes) <= 2 * 16
