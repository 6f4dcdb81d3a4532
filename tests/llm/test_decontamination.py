"""Tests for detecting benchmark contamination in documents."""

import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayhouse.llm.batches import sizes_to_offsets
from assayhouse.llm.decontamination import drop_contaminated, mark_contamination
from assayhouse.llm.wu_manber import PatternSet
from assayhouse.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_dicts,
    get_executed_plan,
    values,
)

QUESTION = "Which river flows through both Élancourt and Ulm, and how long is it?"


def benchmark(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "item_id long, text string").coalesce(2)


def find_occurrences(patterns: list[bytes], text: bytes) -> list[tuple[int, int]]:
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    pattern_set = PatternSet(
        np.frombuffer(b"".join(patterns), np.uint8), offsets[:-1], np.diff(offsets)
    )
    return sorted(zip(*pattern_set.search(np.frombuffer(text, np.uint8))))


@given(st.integers(), st.lists(st.integers(1, 90), max_size=8), st.integers(0, 1500))
def test_search_finds_all_occurrences(seed, pattern_sizes, text_size):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"\0ab", [1, 12, 2], k=text_size))
    patterns = [
        (text[rng.randint(0, text_size) :] + bytes(size))[:size]
        for size in pattern_sizes
    ]
    assert find_occurrences(patterns, text) == [
        (offset, pattern_idx)
        for offset in range(text_size)
        for pattern_idx, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]


def test_common_suffix_does_not_trigger_full_bucket_scan():
    patterns = [b"%08d is one of the " % i for i in range(5_000)]
    with mock.patch.object(
        PatternSet, "_confirm", autospec=True, side_effect=PatternSet._confirm
    ) as confirm_spy:
        matches = find_occurrences(patterns, b"".join(patterns[:100]))
    assert matches == [(i * len(patterns[0]), i) for i in range(100)]
    assert sum(len(call.args[-1]) for call in confirm_spy.call_args_list) < 200


def test_ten_word_match_ignores_ascii_case_and_punctuation(spark):
    docs = [
        (1, "So: WHICH river -- flows\nthrough both Élancourt and Ulm and how?"),
        (2, "which river flows through both élancourt and ulm and how"),
        (3, "Sandwhich river flows through both Élancourt and Ulm and"),
        (4, "how long is it"),
    ]
    marked_df = mark_contamination(
        documents(spark, docs, 1), benchmark(spark, [(10, QUESTION), (9, QUESTION)])
    )
    assert values(marked_df.drop("text")) == [
        (1, 11, list(range(1, 11)), ["10", "9"], True),
        (2, 10, [], [], False),
        (3, 9, [], [], False),
        (4, 4, [], [], False),
    ]


@pytest.mark.parametrize("shard_bytes", [1_000_000, 90])
def test_short_items_and_edge_case_rows_match_brute_force(spark, shard_bytes):
    rng = random.Random(8)
    items = [
        (i % 9, " ".join(rng.choices("abc", k=rng.randrange(4, 12)))) for i in range(14)
    ]
    items += [(20, "Z"), (None, "y y"), (21, None), (22, "?!")]
    docs = [
        (i, ",".join(rng.choices("aAbcyz", [9, 9, 9, 9, 2, 1], k=i))) for i in range(60)
    ]
    docs += [
        docs[50],
        (None, "z"),
        (1, None),
        (2, ""),
        (3, random_text("long", 150_000) + " y y"),
    ]
    marked_df = mark_contamination(
        documents(spark, docs), benchmark(spark, items), 6, shard_bytes
    )
    assert_same_rows(
        values(marked_df, "doc_id", "n_words", "hit_words", "item_ids"),
        brute_force.find_contamination(docs, items, 6),
    )


def test_preserves_clean_rows_with_single_udf_pass_and_no_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, QUESTION), (2, "clean"), (3, None)]), "contaminated"
    )
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(benchmark(spark, [(1, QUESTION)]), "doc_id")
    )
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [2, 3]
    assert preserves_conflicting_columns(collect_sorted_dicts(clean_df), "contaminated")
    plan = get_executed_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        mark_contamination(
            documents(spark, []), benchmark(spark, [(1, QUESTION)])
        ).count()
        == 0
    )
