"""Tests for template-based line deduplication. All names and addresses are synthetic."""

import random
from collections.abc import Iterable

import pytest

from assayhouse.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_dicts, values


def make_page(page_id: int) -> str:
    author, topic = random_text(page_id, 2).split()
    return "\n".join(
        [
            f"Posted by {author} in category {topic} on {page_id}/7 with no comments",
            "",
            random_text(("body", page_id), 30),
            f"Page {page_id} of 12\r",
            f"| {page_id} | {page_id * 7} |",
        ]
    )


def replace_words(line: str, positions: Iterable[int], replacement: str) -> str:
    tokens = line.split()
    for position in positions:
        tokens[position] = replacement
    return " ".join(tokens)


PAGES = [(page_id, make_page(page_id)) for page_id in range(6)]


def test_variable_fields_become_wildcards(spark):
    assert values(recurring_templates(documents(spark, [*PAGES, PAGES[0]]))) == [
        ("Page <*> of <*>", 6, 7),
        ("Posted by <*> in category <*> on <*> with no comments", 6, 7),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_boilerplate_and_keeps_content_and_numeric_lines(spark, keep_first):
    first_row, *other_rows = collect_sorted_dicts(
        drop_recurring_lines(documents(spark, PAGES), keep_first=keep_first)
    )
    assert first_row["dropped_lines"] == ([] if keep_first else [0, 3])
    assert all(
        row["dropped_lines"] == [0, 3] and row["n_lines"] == 5 for row in other_rows
    )
    assert other_rows[0]["text"] == f"\n{random_text(('body', 1), 30)}\n| 1 | 7 |"


@pytest.mark.parametrize("n_tokens", [80, 20_000])
def test_detects_long_template_with_scattered_variable_tokens(spark, n_tokens):
    boilerplate = random_text("notice", n_tokens)
    positions = range(7, n_tokens, 16)
    texts = [
        f"{random_text(i, 9)}\n{replace_words(boilerplate, positions, random_text(i, 1))}"
        for i in range(6)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    assert values(drop_recurring_lines(docs_df), "doc_id", "dropped_lines") == [
        (i, [1] if i else []) for i in range(6)
    ]
    assert values(recurring_templates(docs_df)) == [
        (replace_words(boilerplate, positions, "<*>"), 6, 6)
    ]


def test_rare_variant_is_assigned_to_template_meeting_similarity_threshold(spark):
    boilerplate = random_text("notice", 20)
    # The variants share 19, 14 and 13 of the boilerplate line's 20 tokens.
    variants = [
        replace_words(boilerplate, range(start, stop), "x")
        for start, stop in ((6, 7), (7, 13), (13, 20))
    ]
    docs_df = documents(spark, list(enumerate([*[boilerplate] * 5, *variants])))
    assert values(drop_recurring_lines(docs_df), "doc_id", "dropped_lines") == [
        (0, []),
        *[(i, [0]) for i in range(1, 7)],
        (7, []),
    ]
    assert values(recurring_templates(docs_df)) == [(boilerplate, 7, 7)]


def test_rare_variant_is_assigned_to_most_similar_template(spark):
    template_a = random_text("notice", 20)
    template_b = replace_words(template_a, range(10, 20), "other")
    variants = [
        replace_words(template_a, range(10, 14), "other"),
        replace_words(template_a, range(14, 20), "other"),
    ]
    docs_df = documents(
        spark, list(enumerate([*variants, *[template_a, template_b] * 5]))
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_dicts(drop_recurring_lines(docs_df))
        if row["text"]
    ] == [0, 1]
    assert_same_rows(
        values(recurring_templates(docs_df)), [(template_a, 6, 6), (template_b, 6, 6)]
    )


def test_skewed_leaf_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(3)

    def random_line() -> str:
        size = rng.choice([3, 6, 40])
        return " ".join(
            [
                "we",
                "saw",
                *rng.choices(
                    ["it", "7", "é", random_text(rng.random(), 1)],
                    [size, 1, 1, 1],
                    k=size,
                ),
            ]
        )

    docs = [
        (rng.randrange(150), "\n".join(random_line() for _ in range(5)))
        for _ in range(200)
    ]
    expected = [
        (doc_id, dropped)
        for (doc_id, _), dropped in zip(docs, brute_force.dropped_lines(docs, 4))
    ]
    assert 0 < sum(len(dropped) for _, dropped in expected) < 990
    assert_same_rows(
        values(
            drop_recurring_lines(documents(spark, docs), 4), "doc_id", "dropped_lines"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_long_text(spark):
    body = "\n".join(random_text(i, 9) for i in range(20_000))
    docs = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "menu\nmenu"),
        *[(5, "only here\nmenu")] * 3,
    ]
    docs += [(6, f"{body}\nmenu"), (None, "menu")]
    rows = collect_sorted_dicts(
        drop_recurring_lines(
            with_conflicting_columns(documents(spark, docs), "line_no", "n_lines"), 3
        )
    )
    assert preserves_conflicting_columns(rows, "line_no")
    assert [(row["text"], row["n_lines"]) for row in rows] == [
        ("", 1),
        (None, 0),
        ("", 0),
        ("\n \n", 3),
        ("menu\nmenu", 2),
        *[("only here", 2)] * 3,
        (body, 20_001),
    ]
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="invalid"):
        TemplateTree(similarity=0)
    with pytest.raises(ValueError, match="min_documents"):
        drop_recurring_lines(documents(spark, []), min_documents=1)
