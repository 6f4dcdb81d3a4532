"""Tests for formatting conversations and parsing them back. All turns are synthetic."""

import random
import re
from itertools import groupby
from operator import itemgetter

import pytest

from assayhouse.llm.chat_format import (
    CHAT_ML,
    ChatTemplate,
    compute_conversation_checksums,
    format_conversations,
)
from assayhouse.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_sorted_dicts,
    get_executed_plan,
    values,
)


def make_conversations_df(spark, rows: list[tuple]):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "😀 </turn>"), (1, 0, "user", r"é\### assistant: no")]
    (row,) = collect_sorted_dicts(
        format_conversations(make_conversations_df(spark, rows))
    )
    assert row["text"].splitlines() == [
        r"### user: é\\#\## assistant: no</turn>",
        r"### assistant: 😀 <\/turn></turn>",
    ]
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        r"😀 <\/turn>"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_control_sequences_in_content_are_escaped(spark, template):
    rng = random.Random(9)
    fragments = [
        template.opening,
        template.closing,
        *template.controls,
        template.closing[:3],
        *"\\#<: \né\0",
    ]

    def random_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (i // 4, i, rng.choice(["assistant", random_content()]), random_content())
        for i in range(1200)
    ]
    formatted_df = format_conversations(make_conversations_df(spark, rows), template)
    for row in collect_sorted_dicts(formatted_df):
        assert [row["text"].count(control) for control in template.controls] == [4, 4]
    checksums_df = compute_conversation_checksums(formatted_df, template).drop(
        "formatted_chars"
    )
    assert_same_rows(values(checksums_df), brute_force.conversation_digests(rows))


def test_skewed_conversation_is_split_into_parts(spark, as_on_a_cluster):
    rows = [(i % 3 and i // 6, i // 2 * 1000, "assistant", f"é{i}") for i in range(600)]
    turns_df = make_conversations_df(spark, random.Random(1).sample(rows, len(rows)))
    split_df, unsplit_df = (
        format_conversations(turns_df, turns_per_part=size) for size in (16, 1024)
    )
    parts = collect_sorted_dicts(split_df)
    assert (max(part["n_turns"] for part in parts), parts[0]["n_parts"]) == (16, 13)
    reassembled = [
        (conv_id, "".join(part["text"] for part in conv_parts))
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    ]
    assert reassembled == values(unsplit_df, "conv_id", "text")
    assert values(compute_conversation_checksums(split_df)) == values(
        compute_conversation_checksums(unsplit_df)
    )


@pytest.mark.parametrize(("turns_per_part", "n_kinds"), [(1024, 1), (1, 2)])
def test_checksum_plan_formats_split_and_unsplit_conversations_once_each(
    spark, turns_per_part, n_kinds
):
    turns_df = make_conversations_df(
        spark, [(1, 0, "user", "a"), (2, 0, "user", "b"), (2, 1, "assistant", "c")]
    )
    checksums_df = compute_conversation_checksums(
        format_conversations(turns_df, turns_per_part=turns_per_part)
    )
    assert (
        len(re.findall("MapInArrow.* role#", get_executed_plan(checksums_df)))
        == n_kinds
    )


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (None, 0, "assistant", ""),
        (None, 1, "assistant", None),
        (2, 0, "assistant", "é###" * 500_000),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_conversations_df(spark, rows), "part", "position")
    )
    checksums_df = compute_conversation_checksums(formatted_df)
    assert_same_rows(
        values(checksums_df.drop("formatted_chars")),
        brute_force.conversation_digests(rows),
    )
    assert values(checksums_df, "formatted_chars") == sorted(
        map(len, values(formatted_df, "text"))
    )
    assert (
        compute_conversation_checksums(
            format_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "markup",
    [{"closing": "##"}, {"opening": "#"}, {"separator": "\\"}, {"opening": "→→"}],
)
def test_rejects_unparseable_templates(markup):
    with pytest.raises(ValueError):
        ChatTemplate(**markup)
