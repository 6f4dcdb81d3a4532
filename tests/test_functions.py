"""Tests that compare column expressions with pure Python reference implementations."""

import json
import math
import sys

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from assayhouse.functions import arrays, json_values, numbers, pii, text
from assayhouse.session import create_literal_df
from tests import brute_force

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate_expression(
    spark, expression: Column, inputs: list, value_type: str = "string"
) -> list:
    df = create_literal_df(spark, zip(inputs), f"value {value_type}")
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def text_batch_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map("".join),
        min_size=60,
        max_size=60,
    )


# Synthetic inputs that are deliberately malformed or are not JSON objects.
INVALID_JSON_OBJECTS = [
    '{"a": 1} ok',
    '{"a": 1},',
    '{"a": 1}]',
    '{"a": 1}, 5',
    '{"a": 1}, 5]',
    '{"a": 1}{"a": 2}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\t"}',
    '{"a": 1}\xa0',
    '{"a": "cut',
    '"{}"',
    "[{}]",
    "null",
    "",
    None,
]


@HYPOTHESIS_SETTINGS
@given(
    text_batch_strategy(
        "{", "}", "[", "]", '"a"', ":", ",", "1", " ", "null", '{"a":1}', "'", "\r"
    )
)
@example(
    [*INVALID_JSON_OBJECTS, "{}", ' {"a": {"b": [1, null]}}\r', '{"a": 1, "a": 2}']
)
def test_parse_object_accepts_only_strict_json_objects(spark, texts):
    parsed = evaluate_expression(
        spark, F.to_json(json_values.parse_object("value")), texts
    )
    assert [item and json.loads(item) for item in parsed] == [
        brute_force.parse_json_object(item) for item in texts
    ]


@pytest.mark.parametrize(
    ("accessor", "expected"),
    [
        (json_values.string_at, ["7", None, None, None, None, None]),
        (json_values.integer_at, [None, 7, None, None, None, None]),
        (json_values.number_at, [None, 7.0, 7.0, 1e20, None, None]),
        (json_values.boolean_at, [None, None, None, None, True, None]),
    ],
)
def test_json_accessors_do_not_coerce_types(spark, accessor, expected):
    documents = [
        f'{{"a": {value}}}'
        for value in ('"7"', "7", "7.0", "1" + "0" * 20, "true", "null")
    ]
    assert (
        evaluate_expression(
            spark, accessor(json_values.parse("value"), "$.a"), documents
        )
        == expected
    )


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - set(separators)
    assert set(text.WHITESPACE) == expected


@HYPOTHESIS_SETTINGS
@given(
    text_batch_strategy(
        "a",
        "B",
        "É",
        "é",
        "İ",
        "ΑΣ",
        "7",
        " ",
        "\xa0",
        "\v",
        ".",
        "\n",
        "-",
        "\U0001f9ea",
    )
)
def test_tokenization_and_strip_match_reference(spark, texts):
    value = F.col("value")
    expression = F.struct(
        text.words(value),
        text.terms(value),
        text.split_statements(value),
        text.strip(value),
    )
    assert [
        tuple(row.values()) for row in evaluate_expression(spark, expression, texts)
    ] == [
        (
            brute_force.words(item),
            brute_force.terms(item),
            brute_force.statements(item),
            item.strip(),
        )
        for item in texts
    ]


def test_title_case_capitalizes_after_any_non_letter(spark):
    actual = evaluate_expression(
        spark, text.title_case(F.col("value")), ["a2b CD", " éA-b", ""]
    )
    assert actual == ["A2B Cd", " Éa-B", ""]


# All PII-like values in this file are synthetic.
PII_FRAGMENTS = (
    *(
        "a@b.example",
        "http://",
        "192.0.2.1",
        "0000 0000 0000 0018",
        "ZZ4038850970448477070678",
        "+999 (1) 555-01",
    ),
    *("word", " ", "\n", "9", "300", ".", "@", "+", "-", "AB", "é"),
)


@HYPOTHESIS_SETTINGS
@given(text_batch_strategy(*PII_FRAGMENTS))
@example(
    [
        "0000 0000 0000 0019",
        "ZZ4138850970448477070678",
        "192.0.2.256",
        "+999 555 0100x@b.example",
        "",
        None,
    ]
)
def test_find_pii_matches_reference(spark, texts):
    matches_per_text = evaluate_expression(spark, pii.find_pii("value"), texts)
    assert [
        [tuple(match.values()) for match in matches or []]
        for matches in matches_per_text
    ] == list(map(brute_force.pii_hits, texts))


def test_detects_pii_at_end_of_very_long_texts(spark):
    texts = [
        filler * 500_000 + " a@b.example"
        for filler in ("x", "x ", " ", "\t", "x/", "1")
    ]
    assert evaluate_expression(spark, pii.count_pii("value"), texts) == [1] * len(texts)


def test_average_precision(spark):
    rankings = [[True, False, True], [None, True], [False, False], []]
    scores = evaluate_expression(
        spark, arrays.average_precision("value"), rankings, "array<boolean>"
    )
    assert scores == pytest.approx([5 / 6, 0.5, 0, 0])


def test_mean_cosine_similarity_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0],
        [1.0, 0.0, 0.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
    ]
    similarity = arrays.mean_cosine_similarity(F.lit([2.0, 0.0]), F.col("value"))
    scores = evaluate_expression(
        spark,
        similarity,
        [[[3e30, 0.0], [0.0, 1.0], *invalid_vectors], [[-1e-30, 0.0]], invalid_vectors],
        "array<array<float>>",
    )
    assert scores == pytest.approx([0.5, -1, math.nan], nan_ok=True)


def test_scores_round_half_up_and_non_finite_values_become_zero(spark):
    rounded_score = numbers.round_score(numbers.finite_or_zero("value"))
    inputs = [0.69995, 0.00015, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, rounded_score, inputs, "double") == [
        0.7,
        0.0002,
        0,
        0,
        0,
        None,
    ]
