"""Tests for byte-level BPE, using tiktoken as the reference. The malformed byte sequences are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayhouse.llm.byte_bpe import (
    Decoder,
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from assayhouse.llm.pieces import SPLIT_PATTERN
from assayhouse.llm.transducer import MergeTransducer
from assayhouse.llm.utf8 import REPLACEMENT_CHAR, IncrementalUtf8Decoder
from assayhouse.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_dicts, get_executed_plan, values

RANKS = brute_force.load_token_ranks()
ENCODER = Encoder(RANKS)
DECODER = Decoder(RANKS)
LIBRARY = brute_force.build_reference_tokenizer(RANKS)
EDGE_CASE_TEXTS = st.lists(
    st.text("''stredvlmS  \n\t\x1c\xa0　é中1½!😀", max_size=14), max_size=40
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode([text.encode() for text in texts]).to_pylist()


@given(EDGE_CASE_TEXTS)
def test_pretokenization_matches_split_pattern(texts):
    data, is_piece_end = ENCODER.splitter.split([text.encode() for text in texts])
    pieces = [
        data[start:stop].tobytes().decode()
        for start, stop in pairwise([0, *np.flatnonzero(is_piece_end) + 1])
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@given(EDGE_CASE_TEXTS | st.lists(st.text()))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    token_ids = ENCODER.encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == [LIBRARY.encode_ordinary(text) for text in texts]
    assert DECODER.decode(token_ids).to_pylist() == texts


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", max_size=30)),
)
def test_supports_arbitrary_ranks_with_tokens_unreachable_by_merges(tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = map(
        brute_force.build_reference_tokenizer(ranks).encode_ordinary, texts + tokens
    )
    assert encoded(Encoder(ranks), texts + tokens) == list(expected)


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = brute_force.load_token_ranks("byte_bpe_multi_50k.tiktoken")
    text = f"Привет, 世界! {random_text(1, 400)}"
    assert encoded(Encoder(ranks), [text]) == [
        brute_force.build_reference_tokenizer(ranks).encode_ordinary(text)
    ]


def test_lookahead_is_bounded_for_long_pieces_and_across_transducer_resets():
    encoder = Encoder(RANKS)
    encoder.transducer = MergeTransducer(RANKS, max_arcs=50)
    texts = [
        "".join(random.Random(0).choices("ab", k=200_000)),
        random_text(2, 3000),
        "-" * 300_001,
    ]
    assert encoded(encoder, texts) == [LIBRARY.encode_ordinary(text) for text in texts]
    assert encoder.transducer.lookahead() <= 2 * max(map(len, RANKS))


@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff")
        ).map(bytes)
    )
)
def test_incremental_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    streamed = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert streamed == b"".join(chunks).decode(errors="replace")


def test_stream_buffers_multibyte_character_until_complete():
    token_ids = np.array([RANKS[bytes([byte])] for byte in "a😀é".encode()[:-1]])
    assert list(DECODER.stream(token_ids[:, None])) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        REPLACEMENT_CHAR,
    ]


def test_handles_edge_case_rows_and_long_text(spark):
    docs = [
        (None, "<|endoftext|>"),
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, "中文 text, " * 150_000),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, docs), "token_ids"),
        Vocabulary(RANKS),
        True,
    )
    rows = collect_sorted_dicts(encoded_df)
    assert preserves_conflicting_columns(rows)
    assert [(row["token_ids"], row["decoded"]) for row in rows] == [
        (LIBRARY.encode_ordinary(text or ""), text or "") for _, text in docs
    ]
    assert get_executed_plan(encoded_df).count("in_chunks(") == 1
    assert encode_texts(documents(spark, []), Vocabulary(RANKS)).count() == 0


def test_invalid_token_ids_and_bytes_decode_to_replacement_characters(spark):
    tokens_df = create_literal_df(
        spark,
        enumerate([None, [], [64, None, -3, 10**9, 64]]),
        "id int, token_ids array<int>",
    )
    assert values(decode_tokens(tokens_df, Vocabulary(RANKS)), "decoded") == [
        "",
        "",
        f"a{REPLACEMENT_CHAR * 3}a",
    ]
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    round_trip_df = encode_texts(invalid_utf8_df, Vocabulary(RANKS), decode_again=True)
    assert values(round_trip_df, "decoded") == [f"a{REPLACEMENT_CHAR}"]
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
