"""Tests for word tokenisation, word hashing and rebatching."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from assayhouse.llm import batches
from assayhouse.llm.words import Words

TEXTS = st.lists(st.text("ab\0é \t\n\xa0", max_size=40).map(str.encode), max_size=6)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(texts)
    expected = [text.split() for text in texts]
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    assert words.shingles(1)[1] == flat_words
    assert all(
        texts[text_index][offset:].startswith(word)
        for text_index, offset, word in zip(words.owners(), words.sources, flat_words)
    )
    for codes in (words.hashes(), words.numbers()):
        assert (
            len(set(zip(flat_words, codes))) == len(set(flat_words)) == len(set(codes))
        )


@given(TEXTS, st.integers(1, 4))
def test_ngram_ids_are_equal_iff_words_are_equal(texts, size):
    words = Words.of([*texts, *texts[:2]])
    ngram_ids = words.run_numbers(*words.runs(size)[1:]).tolist()
    ngrams = words.shingles(size)[1]
    assert set(ngram_ids) == set(range(len(set(ngrams))))
    assert len(set(zip(ngrams, ngram_ids, strict=True))) == len(set(ngrams))


def test_hash_covers_entire_long_word_and_ignores_adjacent_words():
    long_words = [
        b"a" * 5000,
        b"a" * 4999 + b"b",
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
    ]
    hashes = Words.of([b" ".join(long_words)]).hashes().tolist()
    assert hashes == [Words.of([word]).hashes().item() for word in long_words]
    assert len(set(hashes)) == 4


@given(st.lists(st.lists(st.sampled_from([None, 1, 2, 3]), max_size=5), max_size=6))
def test_rebatching_never_splits_a_group(keys):
    input_batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, ["key"])
    ]
    assert [key for batch_keys in rebatched_keys for key in batch_keys] == [
        key for batch_keys in keys for key in batch_keys
    ]
    assert all(
        prev_keys[-1] != next_keys[0]
        for prev_keys, next_keys in zip(rebatched_keys, rebatched_keys[1:])
    )


def test_slices_exceed_size_limit_by_at_most_one_item():
    assert batches.slice_by_size(np.array([4, 4, 4, 30, 1, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert batches.slice_by_size(np.array([], int), 10) == []
