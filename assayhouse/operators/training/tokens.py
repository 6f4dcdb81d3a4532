"""Tokenizers and fixed-length training sequences.

Encoding maps over Arrow batches with a bounded-size vocabulary, so the text is never shuffled.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.text import empty_if_null, words
from assayhouse.session import create_literal_df
from assayhouse.sources import files
from assayhouse.sources.arrow_parquet import write_expanded

VOCABULARY_SIZE = 32_000
MAX_SEQUENCE_LENGTH = 512
END_OF_TEXT_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
# Label value that trainers exclude from the loss.
IGNORED_LABEL = -100
# Common padding tokens, followed by the end-of-text tokens used as a fallback.
_PADDING_TOKENS = ("<pad>", "[PAD]", "<|endoftext|>", "</s>")
# Approximate number of token positions a task pads at a time, regardless of sequence length.
_MAX_TOKENS_PER_BATCH = 2**21


class Tokenizer(Protocol):
    pad_id: int

    def encode(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the token IDs of the text, without truncation."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the files needed to decode the token IDs."""


@dataclass(frozen=True)
class WordTokenizer:
    """Word-level tokenizer with one ID per frequent word. Preserves case, punctuation and Unicode form."""

    vocabulary: list[str]
    pad_id: int = END_OF_TEXT_ID

    @classmethod
    def fit(
        cls, texts: DataFrame, column: str, size: int = VOCABULARY_SIZE
    ) -> "WordTokenizer":
        """Fit on the ``size`` most frequent words in the untruncated texts, breaking ties by code point."""
        counts = (
            texts.select(F.explode(words(column)).alias("token"))
            .groupBy("token")
            .count()
        )
        top_tokens = counts.orderBy(F.desc("count"), "token").limit(size)
        return cls(top_tokens.toArrow()["token"].to_pylist())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordTokenizer":
        vocab_table = spark.read.parquet(
            files.join(folder, "vocabulary.parquet")
        ).toArrow()
        return cls(vocab_table.sort_by("token_id")["token"].to_pylist())

    def save(self, spark: SparkSession, folder: str) -> None:
        entries = create_literal_df(
            spark,
            enumerate(self.vocabulary, FIRST_WORD_ID),
            "token_id int, token string",
        )
        entries.coalesce(1).write.parquet(files.join(folder, "vocabulary.parquet"))

    def encode(self, spark: SparkSession, text: Column | str) -> Column:
        broadcast_vocab = spark.sparkContext.broadcast(
            pa.array(self.vocabulary, pa.string())
        )

        def encode_words(word_lists: pa.Array) -> pa.Array:
            indices = pc.index_in(word_lists.values, value_set=broadcast_vocab.value)
            ids = pc.add(indices, FIRST_WORD_ID).fill_null(UNKNOWN_ID).cast(pa.int32())
            return pa.ListArray.from_arrays(word_lists.offsets, ids)

        return F.arrow_udf(encode_words, "array<int>")(words(empty_if_null(text)))


@dataclass(frozen=True)
class SubwordTokenizer:
    """A pretrained model's own tokenizer, from its ``tokenizer.json``. Needs the ``tokenizers`` package."""

    definition: str
    pad_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "SubwordTokenizer":
        definition = files.read_bytes(spark, path).decode()
        candidate_ids = map(_parse_tokenizer(definition).token_to_id, _PADDING_TOKENS)
        pad_id = next(
            (token_id for token_id in candidate_ids if token_id is not None), None
        )
        if pad_id is None:
            raise ValueError(f"{path} has neither a padding nor an end-of-text token")
        return cls(definition, pad_id)

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create_file_atomically(
            spark, files.join(folder, "tokenizer.json"), self.definition.encode()
        )

    def encode(self, spark: SparkSession, text: Column | str) -> Column:
        broadcast_definition = spark.sparkContext.broadcast(self.definition)

        def encode_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Each Spark task gets one core, so stop the tokenizer from starting a thread per machine core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = _parse_tokenizer(broadcast_definition.value)
            for texts in batches:
                encodings = tokenizer.encode_batch_fast(texts.to_pylist())
                yield pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )

        return F.arrow_udf(encode_subwords, "array<int>")(empty_if_null(text))


def with_token_ids(prompts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``prompt`` with its untruncated ``token_ids``."""
    return prompts.withColumn(
        "token_ids", tokenizer.encode(prompts.sparkSession, "prompt")
    ).drop("prompt")


def to_padded_sequences(
    encoded: DataFrame, max_len: Column, pad_id: int, mask_padding: bool = False
) -> DataFrame:
    """Replace ``token_ids`` with input IDs, attention mask and labels, padded or truncated to ``max_len``.

    ``n_tokens`` holds the token count before truncation. Labels are a copy of the input IDs, including
    padding, unless ``mask_padding`` is set to exclude padding from the loss.
    """
    n_tokens = F.array_size("token_ids")
    truncated_len = F.least(n_tokens, max_len)
    truncated_ids = F.slice("token_ids", 1, max_len)

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(
            values, F.array_repeat(F.lit(pad_value), max_len - truncated_len)
        )

    columns = {
        "n_tokens": n_tokens,
        "input_ids": pad(truncated_ids, pad_id),
        "attention_mask": pad(F.array_repeat(F.lit(1), truncated_len), 0),
        "labels": pad(truncated_ids, IGNORED_LABEL if mask_padding else pad_id),
    }
    return encoded.withColumns(columns).drop("token_ids")


def store_sequences(
    encoded: DataFrame, identity: Sequence[str], folder: str
) -> DataFrame:
    """Write padded sequences to a new Parquet directory and return the written rows.

    The output matches ``to_padded_sequences`` applied with each row's ``max_len`` and ``pad_id``. Padding
    makes rows many times larger, so they are first rebalanced on the ``identity`` key columns and only
    padded inside the write task.
    """
    schema = to_padded_sequences(
        encoded.drop("pad_id"), F.col("max_len"), END_OF_TEXT_ID
    ).schema
    truncated = encoded.withColumns(
        {
            "n_tokens": F.array_size("token_ids"),
            "token_ids": F.slice("token_ids", 1, F.col("max_len")),
        }
    )
    return write_expanded(
        truncated.hint("rebalance", *identity), _iter_padded_batches, schema, folder
    )


def _iter_padded_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    batch_ids = (
        np.cumsum(rows["max_len"].to_numpy(), dtype=np.int64) // _MAX_TOKENS_PER_BATCH
    )
    _, starts = np.unique(batch_ids, return_index=True)
    return (
        _pad_batch(rows[start:end]) for start, end in pairwise([*starts, len(rows)])
    )


def _pad_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Append input IDs, attention mask and labels. Expects ``token_ids`` already truncated to ``max_len``."""
    max_len = rows["max_len"].to_numpy()
    truncated_len = rows["token_ids"].value_lengths().to_numpy()
    run_lengths = np.column_stack([truncated_len, max_len - truncated_len]).ravel()
    is_token = np.repeat(np.tile([True, False], len(rows)), run_lengths)
    ids = np.repeat(rows["pad_id"].to_numpy(), max_len)
    ids[is_token] = rows["token_ids"].flatten().to_numpy()
    offsets = pa.array(np.append(0, np.cumsum(max_len)), pa.int32())
    columns = {
        "input_ids": ids,
        "attention_mask": is_token.astype(np.int32),
        "labels": ids,
    }
    for name, values in columns.items():
        rows = rows.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return rows


def _parse_tokenizer(definition: str):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Encode special tokens in the input as plain text to prevent control token injection.
    tokenizer.encode_special_tokens = True
    return tokenizer
