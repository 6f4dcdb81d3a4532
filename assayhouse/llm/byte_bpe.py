"""Byte-level BPE encoding and decoding, in a single pass without a shuffle.

The vocabulary is broadcast once. Each Python worker lazily compiles the part of the transducer that its
texts need, and caches it across tasks.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm import batches
from assayhouse.llm.pieces import PreTokenizer
from assayhouse.llm.transducer import MergeTransducer
from assayhouse.llm.utf8 import REPLACEMENT_CHAR, IncrementalUtf8Decoder
from assayhouse.session import configure_session
from assayhouse.sources import files

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
_TOKEN_BATCH_SIZE = 64 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token to rank. The rank is both the token's id and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a rank file in which each line holds a base64-encoded token, a space and its rank."""
        if files.size_in_bytes(spark, path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        lines = filter(
            None, map(bytes.split, files.read_bytes(spark, path).splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


class Encoder:
    """BPE encoder that runs inside a Spark task."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.splitter = PreTokenizer()
        self.transducer = MergeTransducer(ranks)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        sanitized = [text.decode(errors="replace").encode() for text in texts]
        ids, byte_positions = self.transducer.run(*self.splitter.split(sanitized))
        offsets = np.searchsorted(
            byte_positions, batches.sizes_to_offsets([len(text) for text in sanitized])
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class Decoder:
    """Streaming BPE decoder. If a token ends mid-character, the partial bytes are buffered for the next tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(token_id, REPLACEMENT_CHAR.encode())
            for token_id in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text completed by each chunk of ids, then flush any buffered bytes."""
        utf8_decoder = IncrementalUtf8Decoder()
        for ids in id_chunks:
            _, offsets, data = self._tokens.take(
                np.minimum(ids.astype(np.uint64), self._unknown)
            ).buffers()
            yield utf8_decoder.feed(
                bytes(data or b"")[: np.frombuffer(offsets, np.int64)[len(ids)]]
            )
        yield utf8_decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        texts = []
        for start, stop in pairwise(
            batches.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ):
            chunk_bounds = pairwise([*range(start, stop, _TOKEN_BATCH_SIZE), stop])
            texts.append("".join(self.stream(ids[lo:hi] for lo, hi in chunk_bounds)))
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Add ``token_ids``, the untruncated encoding of ``text``. Null or empty text gives an empty list.

    Each match of ``pieces.SPLIT_PATTERN`` is encoded independently. There are no special tokens: text that
    looks like one is encoded as ordinary text. Invalid UTF-8 is read as replacement characters. If
    ``decode_again`` is set, the same pass also adds ``decoded``, as ``decode_tokens`` would.
    """
    spark = configure_session(docs.sparkSession)
    ranks = dict(vocabulary.ranks)
    encoder = batches.WorkerSingleton(spark, Encoder, ranks)
    decoder = batches.WorkerSingleton(spark, Decoder, ranks)

    def encode(texts: list[bytes]) -> pa.StructArray:
        ids = encoder.get().encode(texts)
        decoded = (
            decoder.get().decode(ids)
            if decode_again
            else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    result = batches.make_text_udf(encode, "token_ids array<int>, decoded string")(
        "text"
    )
    return docs.withColumns(
        {name: result[name] for name in ("token_ids", "decoded")[: 1 + decode_again]}
    )


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``. A null or empty list gives an empty string.

    Null ids, unknown ids and invalid UTF-8 sequences become replacement characters.
    """
    decoder = batches.WorkerSingleton(
        configure_session(docs.sparkSession), Decoder, dict(vocabulary.ranks)
    )

    def decode(ids: pa.Array) -> pa.Array:
        return decoder.get().decode(ids)

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))
