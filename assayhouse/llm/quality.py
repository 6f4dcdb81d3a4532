"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training
shards run in parallel from the same initial state, and their states are averaged after every epoch.
Scoring is a single pass over the texts with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm import batches
from assayhouse.llm.words import Words, hash_combine
from assayhouse.session import checkpoint, configure_session, materialize
from assayhouse.sources import files

QUALITY_THRESHOLD = 0.3
_BIAS_COLUMN = 0
_LONG_WORD_BYTES = 12
_STATE_BLOCKS = "shard long, block long, values array<double>"
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class HashingVectorizer:
    """Maps texts to sparse feature vectors with ``2 ** n_bits`` columns.

    Features are n-grams of up to ``max_words`` words, over both the raw words and their word shapes (character
    classes, length, and whether the word repeats the previous one). Shapes let the model generalise to words
    unseen in training. Values are square roots of relative frequencies, which normalises the L2 norm of each row.
    """

    n_bits: int = 18
    max_words: int = 2

    def rows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR row offsets, column indices and values. Every row has the bias column, even for empty text."""
        words = Words.of(texts)
        row_ids, hashes = words.owners(), words.hashes()
        is_repeat = np.zeros(len(words), bool)
        is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
        shapes = hash_combine(
            words.kinds(), 2 * np.minimum(words.sizes(), _LONG_WORD_BYTES) + is_repeat
        )

        flat_indices = [np.arange(len(texts)) << self.n_bits | _BIAS_COLUMN]
        for tokens in (hashes, shapes):
            ngrams = tokens
            for shift in range(self.max_words):
                ngrams = hash_combine(ngrams[:-1], tokens[shift:]) if shift else ngrams
                columns = np.maximum(
                    (ngrams >> np.uint64(64 - self.n_bits)).view(np.int64),
                    _BIAS_COLUMN + 1,
                )
                flat_indices.append(
                    (row_ids[shift:] << self.n_bits | columns)[
                        row_ids[shift:] == row_ids[: len(ngrams)]
                    ]
                )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(texts) + 1) << self.n_bits
        )
        values = np.sqrt(
            counts / np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
        )
        values[offsets[:-1]] = 1
        return offsets, flat_indices & ((1 << self.n_bits) - 1), values


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer. Its state has two rows: adjusted gradient sums and squared gradient sums."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; ``l1`` keeps them sparse."""
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one training example."""
        grad_sums = state[0][columns]
        sq_sums = state[1][columns]
        weights = self.weights(grad_sums, sq_sums)
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        new_sq_sums = sq_sums + gradient**2
        state[0][columns] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
        )
        state[1][columns] = new_sq_sums


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature column."""

    features: HashingVectorizer
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> pa.DoubleArray:
        """Return each text's probability of label 1: the sigmoid of the dot product of its features and the weights."""
        offsets, columns, values = self.features.rows(texts)
        return pa.array(
            _sigmoid(np.add.reduceat(self.weights[columns] * values, offsets[:-1]))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.create_json(
            spark,
            path,
            {"features": asdict(self.features), "weights": self.weights.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model from a JSON file."""
        saved = files.read_json(spark, path)
        return cls(HashingVectorizer(**saved["features"]), np.array(saved["weights"]))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    shard_size: int = 5_000,
    epochs: int = 3,
    features: HashingVectorizer = HashingVectorizer(),
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) using only text features.

    Trains on the full text of at most ``max_examples`` labelled documents, sampled by a hash of their id, so
    training is deterministic. Null ids and labels are ignored. If an id has several labels they are averaged,
    and if it has several texts the lexicographically smallest is used. With no examples, every score is 0.5.
    """
    configure_session(docs.sparkSession)
    # Sample on ids first so that only the sampled texts are shuffled.
    sampled_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    n_shards = math.ceil(sampled_labels.count() / shard_size)
    state = np.zeros((2, 1 << features.n_bits))
    if n_shards:
        examples = checkpoint(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("shard", F.pmod(F.xxhash64("doc_id"), n_shards))
            .repartition(4 * n_shards, "shard")
            .sortWithinPartitions("shard", F.xxhash64("doc_id"), "doc_id")
        )
        for _ in range(epochs):
            shard_states = examples.mapInArrow(
                partial(_run_epoch, features, learner, state), _STATE_BLOCKS
            )
            state = _average_shard_states(shard_states).reshape(state.shape)
    return QualityModel(features, learner.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Null, empty or blank texts have no other features and are scored on the bias term alone.
    """
    configure_session(docs.sparkSession)
    scored = docs.withColumn(
        "score", batches.make_text_udf(model.scores, "double")("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    configure_session(docs.sparkSession)
    return docs.where(
        batches.make_text_udf(model.scores, "double")("text") >= threshold
    )


def _run_epoch(
    features: HashingVectorizer,
    learner: FtrlOptimizer,
    start: np.ndarray,
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each shard in a partition for one epoch from state ``start`` and yield its final state in blocks."""
    for shard, examples in groupby(_iter_examples(features, rows), itemgetter(0)):
        state = start.copy()
        for _, columns, values, label in examples:
            learner.update(state, columns, values, label)
        blocks = list(state.reshape(-1, min(_BLOCK_SIZE, state.size)))
        yield pa.record_batch(
            {
                "shard": [shard] * len(blocks),
                "block": range(len(blocks)),
                "values": blocks,
            }
        )


def _average_shard_states(shard_states: DataFrame) -> np.ndarray:
    """Average shard states per block in a deterministic order, collecting only one state to the driver."""
    values_by_shard = F.sort_array(F.collect_list(F.struct("shard", "values")))[
        "values"
    ]
    zeros = F.array_repeat(F.lit(0.0), F.max(F.size("values")))
    total = F.aggregate(
        values_by_shard,
        zeros,
        lambda acc, values: F.zip_with(acc, values, lambda a, b: a + b),
    )
    blocks = (
        shard_states.groupBy("block")
        .agg(total.alias("total"), F.count("*").alias("n_shards"))
        .toArrow()
    )
    return (
        np.concatenate(blocks.sort_by("block")["total"].to_numpy())
        / blocks["n_shards"][0].as_py()
    )


def _iter_examples(
    features: HashingVectorizer, rows: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch, texts in batches.iter_text_chunks(rows):
        offsets, columns, values = features.rows(texts)
        shards = batch["shard"].to_pylist()
        labels = batch["label"].to_pylist()
        for shard, label, (start, stop) in zip(shards, labels, pairwise(offsets)):
            yield shard, columns[start:stop], values[start:stop], label


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
