"""A next-token model stored as DataFrames, so neither the data nor the vocabulary has to fit on one machine.

It is a bigram model with absolute discounting (Ney, Essen and Kneser, 1994)::

    P(token | previous) = max(count(previous, token) - d, 0) / count(previous) + backoff(previous) * P(token)

where ``backoff`` is the probability mass removed by the discount ``d``. Every in-vocabulary token therefore
has a positive probability in any context, and these probabilities sum to 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.numbers import perplexity
from assayhouse.functions.text import words
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.training.tokens import MAX_SEQUENCE_LENGTH
from assayhouse.session import materialize, run_concurrently
from assayhouse.sources import files

DISCOUNT = 0.75
# Start-of-sequence marker. Real tokens are never empty, so it cannot collide with one.
START_TOKEN = ""
_BIGRAM_COLUMNS = ["previous", "token"]
_TABLE_SCHEMAS = {
    "vocabulary": "token string, frequency double",
    "contexts": "previous string, backoff double",
    "transitions": "previous string, token string, probability double",
}


def count_bigrams(
    sequences: DataFrame, column: str, start_token: Column, keys: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` of each (``previous``, ``token``) bigram in ``column``, grouped by ``keys``."""
    previous = F.slice(F.array_prepend(column, start_token), 1, F.array_size(column))
    bigrams = F.inline(
        F.arrays_zip(previous.alias("previous"), F.col(column).alias("token"))
    )
    return (
        sequences.select(*keys, bigrams)
        .groupBy(*keys, "previous", "token")
        .agg(F.count("*").alias("n"))
    )


def count_word_bigrams(
    prompts: DataFrame, keys: Sequence[str], max_len: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Count bigrams in the first ``max_len`` words of each ``prompt``. The counts suffice for fitting and scoring."""
    truncated = prompts.select(
        *keys, F.slice(words("prompt"), 1, max_len).alias("tokens")
    )
    return count_bigrams(truncated, "tokens", F.lit(START_TOKEN), keys)


@dataclass(frozen=True)
class BigramModel:
    vocabulary: DataFrame
    contexts: DataFrame
    transitions: DataFrame

    @classmethod
    def fit(cls, bigrams: DataFrame, discount: float = DISCOUNT) -> "BigramModel":
        """Fit the model on the counts returned by ``count_word_bigrams``."""
        if not 0 < discount < 1:
            raise ValueError("the discount must lie strictly between 0 and 1")
        counts = materialize(
            bigrams.groupBy(_BIGRAM_COLUMNS).agg(F.sum("n").alias("n"))
        )
        n_tokens = counts.agg(F.sum("n")).first()[0] or 1
        totals = counts.groupBy("previous").agg(
            F.sum("n").alias("total"), F.count("*").alias("n_distinct")
        )
        contexts = totals.withColumn(
            "backoff", F.col("n_distinct") * discount / F.col("total")
        )
        vocabulary = counts.groupBy("token").agg(
            (F.sum("n") / n_tokens).alias("frequency")
        )
        probability = (F.col("n") - discount) / F.col("total") + F.col(
            "backoff"
        ) * F.col("frequency")
        observed = skew_safe_join(
            skew_safe_join(counts, contexts, ["previous"]), vocabulary, ["token"]
        )
        transitions = observed.select(
            *_BIGRAM_COLUMNS, probability.alias("probability")
        )
        return cls(vocabulary, contexts.select("previous", "backoff"), transitions)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BigramModel":
        paths = {
            name: files.join(model_dir, f"{name}.parquet") for name in _TABLE_SCHEMAS
        }
        return cls(
            **{
                name: spark.read.schema(_TABLE_SCHEMAS[name]).parquet(path)
                for name, path in paths.items()
            }
        )

    def save(self, model_dir: str) -> None:
        write_tasks = (
            partial(
                getattr(self, name).write.parquet,
                files.join(model_dir, f"{name}.parquet"),
            )
            for name in _TABLE_SCHEMAS
        )
        run_concurrently(self.vocabulary.sparkSession, *write_tasks)

    def with_probability(self, bigrams: DataFrame) -> DataFrame:
        """Add the ``probability`` of ``token`` given ``previous``, or null for an out-of-vocabulary token."""
        joined = skew_safe_join(bigrams, self.transitions, _BIGRAM_COLUMNS)
        joined = skew_safe_join(
            skew_safe_join(joined, self.contexts, ["previous"]),
            self.vocabulary,
            ["token"],
        )
        backoff_probability = F.coalesce("backoff", F.lit(1.0)) * F.col("frequency")
        return joined.select(
            *bigrams.columns,
            F.coalesce("probability", backoff_probability).alias("probability"),
        )

    def training_losses(self, bigrams: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute example count, token count, loss and perplexity per group of the model's training bigrams."""
        n = F.col("n")
        return (
            skew_safe_join(bigrams, self.transitions, _BIGRAM_COLUMNS)
            .groupBy(*keys)
            .agg(
                F.sum(F.when(F.col("previous") == START_TOKEN, n)).alias("n_examples"),
                F.sum(n).alias("n_tokens"),
                (-F.sum(n * F.log("probability")) / F.sum(n)).alias("train_loss"),
            )
            .withColumn("perplexity", perplexity(F.col("train_loss")))
        )
