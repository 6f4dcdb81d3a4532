"""Word vocabularies for multiple base models, stored and applied as a single lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.text import words
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import top_n_per_key
from assayhouse.operators.training.tokens import (
    END_OF_TEXT_ID,
    FIRST_WORD_ID,
    UNKNOWN_ID,
    VOCABULARY_SIZE,
)

LOCAL_TOKENIZER = "local"


def tokenizer_name(models_with_tokenizer: Sequence[str] = ()) -> Column:
    """Return the tokenizer name for each row's ``model_id``.

    External base models (named ``owner/model``) and those in ``models_with_tokenizer`` use their own
    tokenizer. All other, locally trained models share one.
    """
    has_own_tokenizer = F.col("model_id").contains("/") | F.col("model_id").isin(
        list(models_with_tokenizer)
    )
    return F.when(has_own_tokenizer, F.col("model_id")).otherwise(LOCAL_TOKENIZER)


def fit_vocabularies(
    tokenizer_names: DataFrame,
    tokenizer_datasets: DataFrame,
    prompts: DataFrame,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Assign token IDs to the ``size`` most frequent words in the datasets of each ``tokenizer_name``.

    Ties are broken by code point. Every vocabulary includes an end-of-text row, even if it has no words.
    """
    tokens = prompts.select("dataset_path", F.explode(words("prompt")).alias("token"))
    sources = tokenizer_datasets.select("tokenizer_name", "dataset_path").distinct()
    counts = (
        skew_safe_join(
            tokens.groupBy("dataset_path", "token").count(),
            sources,
            ["dataset_path"],
            "inner",
        )
        .groupBy("tokenizer_name", "token")
        .agg(F.sum("count").alias("count"))
    )
    top_tokens = top_n_per_key(
        counts, ["tokenizer_name"], [F.desc("count"), "token"], size, "rank"
    )
    entries = top_tokens.select(
        "tokenizer_name", "token", (F.col("rank") + FIRST_WORD_ID - 1).alias("token_id")
    )
    return entries.unionByName(
        tokenizer_names.withColumn("token_id", F.lit(END_OF_TEXT_ID)),
        allowMissingColumns=True,
    )


def with_vocabulary_ids(prompts: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Replace ``prompt`` with ``token_ids`` looked up in the vocabulary of the row's ``tokenizer_name``.

    The columns other than ``prompt`` must form a unique key.
    """
    key_cols = prompts.drop("prompt").columns
    tokens = prompts.select(
        *key_cols, F.posexplode(words("prompt")).alias("place", "token")
    )
    position_and_id = F.struct(
        "place", F.coalesce("token_id", F.lit(UNKNOWN_ID)).alias("id")
    )
    by_prompt = skew_safe_join(
        tokens, vocabularies, ["tokenizer_name", "token"]
    ).groupBy(key_cols)
    return by_prompt.agg(
        F.sort_array(F.collect_list(position_and_id))["id"].alias("token_ids")
    )
