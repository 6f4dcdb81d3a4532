"""RAG prompt construction, batch answer generation, and selection of the answer to evaluate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import let
from assayhouse.functions.text import (
    empty_if_null,
    split_statements,
    strip,
    terms,
    words,
)
from assayhouse.operators.inference import Model
from assayhouse.operators.keyed import get_latest_records, skew_safe_join

FAILED_ANSWER = "(generation failed)"
CONTEXT_WINDOW = 512
# Tokens reserved for the answer, capped at a quarter of the context window.
RESERVED_GENERATION_TOKENS = 50


def with_rag_prompt(samples: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Add each sample's untruncated ``prompt`` and its input and output token budgets for the context window."""
    prompt = F.concat(
        F.lit("Context: "),
        empty_if_null(F.array_join("contexts", "\n")),
        F.lit("\n\nQuestion: "),
        empty_if_null("question"),
        F.lit("\n\nAnswer:"),
    )
    input_len = F.least(
        "n_tokens", F.lit(window - min(RESERVED_GENERATION_TOKENS, window // 4))
    )
    return (
        samples.withColumn("prompt", prompt)
        .withColumn("n_tokens", F.array_size(words("prompt")))
        .withColumns({"input_len": input_len, "max_new_tokens": window - input_len})
    )


def extractive_model(request: Column) -> Column:
    """Answer with the context statement that shares the most terms with the question. Needs no model weights.

    Ties go to the earliest statement. Returns null if the question is null or there are no statements.
    """

    def select_best_statement(question_terms: Column) -> Column:
        def score_statement(statement: Column, index: Column) -> Column:
            overlap = F.array_size(F.array_intersect(question_terms, terms(statement)))
            return F.struct(
                overlap.alias("shared"),
                (-index).alias("earliness"),
                statement.alias("text"),
            )

        return F.array_max(
            F.transform(
                split_statements(F.array_join(request["contexts"], "\n")),
                score_statement,
            )
        )["text"]

    return F.when(
        request["question"].isNotNull(),
        let(terms(request["question"]), select_best_statement),
    )


def generate_answers(
    samples: DataFrame, model: Model = extractive_model, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Generate an answer for every sample. Failures are flagged per row and do not affect other samples."""
    return with_generated_answers(samples, model, window).select(
        "sample_id", "generated_answer", "failed"
    )


def with_generated_answers(
    samples: DataFrame,
    model: Model,
    window: int = CONTEXT_WINDOW,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Add the model's ``generated_answer`` and a ``failed`` flag.

    Each request has ``question``, ``contexts``, ``prompt``, ``input_len``, ``max_new_tokens`` and any extra fields.
    """
    request = F.struct(
        "question", "contexts", "prompt", "input_len", "max_new_tokens", *extra_fields
    )
    replies = with_rag_prompt(samples, window).withColumn("reply", model(request))
    answer = fill_missing_answer(strip("reply")).alias("generated_answer")
    return replies.select(*samples.columns, answer, F.isnull("reply").alias("failed"))


def fill_missing_answer(answer: Column | str) -> Column:
    """Replace a null answer with the ``FAILED_ANSWER`` placeholder."""
    return F.coalesce(answer, F.lit(FAILED_ANSWER))


def with_inference_mode(runs: DataFrame, model_files: DataFrame) -> DataFrame:
    """Add ``inference_mode``: ``model`` for a fine-tuning run whose model is stored, else ``dataset``."""
    stored_models = (
        model_files.select("model_name").distinct().withColumn("is_stored", F.lit(True))
    )
    mode = F.when(
        (F.col("task_type") == "finetune") & F.col("is_stored"), "model"
    ).otherwise("dataset")
    return skew_safe_join(runs, stored_models, ["model_name"]).select(
        *runs.columns, mode.alias("inference_mode")
    )


def replace_answers(
    replies: DataFrame, runs: DataFrame, samples: DataFrame, model_files: DataFrame
) -> DataFrame:
    """Return the answer to evaluate for each run and sample, alongside the dataset's original answer."""
    keys = ["run_id", "sample_id"]
    answers = get_latest_records(
        replies.select(*keys, "judgement_id", "model_answer"), keys, ["judgement_id"]
    )
    modes = with_inference_mode(runs, model_files).select("run_id", "inference_mode")
    originals = samples.select("sample_id", F.col("answer").alias("original_answer"))
    joined = skew_safe_join(
        skew_safe_join(answers, modes, ["run_id"], "inner"),
        originals,
        ["sample_id"],
        "inner",
    )
    answer = F.when(
        F.col("inference_mode") == "model", fill_missing_answer("model_answer")
    )
    return joined.select(
        *keys,
        "inference_mode",
        answer.otherwise(F.col("original_answer")).alias("answer"),
        "original_answer"
    )
