"""Jobs that evaluate runs and experiments, and train a lightweight context judge."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse import scoring
from assayhouse.jobs.bookkeeping import (
    record_outcomes,
    resolve_datasets,
    upsert_tags,
    append_metrics,
)
from assayhouse.operators.evaluation import context_judge, experiments, metrics
from assayhouse.operators.evaluation.generation import (
    extractive_model,
    with_generated_answers,
    with_inference_mode,
)
from assayhouse.operators.evaluation.lexical import lexical_scores
from assayhouse.operators.inference import Model
from assayhouse.operators.keyed import fan_out_join, skew_safe_join
from assayhouse.operators.runs import tags
from assayhouse.operators.runs.queues import is_in_queue
from assayhouse.operators.runs.state import TRACKING_COLUMNS
from assayhouse.session import checkpoint, materialize, run_concurrently
from assayhouse.sources import exports, files
from assayhouse.sources.run_data import load_evaluation_samples
from assayhouse.sources.warehouse import Warehouse

# A scorer maps samples to their ``sample_id`` and the four metrics.
Scorer = Callable[[DataFrame], DataFrame]
# Runs with the same key share answers. ``model_name`` is empty when the answers come from the dataset.
_INFERENCE_KEY = ["file_path", "inference_mode", "model_name"]


def process_evaluation_queue(
    warehouse: Warehouse, now: datetime, threshold: float = scoring.VALIDATION_THRESHOLD
) -> DataFrame:
    """Score, validate and finalize queued runs from recorded judge outputs; return the runs with outcomes.

    Writes metric means and ``ml_score`` to the results table, per-sample rows for generated answers to the
    inference table, and the validation result to the tags. A run with no samples fails without affecting
    other runs.
    """
    queue, samples = _load_evaluation_queue(warehouse)
    extra_columns = ["dataset_path", "inference_mode", "model_answer"]
    sample_keys = samples.select("sample_id", F.col("file_path").alias("dataset_path"))
    judged = metrics.score_runs(
        warehouse.require("judge_outputs"), queue, extra_columns
    )
    scores = materialize(
        skew_safe_join(judged, sample_keys, sample_keys.columns, "left_semi")
    )
    return _finalize_evaluations(warehouse, queue, samples, scores, now, threshold)[0]


def generate_and_judge(
    warehouse: Warehouse,
    now: datetime,
    model: Model = extractive_model,
    scorer: Scorer = lexical_scores,
    threshold: float = scoring.VALIDATION_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Generate and score answers for the evaluation queue; return run outcomes and status transitions.

    Runs with a stored model are scored on that model's answers, including failed generations. Other runs are
    scored on the dataset's answers. Answers and scores are persisted in ``judged_answers`` and reused after
    a restart. Generation and scoring happen once for all runs that share a model and file.
    """
    queue, samples = _load_evaluation_queue(warehouse)
    table = warehouse.table("judged_answers")
    attempt_key = ["run_id", "attempt"]
    model_name = F.when(
        F.col("inference_mode") == "model", F.col("model_name")
    ).otherwise("")
    keyed_runs = queue.withColumns(
        {"file_path": F.col("dataset_path"), "model_name": model_name}
    )
    unjudged = table.missing(keyed_runs, attempt_key).select(
        *attempt_key, *_INFERENCE_KEY
    )
    judged = _generate_and_score_answers(
        unjudged.select(_INFERENCE_KEY).distinct(), samples, model, scorer
    )
    table.append(fan_out_join(unjudged, judged, _INFERENCE_KEY, "run_id", "sample_id"))

    stored_answers = skew_safe_join(
        table.read(), queue.select(*attempt_key, "metric_flags"), attempt_key, "inner"
    )
    scores = metrics.mask_disabled(stored_answers).withColumnRenamed(
        "answer", "model_answer"
    )
    processed_runs, transitions = _finalize_evaluations(
        warehouse, queue, samples, scores, now, threshold
    )
    failure_counts = scores.groupBy("run_id").agg(
        F.count_if("failed").alias("n_failed")
    )
    return processed_runs.join(failure_counts, "run_id", "left"), transitions


def export_inference_table(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export the scored samples of runs with model-generated answers as JSON Lines, and read them back."""
    runs = with_inference_mode(
        warehouse.read("model_runs"), warehouse.read("model_files")
    )
    inference_runs = runs.where(F.col("inference_mode") == "model")
    scores = metrics.score_runs(
        warehouse.read("judge_outputs"), inference_runs, ["model_answer"]
    )
    table = metrics.inference_table(scores, warehouse.read("eval_samples"))
    exports.write_json_lines(table, output_dir)
    return exports.read_json_lines(warehouse.spark, output_dir, table.schema)


def run_experiments(
    requests: DataFrame, samples: DataFrame, output_dir: str
) -> DataFrame:
    """Evaluate every model in every experiment file, and return the stored metrics.

    Writes ``model_metrics``, ``models_to_register`` and ``invalid_experiments`` under ``output_dir``, which
    must be a new directory.
    """
    parsed = materialize(experiments.parse_experiments(requests))
    invalid = parsed.where(F.isnotnull("error")).drop("models")
    evaluated = experiments.evaluate_models(parsed, samples)
    model_metrics, _ = run_concurrently(
        requests.sparkSession,
        lambda: materialize(evaluated, files.join(output_dir, "model_metrics")),
        lambda: exports.write_json_lines(
            invalid, files.join(output_dir, "invalid_experiments")
        ),
    )
    to_register = model_metrics.where("to_register").select(
        "request_id", "experiment_name", "model_name", "model_id"
    )
    exports.write_json_lines(to_register, files.join(output_dir, "models_to_register"))
    return model_metrics


def train_context_judge(
    judge_outputs: DataFrame,
    samples: DataFrame,
    model_dir: str,
    n_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train a context judge, save it with its cross-validation metrics, and return out-of-fold predictions."""
    spark = samples.sparkSession
    labelled = checkpoint(
        context_judge.label_contexts(judge_outputs, samples, n_folds, seed)
    )
    judge = context_judge.ContextJudge.fit(labelled, n_folds)
    predictions = judge.held_out(labelled)
    cv_metrics = context_judge.evaluate_predictions(predictions) | {
        "n_folds": n_folds,
        "seed": seed,
    }
    files.create_json(spark, files.join(model_dir, "held_out_quality.json"), cv_metrics)
    files.create_json(spark, files.join(model_dir, "model.json"), asdict(judge))
    return predictions


def load_context_judge(
    spark: SparkSession, model_dir: str
) -> context_judge.ContextJudge:
    """Load a judge saved by ``train_context_judge`` for scoring new samples."""
    return context_judge.ContextJudge(
        **files.read_json(spark, files.join(model_dir, "model.json"))
    )


def _load_evaluation_queue(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the queued runs with their dataset and inference mode, and their evaluation samples."""
    queued_runs = warehouse.read("model_runs").where(is_in_queue("evaluation"))
    tag_columns = [
        "task_type",
        "train_dataset_id",
        "eval_dataset_id",
        *TRACKING_COLUMNS,
    ]
    resolved = resolve_datasets(
        warehouse, queued_runs, "eval", ["model_name", "metric_flags", *tag_columns]
    )
    queue = materialize(with_inference_mode(resolved, warehouse.read("model_files")))
    return queue, load_evaluation_samples(warehouse, queue)


def _generate_and_score_answers(
    inference_keys: DataFrame, samples: DataFrame, model: Model, scorer: Scorer
) -> DataFrame:
    """Return the ``answer``, a ``failed`` generation flag and the scores for each inference key and sample."""
    cases = fan_out_join(
        inference_keys, samples, ["file_path"], "model_name", "sample_id"
    )
    generated = with_generated_answers(
        cases.where("inference_mode = 'model'"), model, extra_fields=["model_name"]
    )
    from_dataset = cases.where("inference_mode = 'dataset'").withColumn(
        "failed", F.lit(False)
    )
    answered = from_dataset.unionByName(
        generated.withColumn("answer", F.col("generated_answer")).select(
            from_dataset.columns
        )
    )
    # Materialize before scoring, since a non-deterministic model would give different answers if recomputed.
    with_ids = materialize(
        answered.withColumn("case_id", F.monotonically_increasing_id())
    )
    scores = scorer(with_ids.withColumn("sample_id", F.col("case_id")))
    case_scores = scores.select(
        F.col("sample_id").alias("case_id"), *scoring.QUALITY_METRICS
    )
    answers = with_ids.select(
        "case_id", *_INFERENCE_KEY, "sample_id", "answer", "failed"
    )
    return materialize(answers.join(case_scores, "case_id", "left").drop("case_id"))


def _finalize_evaluations(
    warehouse: Warehouse,
    queue: DataFrame,
    samples: DataFrame,
    scores: DataFrame,
    now: datetime,
    threshold: float,
) -> tuple[DataFrame, DataFrame]:
    """Validate runs on their sample scores and persist the results; return outcomes and status transitions."""
    sample_counts = samples.groupBy(F.col("file_path").alias("dataset_path")).agg(
        F.count("*").alias("n_samples")
    )
    has_samples = F.isnotnull("n_samples")
    outcome_columns = {
        "next_status": F.when(has_samples, "completed").otherwise("failed"),
        "error": F.coalesce("error", F.when(~has_samples, "no_samples")),
        "inference_mode": F.when(has_samples, F.col("inference_mode")),
        "n_samples": F.zeroifnull("n_samples"),
        "ml_score": F.when(has_samples, scoring.quality_score()),
    }
    processed_runs = checkpoint(
        skew_safe_join(queue, sample_counts, ["dataset_path"])
        .join(scores.groupBy("run_id").agg(*metrics.zeroed_means()), "run_id", "left")
        .withColumns(outcome_columns)
        .withColumn("validation", scoring.validation("ml_score", threshold))
    )
    inference_rows = metrics.inference_table(
        scores.where(F.col("inference_mode") == "model"), samples
    )
    finished_runs = processed_runs.withColumn(
        "status", F.col("next_status")
    ).withColumn("lifecycle", tags.lifecycle())
    runs_to_tag = tags.with_domain(finished_runs, warehouse.read("dataset_registry"))
    writes = (
        lambda: append_metrics(
            warehouse,
            "evaluation",
            processed_runs,
            (*scoring.QUALITY_METRICS, "ml_score"),
            now,
        ),
        lambda: warehouse.table("inference_tables").upsert(inference_rows),
        lambda: upsert_tags(
            warehouse, tags.build_desired_tags(runs_to_tag, threshold), now
        ),
    )
    return processed_runs, record_outcomes(
        warehouse, processed_runs, "evaluating", now, *writes
    )
