"""Queries that generate answers and score them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayhouse.jobs import evaluation as jobs
from assayhouse.operators.evaluation import generation, lexical, metrics
from assayhouse.operators.evaluation.model_judge import (
    Judge,
    UnigramJudge,
    judge_samples,
)
from assayhouse.operators.inference import Model
from assayhouse.operators.runs import results
from assayhouse.plans import AS_OF
from assayhouse.scoring import QUALITY_METRICS
from assayhouse.session import new_scratch_path
from assayhouse.sources.warehouse import Warehouse, read_table, read_tables


def rag_prompts_with_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sample's RAG prompt and split the context window between the prompt and the answer."""
    prompts = generation.with_rag_prompt(_read_eval_samples(spark, data_dir))
    return prompts.select(
        "sample_id", "prompt", "n_tokens", "input_len", "max_new_tokens"
    )


def generate_answers(
    spark: SparkSession, data_dir: str, model: Model = generation.extractive_model
) -> DataFrame:
    """Generate an answer for each sample and flag the samples where inference failed."""
    return generation.generate_answers(_read_eval_samples(spark, data_dir), model)


def replace_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer judged per run and sample: the trained model's, falling back to the dataset's."""
    tables = read_tables(
        spark, data_dir, "judge_outputs", "model_runs", "eval_samples", "model_files"
    )
    return generation.replace_answers(*tables)


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four quality metrics per run and sample from the judge's latest verdicts and embeddings."""
    return metrics.score_samples(
        *read_tables(spark, data_dir, "judge_outputs", "model_runs")
    )


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean per metric, both with NaN treated as 0 and with NaN propagated."""
    return metrics.mean_scores(score_samples(spark, data_dir))


def ml_score_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's weighted quality score from its stored metrics and apply the quality gate."""
    return results.apply_quality_gate(read_table(spark, data_dir, "run_results"))


def lexical_faithfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each answer's statements supported by its contexts, using term overlap."""
    return lexical.statement_support(_read_eval_samples(spark, data_dir), "answer")


def lexical_answer_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each answer's relevance to its question, using term overlap."""
    return lexical.answer_relevancy(_read_eval_samples(spark, data_dir))


def lexical_context_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each sample's relevant contexts are ranked, using term overlap."""
    return lexical.context_precision(_read_eval_samples(spark, data_dir))


def lexical_context_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sample's ground-truth statements its contexts support, using term overlap."""
    return lexical.statement_support(
        _read_eval_samples(spark, data_dir), "ground_truth"
    )


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between lexical and hosted-judge scores where both scored the dataset's answers."""
    judge_outputs, runs, samples = read_tables(
        spark, data_dir, "judge_outputs", "model_runs", "eval_samples"
    )
    judge_scores = metrics.score_runs(
        judge_outputs, runs.where(runs.task_type == "eval_only")
    )
    return lexical.judge_agreement(judge_scores, lexical.lexical_scores(samples))


def judge_with_language_model(
    spark: SparkSession, data_dir: str, judge: Judge | None = None
) -> DataFrame:
    """Return a language-model judge's statements, verdicts, questions, embeddings and metrics per sample."""
    samples = _read_eval_samples(spark, data_dir)
    return judge_samples(samples, judge or UnigramJudge.fit(samples))


def inference_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sample's question, generated answer, ground truth and scores as JSONL and read it back."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return jobs.export_inference_table(warehouse, warehouse.new_folder("exports"))


def evaluation_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each queued evaluation run's mean metrics, weighted score, validation result and new status."""
    processed_runs = jobs.process_evaluation_queue(
        Warehouse.scratch(spark, data_dir), now
    )
    result_cols = (
        "next_status",
        "n_samples",
        "inference_mode",
        *QUALITY_METRICS,
        "ml_score",
        "validation",
    )
    return processed_runs.select("run_id", *result_cols)


def generate_and_judge_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Gate each queued evaluation run on the lexical judge's scores for the extractive model's answers."""
    processed_runs, _ = jobs.generate_and_judge(Warehouse.scratch(spark, data_dir), now)
    result_cols = ("next_status", "n_samples", "inference_mode", "n_failed")
    return processed_runs.select(
        "run_id", *result_cols, *QUALITY_METRICS, "ml_score", "validation"
    )


def experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model in every valid experiment file on its own dataset and return its mean metrics."""
    requests, samples = read_tables(spark, data_dir, "run_requests", "eval_samples")
    id_cols = ("request_id", "model_pos", "experiment_name", "model_name", "task")
    experiment_results = jobs.run_experiments(
        requests, samples, new_scratch_path(spark)
    )
    return experiment_results.select(
        *id_cols, "n_samples", *QUALITY_METRICS, "to_register"
    )


def learn_context_judge(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train a context-relevance judge on the hosted judge's votes and return its held-out predictions."""
    judge_outputs, samples = read_tables(
        spark, data_dir, "judge_outputs", "eval_samples"
    )
    return jobs.train_context_judge(
        judge_outputs, samples, new_scratch_path(spark), seed=seed
    )


def _read_eval_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_samples")
