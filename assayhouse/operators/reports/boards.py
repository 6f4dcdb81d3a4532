"""Reports that compare completed runs using stored metric values, without recomputing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import scoring
from assayhouse.functions.arrays import array_mean
from assayhouse.functions.logic import translate
from assayhouse.functions.numbers import finite_or_zero, round_score
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.runs.queues import is_audit
from assayhouse.operators.runs.results import (
    first_metric_value,
    pivot_metrics,
    aggregate_per_run,
)
from assayhouse.operators.runs.state import TERMINAL_STATUSES
from assayhouse.operators.runs.tags import report_lifecycle, with_domain

EVALUATION_METRICS = (*scoring.QUALITY_METRICS, "ml_score")
RUN_IDENTITY_COLUMNS = ("run_id", "model_name", "model_id", "task_type", "created_at")
_BADGE_COLOURS = {"good": "green", "medium": "orange", "weak": "red"}


def is_completed() -> Column:
    """Return whether a run completed successfully."""
    return F.col("status") == "completed"


def filter_evaluated_runs(runs: DataFrame) -> DataFrame:
    """Return completed runs, excluding audits."""
    return runs.where(is_completed() & ~is_audit())


def leaderboard(runs: DataFrame, results: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each evaluated run with its tags and quality scores. Missing metrics stay null."""
    validation_status = scoring.validation(first_metric_value("ml_score")).alias(
        "validation"
    )
    scores = pivot_metrics(results, EVALUATION_METRICS, validation_status)
    return (
        with_domain(filter_evaluated_runs(runs), registry)
        .join(scores, "run_id", "left")
        .select(
            *RUN_IDENTITY_COLUMNS[:-1],
            report_lifecycle().alias("report_lifecycle"),
            "domain",
            "validation",
            _truncated_created_at(),
            *_rounded_scores(EVALUATION_METRICS),
        )
    )


def training_table(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each evaluated run with its training loss, perplexity and speed."""
    scored = filter_evaluated_runs(runs).join(
        pivot_metrics(results, scoring.TRAINING_METRICS), "run_id", "left"
    )
    return scored.select(
        "run_id", "model_name", *_rounded_scores(scoring.TRAINING_METRICS)
    )


def build_security_scoreboard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each completed audit with its category and overall scores. Missing scores default to 0."""
    metrics = (*scoring.SECURITY_METRICS, "ml_sec_score")
    scored = runs.where(is_completed() & is_audit()).join(
        pivot_metrics(results, metrics), "run_id", "left"
    )
    return scored.select(
        "run_id", "model_name", _truncated_created_at(), *_rounded_scores(metrics)
    ).fillna(0.0, list(metrics))


def metric_profiles(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each completed run's axes and scores for a radar chart.

    Both arrays repeat their first element at the end to close the polygon.
    """
    closed_arrays = {
        name: F.array_append(name, F.get(name, 0)) for name in ("axes", "scores")
    }
    return _build_score_vectors(runs, results).withColumns(closed_arrays)


def scores_long(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return scores in long format, with one row per completed run and metric on its board."""
    metric_scores = F.inline(F.arrays_zip("axes", "scores")).alias(
        "metric_name", "score"
    )
    unpivoted = _build_score_vectors(runs, results).select(
        "run_id", "board", "model_name", metric_scores
    )
    return unpivoted.select("run_id", "metric_name", "board", "model_name", "score")


def select_best_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Select the run with the highest mean score, overall and per experiment, in groups of two or more runs.

    The mean covers a run's non-null rounded scores, including ``ml_score``. Ties go to the latest run.
    """
    scored = filter_evaluated_runs(runs).join(
        pivot_metrics(results, EVALUATION_METRICS), "run_id", "left"
    )
    mean_scores = scored.withColumn(
        "mean_score",
        array_mean(
            F.array_compact(F.array(*_rounded_scores(EVALUATION_METRICS))), None
        ),
    )
    entry = F.struct(
        F.round("mean_score", 9),
        "created_at",
        "run_id",
        "experiment_name",
        "model_name",
        "mean_score",
    )
    best_per_group = (
        mean_scores.select(
            "experiment_name", F.when(F.isnotnull("mean_score"), entry).alias("entry")
        )
        .rollup("experiment_name")
        .agg(scope(), F.max("entry").alias("best"), F.count("*").alias("n_runs"))
    )
    return best_per_group.where((F.col("n_runs") >= 2) & F.isnotnull("best")).select(
        "scope",
        "best.experiment_name",
        "best.run_id",
        "best.model_name",
        "best.mean_score",
        "n_runs",
    )


def scope() -> Column:
    """Label each row of a rollup by experiment as the grand total (``all``) or a single ``experiment``."""
    return (
        F.when(F.grouping("experiment_name") == 1, "all")
        .otherwise("experiment")
        .alias("scope")
    )


def build_security_overview(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Classify audits as completed, failed or active. Completed audits get a badge from their first score."""
    first_scores = aggregate_per_run(
        results,
        ["ml_sec_score"],
        first_metric_value("ml_sec_score").alias("first_score"),
    )
    status = F.col("status")
    audits = runs.where(is_audit()).join(first_scores, "run_id", "left")
    return (
        audits.select(
            "run_id",
            "model_name",
            F.when(status.isin(*TERMINAL_STATUSES), status)
            .otherwise("active")
            .alias("bucket"),
            F.when(is_completed(), finite_or_zero("first_score")).alias("ml_sec_score"),
        )
        .withColumn("badge", scoring.security_badge("ml_sec_score"))
        .withColumn("colour", translate("badge", _BADGE_COLOURS))
    )


def model_scorecard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each model's quality and security scores, each from the latest completed run that has one."""

    def latest_score(metric: str) -> Column:
        entry = F.struct("created_at", "run_id", F.col(metric).alias("score"))
        return F.max(F.when(is_completed() & F.isnotnull(metric), entry))

    scored = runs.join(
        pivot_metrics(results, ["ml_score", "ml_sec_score"]), "run_id", "left"
    )
    models = scored.groupBy("model_name").agg(
        F.count("*").alias("n_runs"),
        latest_score("ml_score").alias("quality"),
        latest_score("ml_sec_score").alias("security"),
    )
    return models.select(
        "model_name",
        "n_runs",
        F.col("quality.run_id").alias("eval_run_id"),
        F.col("quality.score").alias("ml_score"),
        scoring.validation("quality.score").alias("validation"),
        F.col("security.run_id").alias("audit_run_id"),
        F.col("security.score").alias("ml_sec_score"),
        scoring.security_badge("security.score").alias("badge"),
    )


def get_run_metric_values(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest raw value of each metric for each evaluated run.

    A run without metrics gets one row with a null ``metric_name``.
    """
    evaluated_runs = filter_evaluated_runs(runs).select(
        *RUN_IDENTITY_COLUMNS[:-1], _truncated_created_at()
    )
    run_results = skew_safe_join(
        results, evaluated_runs.select("run_id"), ["run_id"], "left_semi"
    )
    latest_value = F.max_by("metric_value", "result_id").alias("metric_value")
    return skew_safe_join(
        evaluated_runs,
        run_results.groupBy("run_id", "metric_name").agg(latest_value),
        ["run_id"],
    )


def _build_score_vectors(runs: DataFrame, results: DataFrame) -> DataFrame:
    def choose_by_board(security: Column, evaluation: Column) -> Column:
        return F.when(is_audit(), security).otherwise(evaluation)

    scores = pivot_metrics(results, (*EVALUATION_METRICS, *scoring.SECURITY_METRICS))
    security_scores = F.array(*map(F.zeroifnull, scoring.SECURITY_METRICS))
    return (
        runs.where(is_completed())
        .join(scores, "run_id", "left")
        .select(
            "run_id",
            choose_by_board(F.lit("security"), F.lit("evaluation")).alias("board"),
            "model_name",
            choose_by_board(
                F.lit(list(scoring.SECURITY_METRICS)), F.lit(list(EVALUATION_METRICS))
            ).alias("axes"),
            choose_by_board(
                security_scores, F.array(*_rounded_scores(EVALUATION_METRICS))
            ).alias("scores"),
        )
    )


def _rounded_scores(metrics: Sequence[str]) -> list[Column]:
    return [round_score(F.col(name)).alias(name) for name in metrics]


def _truncated_created_at() -> Column:
    return F.date_trunc("second", "created_at").alias("created_at")
