"""Queries that compare and list runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayhouse.jobs import exports
from assayhouse.operators.reports import boards, listings
from assayhouse.plans import AS_OF
from assayhouse.session import new_scratch_path
from assayhouse.sources.warehouse import read_table, read_tables


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed training and evaluation runs with their quality metrics and tags."""
    return boards.leaderboard(
        *_read_runs_and_results(spark, data_dir),
        read_table(spark, data_dir, "dataset_registry")
    )


def scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of completed runs in long format, for comparison charts."""
    return boards.scores_long(*_read_runs_and_results(spark, data_dir))


def metric_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed run's scores as a closed polygon, for radar charts."""
    return boards.metric_profiles(*_read_runs_and_results(spark, data_dir))


def champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best completed run, overall and per experiment."""
    return boards.select_best_runs(*_read_runs_and_results(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss, perplexity and throughput of completed runs."""
    return boards.training_table(*_read_runs_and_results(spark, data_dir))


def security_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify audit runs as completed, failed or active, and assign a badge to completed runs."""
    return boards.build_security_overview(*_read_runs_and_results(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest quality score and latest security score."""
    return boards.model_scorecard(*_read_runs_and_results(spark, data_dir))


def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all runs with nested results, ranked newest first both overall and within each status."""
    return listings.list_runs(*_read_runs_and_results(spark, data_dir))


def status_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report each run's progress, first results and warning flags."""
    return listings.status_report(*_read_runs_and_results(spark, data_dir), now)


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored result with its metric's display label."""
    results = read_table(spark, data_dir, "run_results")
    label = listings.metric_label(results.metric_name).alias("label")
    return results.select("result_id", "run_id", "metric_name", label)


def results_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed training and evaluation runs to a wide CSV and read it back as one row per cell."""
    return exports.export_results(
        *_read_runs_and_results(spark, data_dir), new_scratch_path(spark)
    )


def security_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the security scoreboard to CSV and read it back."""
    return exports.export_security_scoreboard(
        *_read_runs_and_results(spark, data_dir), new_scratch_path(spark)
    )


def _read_runs_and_results(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "model_runs", "run_results")
