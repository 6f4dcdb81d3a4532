"""Queries for release decisions, alerts and the operations dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayhouse.jobs.runs import gate_releases
from assayhouse.operators.monitoring import alerts, dashboard, stages
from assayhouse.plans import AS_OF
from assayhouse.sources.warehouse import Warehouse, read_table, read_tables


def release_gate_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each scored run's release decision, based on the score gate and latest approval or rejection."""
    return gate_releases(Warehouse.scratch(spark, data_dir), now)


def score_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each scored run where the mean or median of its model's last five scores is below 0.5."""
    return alerts.detect_score_drift(
        *read_tables(spark, data_dir, "model_runs", "run_results")
    )


def failure_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return alerts for training failures, evaluations running over an hour, and dead-letter events."""
    return alerts.failure_alerts(read_table(spark, data_dir, "run_events"), now)


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile of the time runs spend in each stage."""
    return stages.stage_durations(
        stages.build_status_intervals(read_table(spark, data_dir, "run_events"))
    )


def stage_durations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 95th percentile of stage durations per day."""
    return stages.estimate_daily_stage_durations(
        stages.build_status_intervals(read_table(spark, data_dir, "run_events"))
    )


def run_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's training, evaluation and approval durations, and its creation-to-decision time."""
    return dashboard.compute_lead_times(read_table(spark, data_dir, "run_events"))


def ops_kpis(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Compute the active run count, success rate and mean quality score, overall and per experiment."""
    return dashboard.ops_kpis(
        *read_tables(spark, data_dir, "model_runs", "run_results"), now
    )


def daily_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of active runs per day and over a trailing 30-day window."""
    return dashboard.estimate_daily_activity(read_table(spark, data_dir, "run_events"))
