"""Queries on the dataset registry, run requests and run history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.jobs import runs as jobs
from assayhouse.jobs.lifecycle import process_all_queues
from assayhouse.operators.runs import (
    lineage,
    logs,
    queues,
    registry,
    requests,
    results,
    state,
    tags,
)
from assayhouse.plans import AS_OF
from assayhouse.sources.warehouse import Warehouse, read_table, read_tables


def register_datasets_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Register newly discovered files with their row counts and return the updated registry."""
    warehouse = Warehouse.scratch(spark, data_dir)
    new_datasets = jobs.register_datasets(warehouse, now).select(
        "dataset_id", F.lit(True).alias("is_new")
    )
    datasets = (
        warehouse.read("dataset_registry")
        .join(new_datasets, "dataset_id", "left")
        .fillna(False, "is_new")
    )
    return datasets.select(
        "dataset_name", "dataset_id", "file_path", "dataset_type", "row_count", "is_new"
    )


def list_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registered datasets, ranked by name both overall and within each dataset type."""
    return registry.list_datasets(read_table(spark, data_dir, "dataset_registry"))


def parse_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run request into typed fields with defaults. All fields are null if the body is invalid."""
    parsed = requests.parse_run_requests(read_table(spark, data_dir, "run_requests"))
    return parsed.select(
        "request_id", F.isnotnull("request").alias("is_valid"), "request.*"
    )


def submit_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each run request and return its response: accepted as a pending run, or rejected with a reason."""
    warehouse = Warehouse.scratch(spark, data_dir)
    responses = jobs.submit_runs(warehouse, warehouse.read("run_requests"))
    created_runs = warehouse.read("model_runs").select(
        "request_id", "status", "model_name", "task_type"
    )
    return responses.select("request_id", "http_status", "error").join(
        created_runs, "request_id", "left"
    )


def relaunch_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the request needed to relaunch each run."""
    return requests.relaunch_requests(read_table(spark, data_dir, "model_runs"), now)


def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's current state using only the event log."""
    return state.run_state(read_table(spark, data_dir, "run_events"))


def apply_run_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unapplied status, log and tracking updates into the run table and return the result."""
    warehouse = Warehouse.scratch(spark, data_dir)
    update_counts = jobs.apply_run_updates(warehouse).select("run_id", "n_applied")
    runs = warehouse.read("model_runs").select("run_id", *state.STATE_COLUMNS)
    return runs.join(update_counts, "run_id", "left").fillna(0, "n_applied")


def assemble_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each run's log in order and return its size and its last 2,000 and 3,000 characters."""
    return logs.extract_log_tails(
        jobs.rebuild_run_logs(Warehouse.scratch(spark, data_dir))
    )


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metric sets posted by workers and return the updated results table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs.append_posted_results(warehouse)
    return results.with_origin(warehouse.read("run_results"))


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs queued for training, evaluation or audit, in processing order."""
    return queues.run_backlog(read_table(spark, data_dir, "model_runs"))


def stale_runs(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return in-progress runs that have not been updated for more than five minutes."""
    runs = read_table(spark, data_dir, "model_runs")
    return runs.where(queues.is_stale(now)).select(
        "run_id", "model_name", "status", "updated_at"
    )


def resume_runs_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reset stale and failed runs to pending and return them."""
    reset_runs = jobs.resume_runs(Warehouse.scratch(spark, data_dir), now)
    return reset_runs.select(
        "run_id",
        "model_name",
        "old_status",
        "reason",
        "status",
        "updated_at",
        "finished_at",
    )


def run_lifecycle_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process queued runs through all stages and return each status transition with its events."""
    return process_all_queues(Warehouse.scratch(spark, data_dir), now)


def run_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's lifecycle, domain and validation tags."""
    tagged_runs = tags.with_tags(
        *read_tables(spark, data_dir, "model_runs", "dataset_registry", "run_results")
    )
    return tagged_runs.select(
        "run_id", "lifecycle", "report_lifecycle", "domain", "validation"
    )


def tag_sync_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reconcile the tags of tracked runs and model versions with run history and return all tags."""
    return jobs.sync_tags(Warehouse.scratch(spark, data_dir), now)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign version numbers to each model's trained runs."""
    return lineage.model_versions(
        *read_tables(spark, data_dir, "model_runs", "run_events")
    )


def model_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fine-tuned model's external root base model and lineage depth."""
    return lineage.model_ancestry(read_table(spark, data_dir, "model_runs"))


def reproducibility_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fine-tuning run used the same snapshot as its model's previous run."""
    return lineage.check_consecutive_runs(read_table(spark, data_dir, "model_runs"))
