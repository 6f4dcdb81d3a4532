"""Jobs that keep the dataset registry, the run table, results and tags up to date."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.jobs.bookkeeping import upsert_tags, append_results
from assayhouse.operators.keyed import get_latest_records
from assayhouse.operators.monitoring import releases
from assayhouse.operators.runs import (
    logs,
    queues,
    registry,
    requests,
    results,
    state,
    tags,
)
from assayhouse.schemas import TAG_KEY
from assayhouse.scoring import VALIDATION_THRESHOLD
from assayhouse.session import checkpoint, materialize, run_concurrently
from assayhouse.sources.warehouse import Warehouse


def register_datasets(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Register training and evaluation files whose names are not yet in the registry, and return the new rows."""
    table = warehouse.table("dataset_registry")
    candidates = registry.find_dataset_candidates(
        warehouse.read("dataset_lines"), warehouse.read("eval_samples")
    )
    return table.append(registry.build_new_registry_rows(candidates, table.read(), now))


def submit_runs(warehouse: Warehouse, run_requests: DataFrame) -> DataFrame:
    """Create pending runs for valid requests, record the invalid ones, and return the validation results.

    Requests that already have a run or were previously rejected are skipped.
    """
    runs_table = warehouse.table("model_runs")
    refused_table = warehouse.table("refused_requests")
    new_requests = refused_table.missing(
        runs_table.missing(run_requests, ["request_id"]), ["request_id"]
    )
    parsed = requests.parse_run_requests(new_requests)
    validated = materialize(
        requests.validate_run_requests(parsed, warehouse.read("dataset_registry"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: runs_table.upsert(
            requests.build_pending_runs(validated, runs_table.read())
        ),
        lambda: refused_table.append(
            validated.where(F.isnotnull("error")).drop("request")
        ),
    )
    return validated


def apply_run_updates(warehouse: Warehouse) -> DataFrame:
    """Merge unapplied events into the run table, and return the updated runs."""
    runs_table = warehouse.table("model_runs")
    updated_runs = checkpoint(
        state.apply_update_events(runs_table.read(), warehouse.read("run_events"))
    )
    runs_table.upsert(updated_runs.drop("n_applied"))
    return updated_runs


def append_posted_results(warehouse: Warehouse) -> DataFrame:
    """Append the metric sets that workers posted as events, and return the new results."""
    return append_results(
        warehouse,
        results.extract_posted_results(
            warehouse.read("run_events"), warehouse.read("model_runs")
        ),
    )


def rebuild_run_logs(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``run_logs`` with the full, ordered log of every run, and return it."""
    return warehouse.table("run_logs").overwrite(
        logs.build_ordered_logs(warehouse.read("run_events"))
    )


def resume_runs(
    warehouse: Warehouse,
    now: datetime,
    stale: bool = True,
    failed: bool = True,
    dry_run: bool = False,
    stale_after: timedelta = queues.STALE_AFTER,
) -> DataFrame:
    """Reset interrupted runs to pending, and return their stored rows with ``old_status`` and ``reason``."""
    runs_table = warehouse.table("model_runs")
    interrupted = queues.find_interrupted_runs(
        runs_table.read(), now, stale, failed, stale_after
    )
    if not dry_run:
        runs_table.upsert(
            state.with_status(interrupted.drop("reason"), F.lit("pending"), now)
        )
    reasons = interrupted.select(
        "run_id", F.col("status").alias("old_status"), "reason"
    )
    return reasons.join(runs_table.read(), "run_id")


def sync_tags(
    warehouse: Warehouse, now: datetime, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Reconcile the tag table with run history, and return every tag with the action taken.

    A tag's current value comes from its stored row or its latest ``tag.set`` event, whichever is newer. Only
    changes are upserted, so an hourly run with no new activity writes nothing.
    """
    table = warehouse.table("tags")
    current = tags.extract_latest_tags(warehouse.read("run_events")).withColumn(
        "is_stored", F.lit(False)
    )
    if table.exists():
        stored = table.read().withColumn("is_stored", F.lit(True))
        current = get_latest_records(
            current.unionByName(stored), TAG_KEY, ["set_at", "is_stored"]
        )
    tagged = tags.with_tags(
        *map(warehouse.read, ("model_runs", "dataset_registry", "run_results")),
        threshold
    )
    reconciled = checkpoint(
        tags.reconcile_tags(current, tags.build_desired_tags(tagged, threshold))
    )

    is_changed = F.col("action") != "unchanged"
    set_at = F.greatest("set_at", F.when(is_changed, F.lit(now))).alias("set_at")
    table.upsert(
        reconciled.where(is_changed | ~F.col("is_stored")).select(
            *TAG_KEY, "tag_value", set_at
        )
    )
    return reconciled.select(*TAG_KEY, "tag_value", "action")


def gate_releases(
    warehouse: Warehouse, now: datetime, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Return the release decision for every scored run, and update model version stages accordingly.

    Only rows that differ from the stored tables are upserted, so stage transitions are idempotent.
    """
    history = map(warehouse.read, ("model_runs", "run_results", "run_events"))
    decisions = checkpoint(releases.release_decisions(*history, threshold))
    versions = releases.get_version_stages(decisions)
    deployment_tags = versions.select(
        F.lit("model_version").alias("entity_type"),
        "entity_id",
        F.lit("deployment_status").alias("tag_key"),
        F.col("decision").alias("tag_value"),
    )
    decisions_table = warehouse.table("release_decisions")
    stages_table = warehouse.table("model_stages")
    transitions = stages_table.missing(versions, ["entity_id", "stage"]).withColumn(
        "changed_at", F.lit(now)
    )
    run_concurrently(
        warehouse.spark,
        lambda: decisions_table.upsert(
            decisions_table.missing(decisions, decisions.columns)
        ),
        lambda: stages_table.upsert(transitions),
        lambda: upsert_tags(warehouse, deployment_tags, now),
    )
    return decisions.drop("entity_id")
