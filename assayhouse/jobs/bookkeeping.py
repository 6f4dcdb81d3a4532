"""Shared helpers for queue jobs: dataset resolution and idempotent writes of results, tags and events."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.lakehouse.references import with_datasets
from assayhouse.operators.ordering import with_sequential_ids
from assayhouse.operators.runs.changes import (
    build_transition_events,
    build_status_transitions,
)
from assayhouse.operators.runs.results import to_metric_array, build_result_rows
from assayhouse.operators.runs.state import with_status
from assayhouse.schemas import TAG_KEY
from assayhouse.session import run_concurrently
from assayhouse.sources.warehouse import Warehouse

DATASET_KEY = ("origin", "dataset_id", "table_name", "snapshot_id", "dataset_path")
_RESULT_SET_KEY = ("origin", "origin_id", "run_id")


def resolve_datasets(
    warehouse: Warehouse, runs: DataFrame, role: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each run's ``attempt``, ``extra_columns``, and either its dataset for ``role`` or an ``error``."""
    registry = warehouse.read("dataset_registry")
    manifests = warehouse.read("snapshot_manifests")
    resolved = with_datasets(runs, registry, manifests, [role], warehouse.use_snapshots)
    return resolved.select("run_id", attempt(), *extra_columns, *DATASET_KEY, "error")


def append_results(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Append result sets that are not already stored, assigning sequential IDs after the existing ones."""
    table = warehouse.table("run_results")
    order_by = ["created_at", *_RESULT_SET_KEY, "entry_pos"]
    return table.append(
        with_sequential_ids(
            table.missing(rows, _RESULT_SET_KEY), "result_id", table.read(), order_by
        )
    )


def append_metrics(
    warehouse: Warehouse,
    origin: str,
    runs: DataFrame,
    metric_names: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Append the metric columns of processed runs to the results table, once per attempt."""
    attempts = runs.withColumns(
        {"origin_id": F.col("attempt"), "created_at": F.lit(now)}
    )
    return append_results(
        warehouse, build_result_rows(attempts, origin, to_metric_array(metric_names))
    )


def upsert_tags(
    warehouse: Warehouse, desired_tags: DataFrame, now: datetime
) -> DataFrame:
    """Upsert tags that are new or whose value has changed."""
    tags = warehouse.table("tags")
    return tags.upsert(
        tags.missing(desired_tags, [*TAG_KEY, "tag_value"]).withColumn(
            "set_at", F.lit(now)
        )
    )


def record_outcomes(
    warehouse: Warehouse,
    processed_runs: DataFrame,
    stage: str,
    now: datetime,
    *writes: Callable[[], object]
) -> DataFrame:
    """Transition runs through ``stage`` to their ``next_status`` and ``error``; return the transitions.

    The transitions are appended to the event log once, concurrently with the job's other ``writes``, which
    must be idempotent. The run table is updated last, so runs stay queued until all writes have succeeded.
    """
    runs_table = warehouse.table("model_runs")
    event_log = warehouse.table("run_events")
    validation = (
        F.col("validation")
        if "validation" in processed_runs.columns
        else F.lit(None).cast("string")
    )
    outcomes = processed_runs.select(
        "run_id", "next_status", "error", validation.alias("validation")
    )
    runs = runs_table.read().join(outcomes, "run_id")

    def log_transitions() -> DataFrame:
        transitions = build_status_transitions(runs, stage, now)
        internal_events = event_log.read().where("event_id < 0")
        event_log.append(
            build_transition_events(transitions).join(
                internal_events.select("event_id"), "event_id", "left_anti"
            )
        )
        return transitions

    *_, transitions = run_concurrently(warehouse.spark, *writes, log_transitions)
    updated_runs = with_status(runs, F.col("next_status"), now, F.col("error"))
    runs_table.upsert(updated_runs.drop("next_status", "error", "validation"))
    return transitions


def attempt() -> Column:
    """Return an identifier for a run's current attempt, derived from the previous attempt's finish time.

    The value changes only when an attempt's outcome is recorded. A restarted job can therefore detect its
    earlier writes, while a later retry of the run counts as a new attempt.
    """
    return F.zeroifnull(F.unix_micros("finished_at")).alias("attempt")
