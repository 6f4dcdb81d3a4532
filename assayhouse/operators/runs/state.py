"""Derive run state from events, using plain aggregates that also work in streaming queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.schemas import EVENT_ORDER

TERMINAL_STATUSES = ("completed", "failed")
ACTIVE_STATUSES = ("training", "evaluating", "security_scanning")
TRACKING_COLUMNS = ("tracker_run_id", "registry_name", "registry_version")
STATE_COLUMNS = ("status", "updated_at", "finished_at", *TRACKING_COLUMNS)


def is_run_event(*event_types: str) -> Column:
    """Return whether an event has one of ``event_types`` and a non-null ``run_id``."""
    return F.col("event_type").isin(*event_types) & F.isnotnull("run_id")


def is_status_event() -> Column:
    """Return whether an event sets its run's status."""
    return is_run_event("status.set") & F.isnotnull("status")


def is_update_event() -> Column:
    """Return whether an event updates its run. Log messages count as heartbeats; posted results do not."""
    return is_status_event() | is_run_event("log.appended", "tracking.set")


def run_state(events: DataFrame) -> DataFrame:
    """Derive each run's state from its events alone. Duplicate and out-of-order events do not affect the result."""
    is_creation = is_run_event("run.created")
    aggregated = (
        events.where(is_update_event() | is_creation)
        .groupBy("run_id")
        .agg(
            F.min(F.when(is_creation, F.col("event_ts"))).alias("created_at"),
            *_state_aggregates(),
        )
    )
    return aggregated.select(
        "run_id",
        F.coalesce("status", F.lit("pending")).alias("status"),
        "created_at",
        F.coalesce("updated_at", "created_at").alias("updated_at"),
        "finished_at",
        *TRACKING_COLUMNS,
    )


def apply_update_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Apply events newer than each run's ``updated_at``, counted in ``n_applied``, and return only updated runs."""
    updates = events.where(is_update_event()).select(
        "run_id", "event_type", *EVENT_ORDER, "status", "tracking"
    )
    high_water_marks = runs.select("run_id", F.col("updated_at").alias("seen_until"))
    aggregated = (
        skew_safe_join(updates.distinct(), high_water_marks, ["run_id"], "inner")
        .where(F.isnull("seen_until") | (F.col("event_ts") > F.col("seen_until")))
        .groupBy("run_id")
        .agg(
            F.struct(*_state_aggregates()).alias("new"), F.count("*").alias("n_applied")
        )
    )
    merged_columns = {name: F.coalesce(f"new.{name}", name) for name in STATE_COLUMNS}
    return runs.join(aggregated, "run_id").withColumns(merged_columns).drop("new")


def with_status(
    runs: DataFrame, status: Column, now: datetime, error: Column | None = None
) -> DataFrame:
    """Transition runs to ``status``. A terminal status sets ``finished_at``, which is never cleared."""
    finished_at = F.when(status.isin(*TERMINAL_STATUSES), F.lit(now)).otherwise(
        F.col("finished_at")
    )
    updates = {"status": status, "updated_at": F.lit(now), "finished_at": finished_at}
    return runs.withColumns(
        updates if error is None else updates | {"error_message": error}
    )


def _state_aggregates() -> list[Column]:
    """Return aggregates for the state columns, each null if no event sets it. Any status transition is allowed."""

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*EVENT_ORDER)))

    status = F.when(is_status_event(), F.col("status"))
    event_ts = F.col("event_ts")
    tracking = F.when(is_run_event("tracking.set"), F.col("tracking"))
    return [
        last_non_null(status).alias("status"),
        F.max(F.when(is_update_event(), event_ts)).alias("updated_at"),
        F.max(F.when(status.isin(*TERMINAL_STATUSES), event_ts)).alias("finished_at"),
        *(last_non_null(tracking[name]).alias(name) for name in TRACKING_COLUMNS),
    ]
