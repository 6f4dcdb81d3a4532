"""Run status transitions made by jobs, and the events that publish them to monitoring and streaming consumers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import first_matching_label, translate

# Microseconds subtracted from the job timestamp for each status, so transitions from one pass stay ordered.
_STATUS_TIME_OFFSETS = {
    "training": 2,
    "security_scanning": 2,
    "evaluating": 1,
    "completed": 0,
    "failed": 0,
}
_PAYLOAD_COLUMNS = ("model_name", "model_id", "task_type", "experiment_name")
_SIGN_BIT = -(2**63)


def build_status_transitions(runs: DataFrame, stage: str, now: datetime) -> DataFrame:
    """Return one row per status transition for runs moving through ``stage`` to their ``next_status``.

    ``runs`` must also have ``error`` and ``validation`` columns. Each row holds the new ``status``, a log
    ``message``, an optional lifecycle event type (``announced``), and the ID and timestamp of its ``status.set``
    event. IDs are hashed from the run's previous state, so a restarted job generates the same ones. They are
    negative to avoid collisions with the incrementing IDs of external producers.
    """
    stage_status = F.when(F.col("status") != stage, F.lit(stage))
    statuses = F.array_distinct(F.array_compact(F.array(stage_status, "next_status")))
    status = F.col("status")
    lifecycle_event_type = first_matching_label(
        {
            "run.training_done": (status == "evaluating") & F.lit(stage == "training"),
            "run.eval_passed": (status == "completed")
            & (F.col("validation") == "validated"),
            "run.eval_rejected": (status == "completed") & F.lit(stage == "evaluating"),
        }
    )
    error_message = F.concat_ws(": ", F.lit(f"ERROR: {stage} failed"), "error")
    message = F.when(status == "failed", error_message).otherwise(
        F.concat(F.lit("Status is now "), status)
    )
    return (
        runs.withColumn(
            "before", F.xxhash64("run_id", "status", "updated_at", "finished_at")
        )
        .withColumn("status", F.explode(statuses))
        .select(
            "run_id",
            "status",
            lifecycle_event_type.alias("announced"),
            message.alias("message"),
            _event_id("before", "status"),
            F.timestamp_add(
                "MICROSECOND", -translate(status, _STATUS_TIME_OFFSETS), F.lit(now)
            ).alias("event_ts"),
            F.struct(*_PAYLOAD_COLUMNS).alias("payload"),
        )
    )


def build_transition_events(transitions: DataFrame) -> DataFrame:
    """Expand each transition into a status event, a log event and an optional lifecycle event."""
    event_types = F.array_compact(
        F.array(F.lit("status.set"), F.lit("log.appended"), "announced")
    )
    is_status, is_log = (
        F.col("event_type") == name for name in ("status.set", "log.appended")
    )
    return transitions.withColumn("event_type", F.explode(event_types)).select(
        F.when(is_status, F.col("event_id"))
        .otherwise(_event_id("event_id", "event_type"))
        .alias("event_id"),
        "run_id",
        "event_type",
        "event_ts",
        F.when(~is_status & ~is_log, F.col("payload")).alias("payload"),
        F.when(is_status, F.col("status")).alias("status"),
        F.when(is_log, F.col("message")).alias("message"),
    )


def _event_id(*columns: str) -> Column:
    return F.xxhash64(*columns).bitwiseOR(_SIGN_BIT).alias("event_id")
