"""Run queues for each stage, and detection of stale or failed runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import any_of, first_matching_label
from assayhouse.operators.ordering import with_position
from assayhouse.operators.runs.state import ACTIVE_STATUSES

# Task type of the pending runs in each queue.
TASK_TYPE_BY_QUEUE = {
    "training": "finetune",
    "evaluation": "eval_only",
    "audit": "security_eval",
}
STALE_AFTER = timedelta(minutes=5)


def is_audit() -> Column:
    """Return whether a run is a security audit."""
    return F.col("task_type") == "security_eval"


def newest_first() -> list[Column]:
    """Return the sort order used to list and dequeue runs."""
    return [F.desc_nulls_last("created_at"), F.desc("run_id")]


def is_in_queue(queue: str) -> Column:
    """Return whether a run is in ``queue``. The evaluation queue also includes runs handed off by training."""
    is_pending = (F.col("status") == "pending") & (
        F.col("task_type") == TASK_TYPE_BY_QUEUE[queue]
    )
    return (
        is_pending | (F.col("status") == "evaluating")
        if queue == "evaluation"
        else is_pending
    )


def run_backlog(runs: DataFrame) -> DataFrame:
    """Return each queued run with its queue and position. Pending runs precede those handed off by training."""
    queue_conditions = {queue: is_in_queue(queue) for queue in TASK_TYPE_BY_QUEUE}
    queued_runs = runs.where(any_of(queue_conditions.values())).select(
        "run_id",
        first_matching_label(queue_conditions).alias("queue"),
        (F.col("status") != "pending").alias("is_handed_over"),
        "model_name",
        "created_at",
    )
    ranked_runs = with_position(
        queued_runs, ["queue"], ["is_handed_over", *newest_first()], "queue_pos"
    )
    return ranked_runs.select(
        "run_id", "queue", "queue_pos", "model_name", "created_at"
    )


def is_stale(now: datetime, stale_after: timedelta = STALE_AFTER) -> Column:
    """Return whether a run has an active status but no update within ``stale_after``. Never null."""
    is_timed_out = F.col("updated_at") < now - stale_after
    return (F.col("status").isin(*ACTIVE_STATUSES) & is_timed_out).eqNullSafe(True)


def find_interrupted_runs(
    runs: DataFrame,
    now: datetime,
    include_stale: bool = True,
    include_failed: bool = True,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return stale runs, failed runs or both, with a ``reason`` column."""
    reasons = {
        "stale": is_stale(now, stale_after) & F.lit(include_stale),
        "failed": (F.col("status") == "failed") & F.lit(include_failed),
    }
    return runs.where(any_of(reasons.values())).withColumn(
        "reason", first_matching_label(reasons)
    )
