"""Metrics for the operations dashboard."""

from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.numbers import seconds_between
from assayhouse.operators.reports.boards import scope
from assayhouse.operators.runs.results import pivot_metrics
from assayhouse.operators.runs.state import is_run_event

ROLLING_WINDOW_DAYS = 30
# 2^14 buckets give a standard error below one percent in at most 16 KiB per day.
_HLL_LG_CONFIG_K = 14
# Event types that mark each milestone of a run.
_MILESTONE_EVENT_TYPES = {
    "created_at": ("run.created",),
    "trained_at": ("run.training_done",),
    "evaluated_at": ("run.eval_passed", "run.eval_rejected"),
    "decided_at": ("release.approved", "release.refused"),
}


def ops_kpis(runs: DataFrame, results: DataFrame, now: datetime) -> DataFrame:
    """Compute run counts, success rate and mean quality score, per experiment and overall (``*``)."""
    n_completed, n_failed = (
        F.count_if(F.col("status") == status) for status in ("completed", "failed")
    )
    is_recent = (F.col("created_at") >= now - timedelta(days=ROLLING_WINDOW_DAYS)) & (
        F.col("created_at") < now
    )
    recent_score = F.when(is_recent, F.col("ml_score"))
    kpis = {
        "n_runs": F.count("*"),
        "n_active": F.count("*") - n_completed - n_failed,
        "n_completed": n_completed,
        "n_failed": n_failed,
        "success_rate": F.try_divide(n_completed, n_completed + n_failed),
        "mean_score": F.avg("ml_score"),
        "n_scored_30d": F.count(recent_score),
        "mean_score_30d": F.avg(recent_score),
    }
    scored = runs.join(pivot_metrics(results, ["ml_score"]), "run_id", "left")
    aggregated = scored.rollup("experiment_name").agg(
        scope(), *(value.alias(name) for name, value in kpis.items())
    )
    return aggregated.select(
        "scope",
        F.coalesce("experiment_name", F.lit("*")).alias("experiment_name"),
        *kpis
    )


def compute_lead_times(events: DataFrame) -> DataFrame:
    """Compute each created run's training, evaluation, approval and total lead times in seconds.

    Each milestone is the earliest event of its kind. A step is measured from the last preceding milestone
    the run reached, and is null if its end milestone is missing or earlier than its start.
    """
    milestone_aggs = (
        F.min(F.when(is_run_event(*types), F.col("event_ts"))).alias(name)
        for name, types in _MILESTONE_EVENT_TYPES.items()
    )
    milestones = (
        events.where(is_run_event(*chain(*_MILESTONE_EVENT_TYPES.values())))
        .groupBy("run_id")
        .agg(*milestone_aggs)
    )

    def step_duration(end_col: str, *start_cols: str) -> Column:
        seconds = seconds_between(F.coalesce(*start_cols), end_col)
        return F.when(seconds >= 0, seconds)

    return milestones.where(F.isnotnull("created_at")).select(
        "run_id",
        "created_at",
        step_duration("trained_at", "created_at").alias("training_seconds"),
        step_duration("evaluated_at", "trained_at", "created_at").alias(
            "evaluation_seconds"
        ),
        step_duration("decided_at", "evaluated_at", "trained_at", "created_at").alias(
            "approval_seconds"
        ),
        step_duration("decided_at", "created_at").alias("total_seconds"),
    )


def estimate_daily_activity(events: DataFrame) -> DataFrame:
    """Estimate distinct active runs per UTC day and over the trailing 30 days, including that day.

    Events are scanned once to build a HyperLogLog sketch per day; the rolling count merges those sketches.
    """
    daily_sketches = (
        events.where(F.isnotnull("run_id"))
        .groupBy(F.to_date("event_ts").alias("day"))
        .agg(
            F.max("event_ts").alias("last_ts"),
            F.hll_sketch_agg("run_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    exploded = daily_sketches.withColumn(
        "event_day",
        F.explode(F.sequence("day", F.date_add("day", ROLLING_WINDOW_DAYS - 1))),
    )
    is_same_day = F.col("day") == F.col("event_day")
    activity = exploded.groupBy("event_day").agg(
        F.max(F.when(is_same_day, F.col("last_ts"))).alias("last_event_ts"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "active_runs"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_runs_30d"),
    )
    return activity.where(F.isnotnull("last_event_ts"))
