"""Alerts for score drift, failures and bursts of server errors."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.arrays import array_mean, array_median
from assayhouse.functions.numbers import seconds_between
from assayhouse.operators.monitoring.stages import build_status_intervals
from assayhouse.operators.ordering import top_n_per_key, with_recent_values
from assayhouse.operators.runs.results import pivot_metrics
from assayhouse.schemas import EVENT_ORDER


def detect_score_drift(
    runs: DataFrame,
    results: DataFrame,
    keys: Sequence[str] = ("model_name",),
    window_size: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the group's rolling mean and median at each scored run, and flag values below ``threshold``.

    No alert is raised until the group has ``window_size`` scores.
    """
    scored = runs.select("run_id", *keys, "created_at").join(
        pivot_metrics(results, ["ml_score"]), "run_id"
    )
    recent = with_recent_values(
        scored, keys, ["created_at", "run_id"], "ml_score", window_size, "recent"
    )
    rolling_stats = recent.select(
        "run_id",
        *keys,
        "ml_score",
        F.array_size("recent").alias("n_recent"),
        array_mean(F.col("recent"), None).alias("recent_mean"),
        array_median("recent").alias("recent_median"),
    )
    is_window_full = F.col("n_recent") == window_size
    return rolling_stats.withColumns(
        {
            f"{name}_alert": is_window_full & (F.round(f"recent_{name}", 9) < threshold)
            for name in ("mean", "median")
        }
    )


def detect_stage_alerts(
    intervals: DataFrame, now: datetime, timeout_seconds: float = 3600
) -> DataFrame:
    """Return alerts for training failures and for finished or ongoing evaluations that exceed the timeout."""
    duration = seconds_between("event_ts", F.coalesce("next.event_ts", F.lit(now)))
    training_failed = (F.col("status") == "training") & (
        F.col("next.status") == "failed"
    )
    timed_out = (F.col("status") == "evaluating") & (duration > timeout_seconds)
    trigger_event = F.when(timed_out, F.struct(*EVENT_ORDER, "status")).otherwise(
        F.col("next")
    )
    return intervals.where(training_failed | timed_out).select(
        F.when(timed_out, "evaluation_timeout")
        .otherwise("training_failed")
        .alias("alert_type"),
        trigger_event["event_id"].alias("event_id"),
        "run_id",
        trigger_event["event_ts"].alias("event_ts"),
        F.when(timed_out, duration).alias("duration_seconds"),
    )


def get_dead_letters(events: DataFrame, max_attempts: int = 3) -> DataFrame:
    """For each undeliverable event, return the delivery failure that exhausted ``max_attempts``."""
    failures = events.where(
        (F.col("event_type") == "delivery.failed") & F.isnotnull("failed_event_id")
    )
    distinct_failures = failures.select(
        "failed_event_id", "run_id", *EVENT_ORDER
    ).distinct()
    attempts = top_n_per_key(
        distinct_failures, ["failed_event_id"], EVENT_ORDER, max_attempts, "attempt"
    )
    return attempts.where(F.col("attempt") == max_attempts).select(
        F.lit("dead_letter").alias("alert_type"), "event_id", "run_id", "event_ts"
    )


def failure_alerts(events: DataFrame, now: datetime) -> DataFrame:
    """Return one row per training failure, evaluation timeout and dead letter, with its triggering event."""
    return detect_stage_alerts(build_status_intervals(events), now).unionByName(
        get_dead_letters(events), allowMissingColumns=True
    )


def filter_server_errors(events: DataFrame) -> DataFrame:
    """Return the id and timestamp of every 5xx error event, including duplicate deliveries."""
    is_server_error = (F.col("event_type") == "api.error") & F.col(
        "http_status"
    ).between(500, 599)
    return events.where(is_server_error).select("event_id", "event_ts")


def error_bursts(
    errors: DataFrame, max_errors: int = 5, window_minutes: int = 5
) -> DataFrame:
    """Return the sliding windows (one-minute slide) that contain more than ``max_errors`` errors.

    ``errors`` must already be deduplicated. ``is_tumbling`` marks a non-overlapping subset of the windows.
    Supports batch and streaming input.
    """
    window_counts = errors.groupBy(
        F.window("event_ts", f"{window_minutes} minutes", "1 minute")
    ).count()
    return window_counts.where(F.col("count") > max_errors).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("count").alias("n_errors"),
        (F.unix_seconds("window.start") % (60 * window_minutes) == 0).alias(
            "is_tumbling"
        ),
    )
