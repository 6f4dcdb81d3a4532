"""Route run events to their subscribers. All functions support batch and streaming input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.declarations import Subscription


def deduplicate_events(events: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Deduplicate events by ``event_id``.

    By default a stream keeps every id in state, so late events are never dropped. If deliveries have a known
    maximum delay, set ``max_lateness`` (e.g. ``"14 days"``) to bound that state with a watermark.
    """
    if not events.isStreaming:
        return events.dropDuplicates(["event_id"])
    stream = events.withWatermark("event_ts", max_lateness) if max_lateness else events
    return stream.dropDuplicates(["event_id", "event_ts"])


def route_events(
    events: DataFrame,
    subscriptions: Sequence[Subscription],
    max_lateness: str | None = None,
) -> DataFrame:
    """Return one row per distinct event and matching subscription."""
    subscribed = events.where(
        F.col("event_type").isin([rule.event_type for rule in subscriptions])
    )
    projected = subscribed.select(
        "event_id", "run_id", "event_type", "event_ts", "payload.task_type"
    )
    matches = F.array(
        *(F.when(_matches_rule(rule), rule.subscription) for rule in subscriptions)
    )
    subscription = F.explode(
        F.array_distinct(F.array_compact(matches.cast("array<string>")))
    )
    return deduplicate_events(projected, max_lateness).select(
        "event_id",
        subscription.alias("subscription"),
        "run_id",
        "event_type",
        "event_ts",
    )


def replay_events(
    archive: DataFrame,
    subscriptions: Sequence[Subscription],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Route archived events from ``start`` (inclusive) to ``end`` (exclusive) through the same rules."""
    return route_events(
        archive.where((F.col("event_ts") >= start) & (F.col("event_ts") < end)),
        subscriptions,
    )


def _matches_rule(rule: Subscription) -> Column:
    matches_type = F.col("event_type") == rule.event_type
    return (
        matches_type
        if rule.task_type is None
        else matches_type & (F.col("task_type") == rule.task_type)
    )
