"""Duration statistics for each run stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.numbers import seconds_between
from assayhouse.operators.ordering import OrderedRows
from assayhouse.operators.runs.state import ACTIVE_STATUSES, is_status_event
from assayhouse.schemas import EVENT_ORDER

STAGES = ("pending", *ACTIVE_STATUSES)
PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95}


def build_status_intervals(events: DataFrame) -> DataFrame:
    """Collapse each run's consecutive events with the same status into one row per interval.

    Each row holds the interval's first event, and ``next`` holds the first event of the following interval.
    ``next`` is null for a run's last interval, which is still open.
    """
    status_events = (
        events.where(is_status_event())
        .select("run_id", *EVENT_ORDER, "status")
        .distinct()
    )
    event = F.struct(*EVENT_ORDER, "status")
    return (
        OrderedRows.of(status_events, ["run_id"], EVENT_ORDER)
        .with_max_before("previous", event)
        .where(~F.col("status").eqNullSafe(F.col("previous.status")))
        .with_min_after("next", event)
        .rows()
        .drop("previous")
    )


def stage_durations(intervals: DataFrame) -> DataFrame:
    """Compute the count, mean and exact interpolated percentiles of completed interval durations per stage.

    Spark's exact ``percentile`` would collect each stage's values in one task. Instead, distinct durations
    are ranked across the cluster, and each percentile is interpolated between the two nearest ranks.
    """
    duration_counts = (
        _get_completed_intervals(intervals).groupBy("stage", "seconds").count()
    )
    ordered = OrderedRows.of(duration_counts, ["stage"], ["seconds"])
    stage_counts = ordered.rows().groupBy("stage").agg(F.sum("count").alias("n_stays"))
    # ``stage_counts`` is safe to broadcast: it has at most four rows, one per stage.
    ranked = (
        ordered.with_sum_before("first_rank", "count")
        .rows()
        .join(F.broadcast(stage_counts), "stage")
    )
    return ranked.groupBy("stage", "n_stays").agg(
        (F.sum(F.col("seconds") * F.col("count")) / F.col("n_stays")).alias(
            "mean_seconds"
        ),
        *(
            _interpolate_percentile(fraction).alias(name)
            for name, fraction in PERCENTILES.items()
        ),
    )


def estimate_daily_stage_durations(
    intervals: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate duration percentiles per UTC day and stage using mergeable sketches.

    The relative rank error of each estimate is at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "seconds", list(PERCENTILES.values()), int(1 / rank_error)
    )
    grouped = _get_completed_intervals(intervals).groupBy(
        F.to_date("event_ts").alias("start_day"), "stage"
    )
    return grouped.agg(
        F.count("*").alias("n_stays"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def _get_completed_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.where(F.isnotnull("next") & F.col("status").isin(*STAGES)).select(
        F.col("status").alias("stage"),
        "event_ts",
        seconds_between("event_ts", "next.event_ts").alias("seconds"),
    )


def _interpolate_percentile(fraction: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("first_rank") <= rank, F.col("seconds")))

    target_rank = fraction * (F.col("n_stays") - 1)
    lower = value_at(F.floor(target_rank))
    upper = value_at(F.ceil(target_rank))
    return lower + (target_rank - F.floor(target_rank)) * (upper - lower)
