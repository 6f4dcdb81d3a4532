"""Incrementally update run scores from the stream of judge replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayhouse.functions.numbers import finite_or_zero
from assayhouse.operators.evaluation import metrics
from assayhouse.operators.keyed import get_latest_records
from assayhouse.scoring import QUALITY_METRICS, quality_score
from assayhouse.session import checkpoint
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runtime import BatchId, for_each_batch, build_id_range_filter

SCORE_COLUMNS = ("run_id", "n_samples", *QUALITY_METRICS, "ml_score")
# Decimal sums are exact, so retracting a score leaves no rounding error.
_EXACT_DECIMAL_TYPE = "decimal(36, 18)"


def start_run_scores(
    replies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep each run's mean metrics and ``ml_score`` up to date in ``run_scores``.

    The table also stores running sums and counts per run. Each micro-batch adds its replies and retracts the
    ones they supersede, which it looks up in ``reply_scores``, so it never reads a run's full history.
    """
    reply_scores = warehouse.table("reply_scores")
    run_scores = warehouse.table("run_scores")

    def update_scores(batch_df: DataFrame, batch_id: BatchId) -> None:
        incoming_replies = checkpoint(
            get_latest_records(batch_df, metrics.SAMPLE_KEY, ["judgement_id"])
        )
        stored_replies = reply_scores.read().where(
            build_id_range_filter(incoming_replies, metrics.SAMPLE_KEY)
        )
        previous_replies = stored_replies.groupBy(*metrics.SAMPLE_KEY).agg(
            F.max_by(F.struct("*"), "judgement_id").alias("old")
        )
        newer_replies = incoming_replies.join(
            previous_replies, list(metrics.SAMPLE_KEY), "left"
        ).where(F.isnull("old") | (F.col("judgement_id") > F.col("old.judgement_id")))
        deltas, run_id_filter = newer_replies.select(
            "run_id", *_build_delta_columns()
        ), build_id_range_filter(incoming_replies)
        if run_scores.exists():
            stored_totals = (
                run_scores.read().where(run_id_filter).select(deltas.columns)
            )
            deltas = deltas.union(
                stored_totals.join(
                    newer_replies.select("run_id").distinct(), "run_id", "left_semi"
                )
            )
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in deltas.drop("run_id").dtypes
        )
        means = {
            name: F.try_divide(F.col(f"sum_{name}").cast("double"), f"n_{name}")
            for name in QUALITY_METRICS
        }
        totals = deltas.groupBy("run_id").agg(*sums).withColumns(means)
        enabled_metrics = metrics.apply_run_flags(
            totals, warehouse.read("model_runs").where(run_id_filter)
        )
        # Write the totals first: a replay then either skips them or recomputes them from the same reply history.
        run_scores.append(
            enabled_metrics.withColumn("ml_score", quality_score()), batch_id
        )
        reply_scores.append(newer_replies.drop("old"), batch_id)

    checkpoint_dir = warehouse.path("checkpoints", "run_scores")
    return for_each_batch(
        metrics.score_replies(replies), checkpoint_dir, every, update_scores
    )


def _build_delta_columns() -> list[Column]:
    """Build a reply's deltas to its run's sums and counts, net of the ``old`` reply it supersedes, if any."""
    delta_columns = [F.isnull("old").cast("bigint").alias("n_samples")]
    for name in QUALITY_METRICS:
        new_score, old_score = (
            finite_or_zero(column).cast(_EXACT_DECIMAL_TYPE)
            for column in (name, f"old.{name}")
        )
        delta_columns += [
            (F.zeroifnull(new_score) - F.zeroifnull(old_score))
            .cast(_EXACT_DECIMAL_TYPE)
            .alias(f"sum_{name}"),
            (
                new_score.isNotNull().cast("bigint")
                - old_score.isNotNull().cast("bigint")
            ).alias(f"n_{name}"),
        ]
    return delta_columns
