"""Training metrics extracted from the statistics reported by an external trainer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions import json_values
from assayhouse.functions.numbers import perplexity
from assayhouse.operators.keyed import get_latest_records
from assayhouse.schemas import EVENT_ORDER

# Maps each metric name to its field in the trainer's statistics.
_STATISTICS = {
    "train_loss": "train_loss",
    "train_runtime": "train_runtime",
    "train_samples_per_second": "train_samples_per_second",
    "train_steps_per_second": "train_steps_per_second",
    "total_flos": "total_flos",
    "total_steps": "global_step",
}


def training_metrics(events: DataFrame) -> DataFrame:
    """Each run's metrics from its last ``trainer.finished`` event. Anything but a number counts as 0."""
    finished_events = events.where(
        (F.col("event_type") == "trainer.finished") & F.isnotnull("run_id")
    )
    latest_events = get_latest_records(
        finished_events.select("run_id", *EVENT_ORDER, "message"),
        ["run_id"],
        EVENT_ORDER,
    )
    metric_cols = (
        F.coalesce(json_values.number_at("statistics", f"$.{field}"), F.lit(0.0)).alias(
            metric
        )
        for metric, field in _STATISTICS.items()
    )
    metrics = latest_events.withColumn(
        "statistics", json_values.parse("message")
    ).select("run_id", *metric_cols)
    loss_col, *other_cols = _STATISTICS
    return metrics.select(
        "run_id", loss_col, perplexity(F.col(loss_col)).alias("perplexity"), *other_cols
    )
