"""Queries that run a stream until all available input is processed, then return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.declarations import load_subscriptions
from assayhouse.schemas import BATCH_KEY, TEXT_COLUMNS
from assayhouse.sources.streams import read_stream
from assayhouse.sources.warehouse import Warehouse, table_path
from assayhouse.streaming import bronze, run_events, scores


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed lines exactly once into an empty Bronze table and return it."""
    warehouse = Warehouse.scratch(spark, data_dir, inherited=())
    bronze.start_bronze_ingest(
        table_path(data_dir, "dataset_lines"), warehouse
    ).awaitTermination()
    bronze_df = warehouse.read("bronze_qa").withColumn(
        "is_corrupt", F.isnotnull("corrupt_record")
    )
    return bronze_df.select(
        "file_path", "line_no", *TEXT_COLUMNS, "is_corrupt", "ingestion_ts", *BATCH_KEY
    )


def run_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each run, maintained from the event stream."""
    events, warehouse = _open(spark, data_dir, "run_events")
    run_events.start_run_state(events, warehouse).awaitTermination()
    return warehouse.read("run_states")


def route_events_stream(
    spark: SparkSession, data_dir: str, rule_file: str | None = None
) -> DataFrame:
    """Route events by event type and task, returning one row per event and matching subscription."""
    events, warehouse = _open(spark, data_dir, "run_events")
    run_events.start_routing(
        events, warehouse, load_subscriptions(rule_file)
    ).awaitTermination()
    return run_events.read_deliveries(warehouse)


def release_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one release per created run, deduplicating repeated creation events."""
    events, warehouse = _open(spark, data_dir, "run_events")
    run_events.start_release_opening(events, warehouse).awaitTermination()
    return warehouse.read("releases")


def approval_wait_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passed evaluation with its review decision and wait time for manual approval."""
    events, warehouse = _open(spark, data_dir, "run_events")
    run_events.start_approval_waits(events, warehouse).awaitTermination()
    return warehouse.read("approval_gates")


def error_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every five-minute window with more than five server errors."""
    events, warehouse = _open(spark, data_dir, "run_events")
    run_events.start_error_bursts(events, warehouse).awaitTermination()
    return warehouse.read("error_bursts")


def evaluation_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean metrics and weighted score, aggregated from the stream of judge outputs."""
    judge_outputs, warehouse = _open(spark, data_dir, "judge_outputs")
    scores.start_run_scores(judge_outputs, warehouse).awaitTermination()
    return warehouse.read("run_scores").select(*scores.SCORE_COLUMNS)


def _open(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, Warehouse]:
    return read_stream(spark, name, table_path(data_dir, name)), Warehouse.scratch(
        spark, data_dir
    )
