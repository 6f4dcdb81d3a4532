"""Commands for queries, exports and streams."""

import inspect
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from assayhouse.cli.options import (
    EVAL_FILES_OPTION,
    MODEL_STORE_OPTION,
    NOW_OPTION,
    OUTPUT_OPTION,
    WAREHOUSE_OPTION,
    CommandRegistry,
    moment,
    open_warehouse,
    option,
    required_option,
)
from assayhouse.declarations import load_subscriptions
from assayhouse.jobs import exports
from assayhouse.jobs.evaluation import export_inference_table
from assayhouse.operators.monitoring.routing import replay_events
from assayhouse.plans.index import all_queries
from assayhouse.sources.streams import read_stream
from assayhouse.streaming import bronze, run_events, scores

command = CommandRegistry()

_SUBSCRIPTIONS_OPTION = option(
    "--subscriptions", "a JSON file of subscriptions (default: the packaged one)"
)
# Maps each stream name to its input table and start function.
_STREAMS = {
    "run-state": ("run_events", run_events.start_run_state),
    "routing": ("run_events", run_events.start_routing),
    "releases": ("run_events", run_events.start_release_opening),
    "approvals": ("run_events", run_events.start_approval_waits),
    "error-bursts": ("run_events", run_events.start_error_bursts),
    "run-scores": ("judge_outputs", scores.start_run_scores),
}


@command(
    option(
        "name",
        "the query; the README lists them",
        choices=sorted(all_queries()),
        metavar="name",
    ),
    required_option("--data-dir", "a warehouse, or a folder of <name>.parquet tables"),
    NOW_OPTION,
    option(
        "--output",
        "write the whole result to this new Parquet folder instead of showing its first rows",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined read-only query."""
    query_fn = all_queries()[args.name]
    query_kwargs = (
        {"now": args.now} if "now" in inspect.signature(query_fn).parameters else {}
    )
    result_df = query_fn(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


@command(
    option("what", "the table", choices=("results", "security", "inference")),
    WAREHOUSE_OPTION,
    EVAL_FILES_OPTION,
    MODEL_STORE_OPTION,
    OUTPUT_OPTION,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export results or the security scoreboard as CSV, or the inference table as JSON Lines."""
    warehouse = open_warehouse(spark, args)
    if args.what == "inference":
        export_inference_table(warehouse, args.output)
    else:
        export_fn = (
            exports.export_results
            if args.what == "results"
            else exports.export_security_scoreboard
        )
        export_fn(
            warehouse.read("model_runs"), warehouse.read("run_results"), args.output
        )


@command(
    option("name", "the stream", choices=("bronze", *_STREAMS)),
    required_option(
        "--source",
        "the folder in which Parquet files, or JSON Lines files for Bronze, arrive",
    ),
    WAREHOUSE_OPTION,
    option(
        "--every",
        "keep running with this interval, such as '1 minute' (default: stop once caught up)",
    ),
    option(
        "--max-lateness",
        "for routing and error-bursts: forget events after this long, such as '14 days'",
    ),
    _SUBSCRIPTIONS_OPTION,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint in the warehouse."""
    warehouse = open_warehouse(spark, args)
    if args.name == "bronze":
        streaming_query = bronze.start_bronze_ingest(
            args.source, warehouse, every=args.every
        )
    else:
        table_name, start_fn = _STREAMS[args.name]
        if args.name == "routing":
            start_fn = partial(
                start_fn, subscriptions=load_subscriptions(args.subscriptions)
            )
        if args.name in ("routing", "error-bursts"):
            start_fn = partial(start_fn, max_lateness=args.max_lateness)
        streaming_query = start_fn(
            read_stream(spark, table_name, args.source), warehouse, every=args.every
        )
    streaming_query.awaitTermination()


@command(
    WAREHOUSE_OPTION,
    required_option("--start", "the first moment to replay", type=moment),
    required_option("--end", "the moment before which to stop", type=moment),
    _SUBSCRIPTIONS_OPTION,
    OUTPUT_OPTION,
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay archived events in a time range and write them partitioned by subscription."""
    events_df = open_warehouse(spark, args).read("run_events")
    routed_df = replay_events(
        events_df, load_subscriptions(args.subscriptions), args.start, args.end
    )
    routed_df.write.partitionBy("subscription").parquet(args.output)
