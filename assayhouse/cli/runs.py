"""Commands that maintain the registry, runs, results and tags."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from assayhouse.cli.options import (
    EVAL_FILES_OPTION,
    NOW_OPTION,
    THRESHOLD_OPTION,
    TRAIN_FILES_OPTION,
    WAREHOUSE_OPTION,
    CommandRegistry,
    open_warehouse,
    option,
    required_option,
    show_counts,
    flag_option,
)
from assayhouse.jobs import runs as jobs
from assayhouse.operators.runs import lineage
from assayhouse.operators.runs.requests import relaunch_requests
from assayhouse.session import create_literal_df
from assayhouse.sources.landed_files import read_run_requests
from assayhouse.sources.stored_table import StoredTable
from assayhouse.sources.warehouse import Warehouse

command = CommandRegistry()


@command(
    WAREHOUSE_OPTION, required_option("--data-dir", "a folder of <name>.parquet tables")
)
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Seed warehouse tables from existing Parquet tables without copying or modifying them."""
    warehouse = Warehouse(spark, args.warehouse, base=args.data_dir)
    for table_name in warehouse.inherited:
        warehouse.table(table_name).adopt_seed()


@command(WAREHOUSE_OPTION, TRAIN_FILES_OPTION, EVAL_FILES_OPTION, NOW_OPTION)
def register_datasets(spark: SparkSession, args: Namespace) -> None:
    """Add newly discovered training and evaluation files to the registry."""
    jobs.register_datasets(open_warehouse(spark, args), args.now).show(truncate=False)


@command(
    WAREHOUSE_OPTION,
    required_option(
        "--requests", "files with one JSON request per line, or a *.parquet table"
    ),
)
def submit_runs(spark: SparkSession, args: Namespace) -> None:
    """Store valid run requests as pending runs and invalid ones with their rejection reason."""
    validation_df = jobs.submit_runs(
        open_warehouse(spark, args), read_run_requests(spark, args.requests)
    )
    show_counts(validation_df, "http_status", "error")


@command(
    WAREHOUSE_OPTION,
    option("run_ids", "the runs to repeat", type=int, nargs="+"),
    NOW_OPTION,
)
def relaunch(spark: SparkSession, args: Namespace) -> None:
    """Resubmit the requests of earlier runs as new runs."""
    warehouse = open_warehouse(spark, args)
    runs_df = warehouse.read("model_runs")
    requests_df = relaunch_requests(
        runs_df.where(runs_df.run_id.isin(args.run_ids)), args.now
    )
    show_counts(jobs.submit_runs(warehouse, requests_df), "http_status", "error")


@command(WAREHOUSE_OPTION)
def apply_events(spark: SparkSession, args: Namespace) -> None:
    """Update the run table, results and stored logs from the event log."""
    warehouse = open_warehouse(spark, args)
    print(f"updated {jobs.apply_run_updates(warehouse).count()} runs")
    print(f"appended {jobs.append_posted_results(warehouse).count()} results")
    print(f"stored {jobs.rebuild_run_logs(warehouse).count()} log messages")


@command(
    WAREHOUSE_OPTION,
    flag_option("--stale", "reset the runs that have been silent for too long"),
    flag_option("--failed", "reset the failed runs"),
    flag_option("--dry-run", "list the runs, and change nothing"),
    option(
        "--stale-minutes",
        "the silence after which a working run is stale",
        type=float,
        default=5,
    ),
    NOW_OPTION,
)
def resume_runs(spark: SparkSession, args: Namespace) -> None:
    """Reset stale runs, failed runs or both to pending."""
    stale_after = timedelta(minutes=args.stale_minutes)
    reset_df = jobs.resume_runs(
        open_warehouse(spark, args),
        args.now,
        args.stale,
        args.failed,
        args.dry_run,
        stale_after,
    )
    reset_df.select("run_id", "model_name", "reason", "old_status", "status").orderBy(
        "run_id"
    ).show(100)


@command(WAREHOUSE_OPTION, THRESHOLD_OPTION, NOW_OPTION)
def sync_tags(spark: SparkSession, args: Namespace) -> None:
    """Reconcile tracked run and model version tags with run history. Suitable for an hourly schedule."""
    show_counts(
        jobs.sync_tags(open_warehouse(spark, args), args.now, args.threshold), "action"
    )


@command(WAREHOUSE_OPTION, THRESHOLD_OPTION, NOW_OPTION)
def gate_releases(spark: SparkSession, args: Namespace) -> None:
    """Apply the release gate to every scored run and update the stage of model versions with a decision."""
    show_counts(
        jobs.gate_releases(open_warehouse(spark, args), args.now, args.threshold),
        "decision",
    )


@command(
    WAREHOUSE_OPTION,
    option("--pair", "check only these two runs", type=int, nargs=2, metavar="RUN_ID"),
)
def check_reproducibility(spark: SparkSession, args: Namespace) -> int:
    """Check that consecutive fine-tuning runs of each model used the same snapshot; exit with 1 if not."""
    runs_df = open_warehouse(spark, args).read("model_runs")
    if args.pair:
        checks_df = lineage.check_run_pairs(
            create_literal_df(
                spark, [args.pair], "previous_run_id bigint, run_id bigint"
            ),
            runs_df,
        )
    else:
        checks_df = lineage.check_consecutive_runs(runs_df)
    failures_df = checks_df.where(checks_df.verdict != "passed")
    if failures_df.isEmpty():
        return 0
    failures_df.show(truncate=False)
    return 1


@command(WAREHOUSE_OPTION, option("tables", "the names of the tables", nargs="+"))
def compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact stored tables fragmented by many small writes."""
    warehouse = open_warehouse(spark, args)
    for table_name in args.tables:
        print(f"{table_name}: {warehouse.table(table_name).compact().count()} rows")


@command(option("folders", "the folders of stored tables", nargs="+"))
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """List unreferenced segment directories of stored tables for cleanup by an external tool."""
    for table_path in args.folders:
        for segment in StoredTable(spark, table_path).unused_segments():
            print(segment)
