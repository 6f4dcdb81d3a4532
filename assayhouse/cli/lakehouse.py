"""Commands for the Bronze, Silver and Gold layers."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from assayhouse.cli.options import (
    NO_SNAPSHOTS_OPTION,
    NOW_OPTION,
    OUTPUT_OPTION,
    WAREHOUSE_OPTION,
    CommandRegistry,
    open_warehouse,
    option,
    required_option,
    show_counts,
    flag_option,
)
from assayhouse.declarations import load_source_mappings
from assayhouse.jobs import lakehouse as jobs
from assayhouse.jobs.cutover import cut_over_to_gold
from assayhouse.operators.lakehouse.landing import IDENTITY_MAPPINGS
from assayhouse.operators.lakehouse.retention import RETENTION_DAYS
from assayhouse.schemas import DEFAULT_BRANCH, DEFAULT_CATALOG
from assayhouse.session import materialize
from assayhouse.sources.landed_files import read_lines
from assayhouse.sources.snapshots import GOLD_TABLE, GoldTable
from assayhouse.sources.stored_table import read_layer
from assayhouse.sources.warehouse import open_table

command = CommandRegistry()

_SOURCE_OPTIONS = (
    required_option(
        "--source",
        "a JSON Lines file, a folder or glob of them, or a *.parquet table of lines",
    ),
    option("--source-id", "the source of all lines (default: each file's name)"),
    option("--batch-id", "the batch of all lines (default: each file's landing time)"),
)
_BRONZE_OPTION = required_option("--bronze", "the Bronze folder")
_SILVER_OPTION = required_option("--silver", "the Silver folder")
_STRICT_OPTION = flag_option("--strict", "fail if any source fails the quality gate")
_RETENTION_DAYS_OPTION = option(
    "--days", "how many whole days a batch is kept", type=int, default=RETENTION_DAYS
)
_NO_EXPORTS_OPTION = flag_option(
    "--no-exports", "write no JSON Lines copies of the Gold snapshot"
)
_BRONZE_TABLE_OPTION = option(
    "--catalog-table", "the catalog name of Bronze", default="bronze.qa"
)


@command(
    *_SOURCE_OPTIONS,
    _BRONZE_OPTION,
    _BRONZE_TABLE_OPTION,
    option("--seed", "existing Parquet data from which a new Bronze layer starts"),
    option(
        "--mapping", "a JSON file that maps each source's fields to the Bronze columns"
    ),
    flag_option(
        "--skip-known-batches", "skip every file of a batch that Bronze already holds"
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append landed files to Bronze with lineage metadata."""
    bronze_table = open_table(spark, "bronze_qa", args.bronze, args.seed)
    mappings = load_source_mappings(args.mapping) if args.mapping else IDENTITY_MAPPINGS
    ingested_df = jobs.ingest_bronze(
        _lines(spark, args),
        bronze_table,
        args.catalog_table,
        args.skip_known_batches,
        mappings,
    )
    print(f"added {ingested_df.count()} rows")


@command(
    _BRONZE_OPTION,
    _SILVER_OPTION,
    _STRICT_OPTION,
    option("--catalog-table", "the catalog name of Silver", default="silver.qa"),
)
def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from the Bronze sources that pass the quality gate."""
    silver_table = open_table(spark, "silver_qa", args.silver)
    report_df = jobs.transform_silver(
        read_layer(spark, args.bronze), silver_table, args.catalog_table, args.strict
    )
    print(f"blocked sources (all are in {jobs.gate_report_table(silver_table).path}):")
    report_df.where("not passed").show(truncate=False)


@command(
    _SILVER_OPTION,
    required_option("--gold", "the folder of the Gold snapshots"),
    required_option("--manifests", "the folder of the manifest table"),
    option("--table", "namespace.table of the Gold table", default=GOLD_TABLE),
    option("--snapshot-id", "the new snapshot's id (default: from the job's time)"),
    option("--catalog", "the catalog that the manifest names", default=DEFAULT_CATALOG),
    option("--branch", "the branch that the manifest names", default=DEFAULT_BRANCH),
    option(
        "--commit-id",
        "the catalog commit that the manifest names (default: the snapshot id)",
    ),
    _NO_EXPORTS_OPTION,
    NOW_OPTION,
)
def gold(spark: SparkSession, args: Namespace) -> None:
    """Publish Silver as an immutable Gold snapshot with a manifest."""
    manifest_table = open_table(spark, "snapshot_manifests", args.manifests)
    gold_table = GoldTable(
        args.gold, manifest_table, args.table, args.catalog, args.branch
    )
    manifest = jobs.materialize_gold(
        read_layer(spark, args.silver),
        gold_table,
        args.now,
        snapshot_id=args.snapshot_id,
        catalog_table=args.table,
        with_exports=not args.no_exports,
        commit_id=args.commit_id,
    )
    print(f"published {manifest.snapshot_id} at {manifest.gold_path}")


@command(
    *_SOURCE_OPTIONS, WAREHOUSE_OPTION, _STRICT_OPTION, _NO_EXPORTS_OPTION, NOW_OPTION
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Process landed files through Bronze, Silver and Gold."""
    layers = jobs.Layers.of(open_warehouse(spark, args))
    summary_df = jobs.refresh_layers(
        _lines(spark, args), layers, args.now, args.strict, not args.no_exports
    )
    show_counts(summary_df, "passed")


@command(
    WAREHOUSE_OPTION,
    option("--files", "the number of files per layer", type=int),
    _RETENTION_DAYS_OPTION,
    _NO_EXPORTS_OPTION,
    NOW_OPTION,
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and compact Silver and Gold from the batches within the retention period."""
    layers = jobs.Layers.of(open_warehouse(spark, args))
    gold_df = jobs.compact_layers(
        layers, args.now, args.files, args.days, not args.no_exports
    )
    print(f"Gold has {gold_df.count()} rows in {len(gold_df.inputFiles())} files")


@command(
    _BRONZE_OPTION,
    _BRONZE_TABLE_OPTION,
    _RETENTION_DAYS_OPTION,
    flag_option("--dry-run", "only list the expired batches"),
    NOW_OPTION,
)
def retention(spark: SparkSession, args: Namespace) -> None:
    """Remove Bronze batches older than the retention period."""
    bronze_table = open_table(spark, "bronze_qa", args.bronze)
    batches_df = jobs.expire_bronze(
        bronze_table, args.now, args.days, args.catalog_table, args.dry_run
    )
    batches_df.where("expired").show(100, truncate=False)


@command(
    WAREHOUSE_OPTION,
    option("snapshot_ids", "two or more snapshots, the older first", nargs="+"),
    option("--table", "namespace.table of the Gold table", default=GOLD_TABLE),
    OUTPUT_OPTION,
)
def compare_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write the examples added or removed between consecutive Gold snapshots."""
    gold_table = replace(
        jobs.Layers.of(open_warehouse(spark, args)).gold, name=args.table
    )
    changes_df = materialize(
        jobs.compare_snapshots(gold_table, args.snapshot_ids), args.output
    )
    show_counts(changes_df, "snapshot_id", "change")


@command(WAREHOUSE_OPTION, NO_SNAPSHOTS_OPTION, NOW_OPTION)
def cut_over(spark: SparkSession, args: Namespace) -> None:
    """Publish a Gold snapshot per domain, pin queued runs to them, and prepare and audit their data."""
    show_counts(
        cut_over_to_gold(open_warehouse(spark, args), args.now),
        "gold_table",
        "error",
        "outcome",
    )


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_lines(spark, args.source, args.source_id, args.batch_id)
